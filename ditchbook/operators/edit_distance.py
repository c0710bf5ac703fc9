"""Edit distance matching for normalized addresses that share the same first word.

Both searches are exact and avoid an all-pairs comparison of addresses with the same house number.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.text import first_word
from ditchbook.operators.joins import semi_join, anti_join
from ditchbook.sources.scratch import materialize

# Buckets with more targets than this are split further before strings are compared.
HOT_BUCKET_THRESHOLD = 64

_MIN_PIECE_LENGTH = 8


def find_fuzzy_matches(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``(probe, target, distance)`` matches within ``max_edits``, possibly with duplicates.

    Both inputs must contain distinct ``text`` values. If a target is split into ``max_edits + 1``
    segments, at least one is unchanged by the edits and appears in the probe at a nearby offset (Li
    et al., "Pass-Join", VLDB 2011), so only strings that share a segment are compared. Hot buckets
    are split recursively by applying the same rule to the string with that segment removed.
    """
    segments = range(max_edits + 1)
    target_shifts = [(segment, 0) for segment in segments]
    probe_shifts = [
        (segment, shift)
        for segment in segments
        for shift in range(-segment, segment + 1)
    ]
    probes = _bucket_by_length(probes, max_edits)
    targets = _bucket_by_length(targets, 0)

    matches = []
    while True:
        probes = _bucket_by_segment(probes, probe_shifts, max_edits)
        targets = _bucket_by_segment(targets, target_shifts, max_edits)
        splittable_targets = targets.filter(F.col("size") > max_edits)
        bucket_sizes = splittable_targets.groupBy("bucket").count()
        hot_buckets = materialize(
            bucket_sizes.filter(F.col("count") > hot_bucket_threshold)
        )
        if hot_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                matches,
                _match_within_buckets(probes, targets, max_edits),
            )
        matches.append(
            _match_within_buckets(
                probes, anti_join(targets, hot_buckets, ["bucket"]), max_edits
            )
        )
        probes = materialize(semi_join(probes, hot_buckets, ["bucket"]).distinct())
        targets = materialize(
            semi_join(targets, probes.select("bucket").distinct(), ["bucket"])
        )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs at edit distance 1.

    ``texts`` must contain distinct ``text`` values, each with a unique ``node``. Each string is
    bucketed by its own value and by each of its single-character deletions. Strings that share a
    bucket and a deletion position differ by a substitution, and are each linked to one neighbour
    rather than pairwise. A bucket holds at most one string per piece position and alphabet character.
    """
    # Strings at edit distance 1 are identical outside one piece, so only generate deletions for
    # pieces whose surrounding context also appears in another string.
    pieces = _fingerprint_pieces(texts)
    shared_fingerprints = materialize(
        pieces.groupBy("high").count().filter("count > 1")
    )
    deletion_index = (
        semi_join(pieces, shared_fingerprints, ["high"])
        .withColumn(
            "at", F.explode(F.expr("sequence(deleted, deleted * length(piece))"))
        )
        .withColumn("piece", F.expr("if(at = 0, piece, overlay(piece, '', at, 1))"))
        .selectExpr(
            "node", "at", "xxhash64(high, piece) AS high", "xxhash64(low, piece) AS low"
        )
    )
    bucket_window = Window.partitionBy("high", "low").orderBy("at", "node")
    deletion_match = F.first(F.expr("if(at = 0, node, NULL)")).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    substitution_match = F.when(
        F.lag("at").over(bucket_window) == F.col("at"),
        F.lag("node").over(bucket_window),
    )
    edges = deletion_index.select(
        F.col("node").alias("a"),
        F.coalesce(deletion_match, substitution_match).alias("b"),
    )
    return edges.filter("a <> b")


def _fingerprint_pieces(texts: DataFrame) -> DataFrame:
    """Return each ``piece`` of each string with a 128-bit fingerprint of its surrounding context.

    Each string is split twice: at its actual length, and as if it were one character shorter, in
    which case the piece includes the character to be ``deleted``. Piece width grows with the square
    root of the length to avoid quadratic cost on long strings.
    """
    context_sql = (
        "word, size, left(rest, start), substr(rest, start + width + deleted + 1)"
    )
    return (
        _split_first_word(texts)
        .withColumn("deleted", F.explode(F.lit([0, 1])))
        .withColumn("size", F.expr("length(rest) - deleted"))
        .filter("size >= 0")
        .withColumn("width", F.expr(f"greatest(int(sqrt(size)), {_MIN_PIECE_LENGTH})"))
        .withColumn(
            "start", F.explode(F.expr("sequence(0, greatest(size - 1, 0), width)"))
        )
        .selectExpr(
            "node",
            "deleted",
            "substr(rest, start + 1, width + deleted) AS piece",
            f"xxhash64(1, {context_sql}) AS high",
            f"xxhash64(2, {context_sql}) AS low",
        )
    )


def _split_first_word(texts: DataFrame) -> DataFrame:
    """Add ``word`` and ``rest``. For equal ``word``, edit distance depends only on ``rest``."""
    return texts.withColumn("word", first_word("text")).withColumn(
        "rest", F.expr("substr(text, length(word) + 1)")
    )


def _bucket_by_length(texts: DataFrame, tolerance: int) -> DataFrame:
    """Bucket each string by first word and every possible ``size`` of a matching target's ``rest``."""
    sizes_sql = (
        f"sequence(greatest(length(rest) - {tolerance}, 0), length(rest) + {tolerance})"
    )
    return (
        _split_first_word(texts)
        .withColumn("size", F.explode(F.expr(sizes_sql)))
        .selectExpr("text", "rest", "size", "xxhash64(word, size) AS bucket")
    )


def _bucket_by_segment(
    texts: DataFrame, segment_shifts: list[tuple[int, int]], max_edits: int
) -> DataFrame:
    """For each ``(segment, shift)``, remove that part of ``rest`` and hash it into ``bucket``."""
    shifts_sql = ", ".join(f"({segment}, {shift})" for segment, shift in segment_shifts)
    return (
        texts.selectExpr(
            "*",
            "length(rest) - size AS surplus",
            f"inline(array({shifts_sql})) AS (segment, shift)",
        )
        .filter(f"abs(surplus - shift) <= {max_edits} - segment")
        .selectExpr(
            "*",
            f"int(size * segment DIV {max_edits + 1}) + shift AS start",
            f"int(size * (segment + 1) DIV {max_edits + 1}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= size + surplus")
        .selectExpr(
            "text",
            "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
            "size - (stop - start) AS size",
            "xxhash64(bucket, segment, substr(rest, start + 1, stop - start)) AS bucket",
        )
    )


def _match_within_buckets(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    # Spark's size estimates ignore the exploded rows, so hint a sort-merge join to avoid a broadcast.
    candidates = probes.selectExpr("bucket", "text AS probe").join(
        targets.selectExpr("bucket", "text AS target").hint("merge"), "bucket"
    )
    return (
        candidates.filter(first_word("probe") == first_word("target"))
        .withColumn(
            "distance", evaluate_once(F.levenshtein("probe", "target", max_edits))
        )
        .filter("distance >= 0")
        .drop("bucket")
    )
