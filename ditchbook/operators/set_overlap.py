"""Jaccard set similarity search using rare items and MinHash locality-sensitive hashing (LSH)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.sources.scratch import materialize

# Probability of missing a pair exactly at the threshold. It drops quickly at higher similarity.
FALSE_NEGATIVE_RATE = 0.001

# An item with more owners than this is common. Its owners are paired by LSH, not by a self-join.
COMMON_ABOVE = 16

# Larger sets are split into slices of about this many items to spread hashing across tasks.
ITEMS_PER_SLICE = 2_000

# Band width is chosen so that a pair at the threshold collides in about one in this many bands.
_BANDS_PER_HIT = 32
_MAX_BAND_WIDTH = 16

# Target number of (item, band) pairs hashed per task, so that the MinHash state fits in memory.
_HASHES_PER_TASK = 1_000_000


def find_similar_sets(
    memberships: DataFrame,
    threshold: float,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return owner pairs ``a < b`` whose sets have Jaccard ``similarity`` of at least ``threshold``.

    ``memberships`` must contain distinct ``(owner, item)`` rows. Candidates come from rare items and
    MinHash bands, so sharing a common item is not enough to pair two sets. Exact similarity is then
    computed for each candidate, so there are no false positives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    memberships = materialize(memberships)
    shared_items = memberships.groupBy("item").count().filter("count > 1")
    shared_memberships = materialize(semi_join(memberships, shared_items, ["item"]))
    candidates = find_candidate_pairs(
        memberships, shared_memberships, threshold, false_negative_rate
    )

    smaller_set_items = candidates.join(
        shared_memberships.selectExpr("owner AS smaller", "item"), "smaller"
    )
    larger_set_items = shared_memberships.selectExpr("owner AS larger", "item")
    return (
        semi_join(smaller_set_items, larger_set_items, ["larger", "item"])
        .groupBy("smaller", "larger", "total_size")
        .agg(F.count("*").alias("overlap"))
        .selectExpr(
            "least(smaller, larger) AS a",
            "greatest(smaller, larger) AS b",
            "overlap / (total_size - overlap) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def find_candidate_pairs(
    memberships: DataFrame,
    shared_memberships: DataFrame,
    threshold: float,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return candidate owner pairs ``(smaller, larger)`` with their ``total_size``.

    ``shared_memberships`` contains the rows for items with multiple owners. Sets with too few shared
    items cannot meet the threshold and are pruned. Pairs that could meet it on common items alone
    must collide in an LSH band. All other pairs must share a rare item, an exact check that avoids
    generating hundreds of band keys.
    """
    relaxed_threshold = threshold * (1 - 1e-9)
    hashed_memberships, shared_memberships = (
        df.select("owner", F.xxhash64("item").alias("code"))
        for df in (memberships, shared_memberships)
    )
    item_flags = shared_memberships.groupBy("code").agg(
        (F.count("*") > COMMON_ABOVE).alias("is_common")
    )
    shared_memberships = materialize(
        lookup_join(shared_memberships, item_flags, "code")
    )
    shared_counts = shared_memberships.groupBy("owner").agg(
        F.count("*").alias("shared"), F.count_if("is_common").alias("common")
    )
    set_stats = materialize(
        hashed_memberships.groupBy("owner")
        .agg(F.count("*").alias("size"), F.bit_xor("code").alias("content"))
        .join(shared_counts, "owner")
        .filter(F.col("shared") >= relaxed_threshold * F.col("size"))
        .drop("shared")
    )
    rare_item_pairs = _pairs_by_rare_items(
        shared_memberships.filter("NOT is_common"), set_stats, relaxed_threshold
    )
    return rare_item_pairs.union(
        _pairs_by_bands(
            hashed_memberships, set_stats, relaxed_threshold, false_negative_rate
        )
    )


def _meets_jaccard_threshold(overlap: str, total_size: str, threshold: float) -> Column:
    """Check whether two sets with the given ``overlap`` and ``total_size`` meet the threshold."""
    return F.expr(overlap) * (1 + threshold) >= F.expr(total_size) * threshold


def _pairs_by_rare_items(
    rare_memberships: DataFrame, set_stats: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs that need rare items to meet the threshold.

    The self-join fan-out is at most ``COMMON_ABOVE`` per row.
    """
    items_with_stats = lookup_join(rare_memberships, set_stats, "owner", "inner")
    return (
        items_with_stats.alias("s")
        .join(items_with_stats.alias("l"), "code")
        .filter("(s.size, s.owner) < (l.size, l.owner)")
        .filter(F.col("s.size") >= threshold * F.col("l.size"))
        .groupBy(
            F.expr("s.owner AS smaller"),
            F.expr("l.owner AS larger"),
            F.expr("s.size + l.size AS total_size"),
            F.expr("least(s.common, l.common) AS common"),
        )
        .agg(F.count("*").alias("rare"))
        .filter(~_meets_jaccard_threshold("common", "total_size", threshold))
        .filter(_meets_jaccard_threshold("common + rare", "total_size", threshold))
        .select("smaller", "larger", "total_size")
    )


def _pairs_by_bands(
    hashed_memberships: DataFrame,
    set_stats: DataFrame,
    threshold: float,
    false_negative_rate: float,
) -> DataFrame:
    """Return LSH candidate pairs that could meet the threshold on common items alone.

    Identical sets collide in every band, so they are deduplicated by their ``content`` hash before
    the join and expanded back to all owners afterwards.
    """
    set_stats = set_stats.filter(F.col("common") >= threshold * F.col("size"))
    distinct_sets = set_stats.groupBy("content", "size", "common").agg(
        F.min("owner").alias("owner")
    )
    items_with_stats = materialize(
        lookup_join(hashed_memberships, distinct_sets, "owner", "inner").drop("owner")
    )
    band_keys = materialize(
        _band_keys(items_with_stats, threshold, false_negative_rate)
    )
    colliding_pairs = (
        band_keys.filter(_meets_jaccard_threshold("common", "2 * size", threshold))
        .alias("s")
        .join(band_keys.alias("l"), "band_key")
        .filter("(s.size, s.content) <= (l.size, l.content)")
        .filter(
            _meets_jaccard_threshold(
                "least(s.common, l.common)", "s.size + l.size", threshold
            )
        )
        .selectExpr(
            "s.content AS one", "l.content AS other", "s.size + l.size AS total_size"
        )
        .distinct()
    )
    return (
        colliding_pairs.join(
            set_stats.selectExpr("content AS one", "owner AS smaller"), "one"
        )
        .join(set_stats.selectExpr("content AS other", "owner AS larger"), "other")
        .filter("one <> other OR smaller < larger")
        .select("smaller", "larger", "total_size")
    )


def _band_keys(
    items_with_stats: DataFrame, threshold: float, false_negative_rate: float
) -> DataFrame:
    """Compute each set's ``band_key`` values. Items are shuffled once, before exploding by band."""
    band_width = min(
        max(round(math.log(1 / _BANDS_PER_HIT, threshold)), 2), _MAX_BAND_WIDTH
    )
    # Drop bands where one item is the minimum for every hash, as they would pair all sets containing
    # a placeholder. Sets small enough to match on a single item are keyed by each item instead.
    collision_rate = threshold**band_width * (1 - 2 ** (1 - band_width))
    num_bands = math.ceil(math.log(false_negative_rate, 1 - collision_rate))
    minhash_aggs = [
        F.min_by("code", F.xxhash64("draw", F.lit(seed))) for seed in range(band_width)
    ]

    def hash_bands(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
            .withColumn("draw", F.xxhash64("code", "band"))
            .groupBy("content", "size", "common", "band")
            .agg(F.array(*minhash_aggs).alias("winners"))
            .filter(F.size(F.array_distinct("winners")) > 1)
            .select(
                "content",
                "size",
                "common",
                F.xxhash64("band", "winners").alias("band_key"),
            )
        )

    num_partitions = 1 + items_with_stats.count() * num_bands // _HASHES_PER_TASK
    num_slices = F.ceil(F.col("size") / ITEMS_PER_SLICE)
    unsliced = items_with_stats.filter(num_slices == 1).repartition(
        num_partitions, "content"
    )
    sliced = items_with_stats.filter(num_slices > 1).repartition(
        num_partitions, "content", F.pmod("code", num_slices)
    )
    single_item_keys = items_with_stats.filter(
        F.col("size") <= 1 / threshold
    ).selectExpr("content", "size", "1 AS common", "code AS band_key")
    return hash_bands(unsliced).union(hash_bands(sliced)).union(single_item_keys)
