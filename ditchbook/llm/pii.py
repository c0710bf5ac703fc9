"""Detect and mask personal data (PII) by bootstrapping from identifiers with known formats.

Emails, IP addresses, card numbers and international phone numbers are the seeds. The words around
them become context patterns, such as "call me on <number>". Patterns and the values they match form
a bipartite graph that Spark scores iteratively: a pattern is trusted if its values are of one known
kind, and a value becomes known if trusted patterns match it. This finds identifiers with no fixed
format, such as a phone number without its country code.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.llm.columns import with_lookup_columns, document_key, unique_column_name
from ditchbook.llm.pii_mentions import extract_mentions
from ditchbook.operators.joins import lookup_join, anti_join
from ditchbook.sources.scratch import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and penalties for pattern bootstrapping.

    A pattern's confidence is ``support / (support + prior + penalties)``. Support is the total
    weight of its values of one kind, and penalties apply to its other values. With the defaults,
    a pattern needs four distinct values to be trusted.
    """

    min_confidence: float = 0.75
    prior: float = 1.0
    other_kind_penalty: float = 2.0
    unknown_penalty: float = 0.25
    # Maximum weight of a discovered value relative to a seed. Limits semantic drift.
    damping: float = 0.9
    max_passes: int = 4


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column listing the PII in the full ``text``, ordered by position.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a
    ``confidence``, and a ``base`` flag set if it was detected by format alone. Spans of different
    kinds can overlap. ``seeds`` may supply additional known identifiers as ``kind`` and ``value``,
    including new kinds.

    Null and empty texts have no spans. Duplicate values count as evidence only once, and ties
    between kinds resolve to the name that sorts last. All rows are preserved, including duplicates
    and rows with a null ID. An existing ``spans`` column is overwritten.
    """
    annotated = with_lookup_columns(
        docs, document_key(), _spans_by_document(docs, seeds, settings)
    )
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, leaving the rest as is.

    Overlapping spans are merged and masked with the first span's kind. Null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    doc_spans = _spans_by_document(docs, seeds, settings).withColumnRenamed(
        "spans", spans_col
    )
    text_to_mask = F.when(F.col(spans_col).isNotNull(), F.make_valid_utf8("text"))
    masked = F.coalesce(
        F.arrow_udf(_mask_batch, "STRING")(text_to_mask, spans_col), "text"
    )
    return (
        with_lookup_columns(docs, document_key(), doc_spans)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return each ``pattern`` that meets the threshold, with its ``kind`` and ``confidence``.

    Patterns are scored against ``known_values``. ``edges`` must have one row per ``pattern`` and
    ``value``, with the pattern's distinct value count in ``values``.
    """
    by_kind = (
        lookup_join(edges, known_values, "value", "inner")
        .groupBy("pattern", "values", "kind")
        .agg(
            _exact_sum(F.col("confidence")).alias("weight"), F.count("*").alias("known")
        )
    )
    totals = by_kind.groupBy("pattern", "values").agg(
        F.max(F.struct("weight", "kind")).alias("best"),
        _exact_sum(F.col("weight")).alias("weight"),
        F.sum("known").alias("known"),
    )
    support = F.col("best.weight")
    penalty = (
        settings.prior
        + settings.other_kind_penalty * (F.col("weight") - support)
        + settings.unknown_penalty * (F.col("values") - F.col("known"))
    )
    scored = totals.select(
        "pattern", "best.kind", (support / (support + penalty)).alias("confidence")
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)


def _spans_by_document(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    mentions = docs.select(
        document_key().alias("key"), F.inline(extract_mentions("text"))
    )
    mentions = materialize(mentions.withColumn("value", _digest("value")))

    seed_values = mentions.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(_digest("value"), "kind"))
    seed_values = seed_values.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    known_values = _expand_seeds(
        mentions,
        materialize(seed_values).withColumn("confidence", F.lit(1.0)),
        settings,
    )

    base_mentions = mentions.filter("base").withColumn("confidence", F.lit(1.0))
    inferred_mentions = lookup_join(
        mentions.filter("NOT base").drop("kind"), known_values, "value", "inner"
    )
    spans = F.sort_array(
        F.collect_set(F.struct("start", "end", "kind", "confidence", "base"))
    )
    return (
        base_mentions.unionByName(inferred_mentions)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _expand_seeds(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the seeds and every bootstrapped ``value``, with ``kind`` and ``confidence``."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    # A pattern with a single value cannot propagate a label to any other value.
    value_counts = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("values"))
        .filter(F.col("values") > 1)
    )
    edges = materialize(lookup_join(edges, value_counts, "pattern", "inner"))

    known_values, count = seeds, 0
    for _ in range(settings.max_passes):
        trusted_edges = lookup_join(
            edges,
            select_trusted_patterns(edges, known_values, settings),
            "pattern",
            "inner",
        )
        # Noisy-OR: the probability that at least one of a value's patterns is correct.
        confidence = 1 - F.exp(
            _exact_sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9))))
        )
        best_kinds = (
            trusted_edges.groupBy("value", "kind")
            .agg((settings.damping * confidence).alias("confidence"))
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        )
        discovered = materialize(
            anti_join(best_kinds.select("value", "best.*"), seeds, ["value"])
        )
        known_values = seeds.unionByName(discovered)
        prev_count = count
        count = discovered.count()
        if count == prev_count:
            break
    return known_values


def _digest(col_name: str) -> Column:
    """Return a compact, case-insensitive hash of an identifier."""
    return F.unhex(F.md5(F.lower(col_name)))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, because a floating-point sum would depend on row order."""
    return F.sum(value.cast("DECIMAL(28, 9)")).cast("double")


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_mask, texts.to_pylist(), spans.to_pylist()), pa.string())


def _mask(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
