"""Joins that tolerate skewed keys.

None of these joins forces a broadcast. Spark broadcasts a side if it estimates it to be small
enough, and shuffles otherwise.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.clock import elapsed_micros, to_micros, time_bucket
from ditchbook.functions.evaluation import evaluate_once


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    The join is null-safe. This also lets adaptive query execution (AQE) split a hot key across
    tasks: AQE only does so when both sides come directly from a shuffle, and with plain equality a
    ``lookup_df`` already grouped by the join key would not be shuffled again.
    """
    if how == "inner":
        # An inner join would let Spark broadcast ``df``, whose size it underestimates after
        # parsing or exploding.
        joined = lookup_join(df, lookup_df.withColumn("_found", F.lit(True)), on)
        return (
            joined.withColumn("_found", evaluate_once(F.col("_found")))
            .filter("_found")
            .drop("_found")
        )
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match in ``keys_df`` on the join keys."""
    return lookup_join(df, keys_df.select(*on), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``keys_df`` on the join keys."""
    return lookup_join(df, keys_df.select(*on), on, "left_anti")


def prefix_join(
    df: DataFrame,
    text_column: str,
    prefixes: DataFrame,
    prefix_column: str,
    min_length: int = 1,
) -> DataFrame:
    """Join each row to every prefix that its ``text_column`` value starts with.

    ``prefixes`` must be distinct and at least ``min_length`` long. Each string is truncated to stems
    whose lengths double from ``min_length``. Each stem looks up the lengths of the prefixes that
    start with it and are less than twice as long. Only those lengths are checked, with an equi-join,
    so strings are never paired with prefixes that only partially match.
    """

    def doubling_count_sql(column: str) -> str:
        return f"length(bin(length({column}) DIV {min_length})) - 1"

    lengths_by_stem = prefixes.groupBy(
        F.expr(
            f"left({prefix_column}, {min_length} << ({doubling_count_sql(prefix_column)}))"
        ).alias("_stem")
    ).agg(F.collect_set(F.length(prefix_column)).alias("_lengths"))
    exploded = df.withColumn(
        "_step", F.explode(F.expr(f"sequence(0, {doubling_count_sql(text_column)})"))
    )
    stems = exploded.withColumn(
        "_stem", F.expr(f"left({text_column}, {min_length} << _step)")
    )
    candidates = (
        lookup_join(stems, lengths_by_stem, "_stem")
        # A plain explode would turn this into an inner join; see ``lookup_join``.
        .withColumn("_length", F.explode_outer("_lengths"))
        .filter(F.col("_length") <= F.length(text_column))
        .select(*df.columns, F.left(text_column, "_length").alias(prefix_column))
    )
    return semi_join(candidates, prefixes, [prefix_column])


def time_range_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_columns: tuple[str, str],
    tolerance: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` where ``time_columns`` differ by at most ``tolerance`` in either direction.

    The join key includes a time bucket, which spreads a hot key across buckets and limits
    comparisons to the same or adjacent buckets. ``how`` must be ``inner`` or ``left``.
    """
    left_time, right_time = time_columns
    bucket_width = max(tolerance, timedelta(microseconds=1))
    right_bucket = time_bucket(right_time, bucket_width)
    right_exploded = right.withColumnRenamed(key, "_key").withColumn(
        "_bucket", F.explode(F.sequence(right_bucket - 1, right_bucket + 1))
    )
    conditions = [
        F.col(key) == F.col("_key"),
        time_bucket(left_time, bucket_width) == F.col("_bucket"),
        F.abs(elapsed_micros(left_time, right_time)) <= to_micros(tolerance),
    ]
    return left.join(right_exploded, conditions, how).drop("_key", "_bucket")
