"""Upsert observations into the registry's keyed tables.

In every merge, a new key takes its first-seen time from its first observation, and stored rows with
no observation are unchanged. Observations are first reduced to one row per key, with partial
aggregation before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.sources.scratch import materialize

ARRIVAL_ORDER = ("seq", "position")

_MEMBER_VALUE_COLUMNS = ("subdivision_id", "address", "last_seen_at")


def to_observations(df: DataFrame, time_column: str) -> DataFrame:
    """Replace ``time_column`` with ``first_seen_at`` and ``last_seen_at``, both set to its value."""
    return df.withColumns(
        {"first_seen_at": F.col(time_column), "last_seen_at": F.col(time_column)}
    ).drop(time_column)


def line_observations(lines: DataFrame) -> DataFrame:
    """Convert schedule lines to member observations."""
    return to_observations(
        lines.drop("request_key").withColumnRenamed("member_id", "id"), "fetched_at"
    )


def sighting_observations(sightings: DataFrame) -> DataFrame:
    """Convert sightings to member observations, treating each as a single-line delivery."""
    lines = sightings.withColumnRenamed("member_id", "id").withColumn(
        "position", F.lit(1)
    )
    return to_observations(lines, "observed_at")


def collapse_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key.

    The ``first`` columns come from the first row by ``order_by``, and ``last`` from the last row.
    """
    agg_specs = {"_first": (F.min_by, first), "_last": (F.max_by, last)}
    aggs = {
        alias: agg_func(F.struct(*columns), F.struct(*order_by)).alias(alias)
        for alias, (agg_func, columns) in agg_specs.items()
        if columns
    }
    return (
        df.groupBy(*keys)
        .agg(*aggs.values())
        .select(*keys, *[f"{alias}.*" for alias in aggs])
    )


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Insert new keys from ``incoming`` and overwrite ``update_columns`` for existing keys.

    ``key`` must be unique on both sides. Incoming nulls overwrite stored values, and columns missing
    from ``incoming`` are null in inserted rows.
    """
    old = stored.select(key, F.struct("*").alias("old"))
    new = incoming.select(key, F.struct("*").alias("new"))

    def build_merge_expr(column: str) -> str:
        if column not in incoming.columns:
            return f"old.{column}"
        preferred, fallback = (
            ("new", "old") if column in update_columns else ("old", "new")
        )
        return f"if({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    return old.join(new, key, "full").selectExpr(*map(build_merge_expr, stored.columns))


def upsert_incremental(
    stored: DataFrame, incoming: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Run ``upsert`` on a large table where a batch may affect only a few rows.

    A full outer join always shuffles both sides. Materializing ``incoming`` tells Spark its size, so
    if it is small enough to broadcast, unmatched rows pass through without a shuffle.
    """
    incoming = materialize(incoming)
    matched, unmatched = (
        stored.join(incoming, key, how) for how in ("left_semi", "left_anti")
    )
    return upsert(matched, incoming, key, update_columns).unionByName(unmatched)


def merge_subdivisions(
    stored: DataFrame, observations: DataFrame, key: str = "id"
) -> DataFrame:
    """Upsert subdivisions, taking ``name`` and ``last_seen_at`` from the last row to arrive."""
    update_columns = ["name", "last_seen_at"]
    incoming = collapse_by_key(
        observations, [key], ARRIVAL_ORDER, ["first_seen_at"], update_columns
    )
    return upsert(stored, incoming, key, update_columns)


def merge_members(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert members using the last observation to arrive, even if its timestamp is older."""
    incoming = collapse_by_key(
        observations, ["id"], ARRIVAL_ORDER, ["first_seen_at"], _MEMBER_VALUE_COLUMNS
    )
    return upsert_incremental(stored, incoming, "id", _MEMBER_VALUE_COLUMNS)


def merge_page_addresses(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert addresses in arrival order, keeping the first spelling and the last ``last_seen_at``."""
    insert_only_columns = ["subdivision_id", "address", "first_seen_at"]
    incoming = collapse_by_key(
        observations,
        ["address_id"],
        ARRIVAL_ORDER,
        insert_only_columns,
        ["last_seen_at"],
    )
    return upsert_incremental(stored, incoming, "address_id", ["last_seen_at"])


def mark_subdivisions_refreshed(
    subdivisions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Set each requested subdivision's ``last_scraped_at`` from its last response to arrive."""
    refresh_times = responses.groupBy(F.col("request_key").alias("id")).agg(
        F.max_by("fetched_at", "seq").alias("marked_at")
    )
    return (
        subdivisions.join(refresh_times, "id", "left")
        .withColumn("last_scraped_at", F.coalesce("marked_at", "last_scraped_at"))
        .drop("marked_at")
    )


def aggregate_members(
    observations: DataFrame,
    extra_keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one observation per member, with its full time range and latest values.

    Re-aggregating partial results is equivalent to aggregating all inputs at once, so arrival order
    does not matter. A stored row (null ``seq``) has the lowest priority when timestamps tie.

    A streaming query is limited to one aggregation, so it can extend this one through ``extra_keys``
    and ``extra_aggs``.
    """
    latest = F.max(
        F.struct("last_seen_at", *ARRIVAL_ORDER, "subdivision_id", "address")
    )
    aggregated = (
        observations.groupBy("id", *extra_keys)
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            latest.alias("latest"),
            *extra_aggs,
        )
        .select("*", "latest.*")
        .drop("latest")
    )
    member_columns = (
        "id",
        "subdivision_id",
        "address",
        "first_seen_at",
        "last_seen_at",
    )
    return aggregated.select(*member_columns, *aggregated.drop(*member_columns).columns)


def aggregate_page_addresses(
    observations: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one observation per address key, with its full time range and first spelling.

    As with ``aggregate_members``, arrival order does not matter. A stored row (null ``seq``) keeps
    its spelling even if an incoming observation has an earlier timestamp.
    """
    sort_key = F.struct(F.isnotnull("seq"), "first_seen_at", *ARRIVAL_ORDER)
    first = F.min_by(F.struct("subdivision_id", "address", *ARRIVAL_ORDER), sort_key)
    return (
        observations.groupBy("address_id", *extra_keys)
        .agg(
            first.alias("first"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .select("address_id", "first.*", "first_seen_at", "last_seen_at", *extra_keys)
    )
