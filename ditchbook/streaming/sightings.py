"""Streaming jobs that incrementally maintain tables derived from the sightings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock
from ditchbook.operators.duplicates import shared_addresses
from ditchbook.operators.joins import lookup_join, semi_join, anti_join
from ditchbook.operators.merge import collapse_by_key
from ditchbook.operators.sightings import (
    get_complete_sightings,
    get_incomplete_sightings,
)
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table
from ditchbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    daily_log_table,
    read_landed_stream,
    read_log_near_batch,
    run,
)
from ditchbook.tables import Table

OBSERVATION_LOG = daily_log_table(
    "observation_log",
    "member_id STRING, subdivision_id STRING, address STRING, observed_at TIMESTAMP",
)
NEW_MEMBERS = Table(
    "new_members",
    "member_id STRING, subdivision_id STRING, subdivision_name STRING, address STRING,"
    " first_seen_at TIMESTAMP",
    ("member_id",),
)
SHARED_ADDRESSES = Table(
    "shared_addresses",
    "address STRING, member_count BIGINT, keeper_id STRING",
    ("address",),
)
WEEKLY_COVERAGE = Table(
    "weekly_coverage",
    "window_start TIMESTAMP, subdivision_id STRING, sighting_count BIGINT, member_count BIGINT",
    ("window_start", "subdivision_id"),
)

_CURRENT_ADDRESSES = Table("current_addresses", "id STRING, address STRING", ("id",))
_COUNTED_SIGHTINGS = daily_log_table(
    "counted_sightings", "seq BIGINT, member_id STRING, subdivision_id STRING"
)
_COVERAGE_DELTAS = daily_log_table("coverage_gains", WEEKLY_COVERAGE.schema)
_WINDOW_DAYS = clock.REFRESH_INTERVAL.days
_BLOCK_DAYS = 64


def stream_dedupe_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate sightings on every column except ``seq`` and append them to the observation log.

    No streaming state is needed: each micro-batch is anti-joined against the log partitions for
    its own days.
    """

    def apply_batch(sightings: DataFrame, store: Store) -> None:
        observations = _with_day(get_complete_sightings(sightings)).drop("seq")
        existing_observations = read_log_near_batch(
            store, OBSERVATION_LOG, observations
        )
        new_observations = anti_join(
            observations.distinct(), existing_observations, observations.columns
        )
        store.commit(
            store.append_new(
                tables.REJECTED_SIGHTINGS, get_incomplete_sightings(sightings)
            ),
            TableWrite(OBSERVATION_LOG, new_observations, "append"),
        )

    output_store = Store(spark, output_dir)
    stream = read_landed_stream(spark, data_dir, tables.SIGHTINGS, pace)
    run("dedupe_sightings", stream, apply_batch, output_store, progress_dir, pace)
    return output_store.open(OBSERVATION_LOG).drop("day")


def stream_new_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the earliest sighting of each member that is not in the registry.

    A late-arriving sighting with an earlier event time updates the member's row.
    """
    known_members = read_table(spark, data_dir, tables.API_ADDRESSES).selectExpr(
        "id AS member_id"
    )
    subdivision_names = read_table(spark, data_dir, tables.API_SUBDIVISIONS).selectExpr(
        "id AS subdivision_id", "name AS subdivision_name"
    )

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        # Materialize the micro-batch first so that it updates the streaming state exactly once.
        enriched_members = lookup_join(
            materialize(batch_df), subdivision_names, "subdivision_id"
        )
        store.commit(TableWrite(NEW_MEMBERS, enriched_members, "upsert"))

    # Filter out known members before aggregating, so state is kept only for new members.
    sightings = get_complete_sightings(
        read_landed_stream(spark, data_dir, tables.SIGHTINGS, pace)
    )
    earliest_sightings = collapse_by_key(
        anti_join(sightings, known_members, ["member_id"]),
        ["member_id"],
        ["observed_at", "seq"],
        first=["subdivision_id", "address", "observed_at"],
    ).withColumnRenamed("observed_at", "first_seen_at")
    output_store = Store(spark, output_dir)
    run(
        "new_members", earliest_sightings, apply_batch, output_store, progress_dir, pace
    )
    return output_store.open(NEW_MEMBERS)


def stream_duplicate_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the table of shared addresses, deleting those that are no longer shared.

    Each member's latest address is kept in the state store. A micro-batch recounts only the
    addresses its members moved from or to, which requires a scan of the current addresses.
    """

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        updates = materialize(batch_df)
        if not store.holds(_CURRENT_ADDRESSES):
            shared_write = TableWrite(SHARED_ADDRESSES, shared_addresses(updates))
            store.commit(TableWrite(_CURRENT_ADDRESSES, updates), shared_write)
            return
        previous_addresses = semi_join(
            store.read(_CURRENT_ADDRESSES), updates, ["id"]
        ).toDF("id", "former")
        changes = materialize(
            lookup_join(updates, previous_addresses, "id").filter(
                "NOT address <=> former"
            )
        )
        store.commit(TableWrite(_CURRENT_ADDRESSES, changes.drop("former"), "upsert"))

        affected_addresses = changes.selectExpr(
            "explode(array(address, former)) AS address"
        ).dropna()
        current_addresses = store.as_writer(None).read(_CURRENT_ADDRESSES)
        updated_counts = shared_addresses(
            semi_join(current_addresses, affected_addresses, ["address"])
        )
        store.commit(
            TableWrite(
                SHARED_ADDRESSES,
                updated_counts,
                "upsert",
                removed=affected_addresses.distinct(),
            )
        )

    sightings = get_complete_sightings(
        read_landed_stream(spark, data_dir, tables.SIGHTINGS, pace)
    )
    latest_addresses = collapse_by_key(
        sightings, ["member_id"], ["observed_at", "seq"], last=["address"]
    )
    output_store = Store(spark, output_dir)
    run(
        "duplicate_addresses",
        latest_addresses.toDF("id", "address"),
        apply_batch,
        output_store,
        progress_dir,
        pace,
    )
    return output_store.open(SHARED_ADDRESSES)


def stream_weekly_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count sightings and distinct members per subdivision over one-week sliding windows.

    A window starts at every UTC midnight. Each micro-batch increments the stored counts only for
    sightings whose ``seq`` has not been counted, and for windows in which a member had not yet
    been seen. It reads only the log partitions near its own days.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*WEEKLY_COVERAGE.key, "day").agg(
            F.sum("sighting_count").alias("sighting_count"),
            F.sum("member_count").alias("member_count"),
        )

    def apply_batch(sightings: DataFrame, store: Store) -> None:
        counted_sightings = read_log_near_batch(
            store, _COUNTED_SIGHTINGS, sightings, days=_WINDOW_DAYS - 1
        )
        new_sightings = anti_join(sightings.distinct(), counted_sightings, ["seq"])
        store.commit(TableWrite(_COUNTED_SIGHTINGS, new_sightings, "append"))
        deltas = materialize(
            sum_counts(
                _compute_coverage_deltas(
                    store.own_write(_COUNTED_SIGHTINGS), counted_sightings
                )
            )
        )
        prior_deltas = semi_join(
            read_log_near_batch(store, _COVERAGE_DELTAS, deltas),
            deltas,
            WEEKLY_COVERAGE.key,
        )
        store.commit(
            TableWrite(_COVERAGE_DELTAS, deltas, "append"),
            TableWrite(
                WEEKLY_COVERAGE,
                sum_counts(deltas.unionByName(prior_deltas)).drop("day"),
                "upsert",
            ),
        )

    output_store = Store(spark, output_dir)
    stream = _with_day(
        get_complete_sightings(
            read_landed_stream(spark, data_dir, tables.SIGHTINGS, pace)
        )
    )
    run(
        "coverage",
        stream.drop("address", "observed_at"),
        apply_batch,
        output_store,
        progress_dir,
        pace,
    )
    return output_store.open(WEEKLY_COVERAGE)


def _with_day(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("day", clock.time_bucket("observed_at", clock.DAY))


def _compute_sighting_deltas(new_sightings: DataFrame) -> DataFrame:
    """Count new sightings per subdivision and day, exploded to one row per window ``start``."""
    return (
        new_sightings.groupBy("subdivision_id", "day")
        .agg(F.count("*").alias("sighting_count"))
        .withColumn(
            "start", F.explode(F.expr(f"sequence(day - {_WINDOW_DAYS - 1}, day)"))
        )
    )


def _compute_member_deltas(
    new_sightings: DataFrame, counted_sightings: DataFrame
) -> DataFrame:
    """Count the members that ``new_sightings`` add to each window, excluding those already counted.

    Each member's windows are encoded as bitmasks over blocks of days, which avoids shuffling a
    sighting once for every window that contains it.
    """
    member_key = ["subdivision_id", "member_id"]
    prior_sightings = semi_join(
        counted_sightings, new_sightings.select(*member_key).distinct(), member_key
    )
    flagged_sightings = new_sightings.withColumn("is_new", F.lit(True)).union(
        prior_sightings.withColumn("is_new", F.lit(False))
    )
    week_mask = f"{2**_WINDOW_DAYS - 1}L"
    window_mask_expr = f"if(first < block, {week_mask} >> int(block - first), {week_mask} << int(first - block))"
    block_starts_expr = (
        f"sequence(first - pmod(first, {_BLOCK_DAYS}), day, {_BLOCK_DAYS})"
    )
    return (
        flagged_sightings.withColumn("first", F.col("day") - (_WINDOW_DAYS - 1))
        .withColumn("block", F.explode(F.expr(block_starts_expr)))
        .withColumn("windows", F.expr(window_mask_expr))
        .groupBy(*member_key, "block")
        .agg(F.expr("bit_or(windows) & ~bit_or(if(is_new, 0, windows)) AS gained"))
        .groupBy("subdivision_id", "block", "gained")
        .agg(F.count("*").alias("member_count"))
        .withColumn("bit", F.explode(F.expr(f"sequence(0, {_BLOCK_DAYS - 1})")))
        .filter("bit_get(gained, bit) = 1")
        .withColumn("start", F.expr("block + bit"))
    )


def _compute_coverage_deltas(
    new_sightings: DataFrame, counted_sightings: DataFrame
) -> DataFrame:
    """Return the count increments from ``new_sightings`` as rows of the coverage table."""
    deltas = _compute_sighting_deltas(new_sightings).unionByName(
        _compute_member_deltas(new_sightings, counted_sightings),
        allowMissingColumns=True,
    )
    return deltas.selectExpr(
        f"timestamp_micros(start * {clock.to_micros(clock.DAY)}) AS window_start",
        "subdivision_id",
        "coalesce(sighting_count, 0) AS sighting_count",
        "coalesce(member_count, 0) AS member_count",
        "start AS day",
    )
