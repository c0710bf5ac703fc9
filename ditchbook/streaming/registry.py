"""Streaming upserts of sightings, responses and pages into the registry tables.

Each stream aggregates new observations with the existing rows in Spark's state store. A batch looks
up and writes only the keys it contains, and never reads the table. Rejected input passes through
the same aggregation under a separate key, so each body is parsed only once.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ditchbook import tables
from ditchbook.functions.text import address_key
from ditchbook.operators import merge
from ditchbook.operators.constraints import has_missing_required
from ditchbook.operators.sightings import REQUIRED_COLUMNS, get_incomplete_sightings
from ditchbook.plans.json_route import union_registry_tables
from ditchbook.sources import pages, responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite
from ditchbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_landed_stream,
    read_repartitioned_stream,
    read_bootstrap_stream,
    run,
)

# Streams also store each row's source seq and position, to break timestamp ties across batches.
MEMBERS = tables.API_ADDRESSES.with_columns("seq BIGINT, position INT")
PAGE_ADDRESSES = tables.PAGE_ADDRESSES.with_columns("seq BIGINT, position INT")


def stream_address_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming sightings into the address table, keeping the latest values per member."""

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        updated, rejected = _split_updated_and_rejected(batch_df)
        store.commit(
            store.append_new(
                tables.REJECTED_SIGHTINGS, get_incomplete_sightings(rejected)
            ),
            _build_update_write(store, MEMBERS, updated),
        )

    query_name = "address_upserts"
    output = Store(spark, output_dir, seed=data_dir)
    sightings = read_landed_stream(spark, data_dir, tables.SIGHTINGS, pace)
    validated = sightings.withColumn(
        "rejected", F.when(has_missing_required(REQUIRED_COLUMNS), F.struct("*"))
    )
    events = _union_streams(
        merge.sighting_observations(validated),
        read_bootstrap_stream(query_name, output, MEMBERS, progress_dir),
    )
    run(
        query_name,
        merge.aggregate_members(events, ["rejected"]),
        apply_batch,
        output,
        progress_dir,
        pace,
    )
    return output.open(tables.API_ADDRESSES)


def stream_schedule_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming schedules, upsert their addresses and mark their subdivisions as refreshed.

    Addresses are committed before their subdivision's ``last_scraped_at``. Returns both tables.
    """

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        updated, rejected = _split_updated_and_rejected(batch_df)
        updated_subdivisions = updated.filter("subdivision IS NOT NULL").selectExpr(
            "subdivision.*", "last_seen_at AS last_scraped_at"
        )
        store.commit(
            store.append_new(tables.REJECTED_SCHEDULES, rejected),
            _build_update_write(store, MEMBERS, updated.filter("is_member")),
            _build_update_write(store, tables.API_SUBDIVISIONS, updated_subdivisions),
        )

    query_name = "schedule_ingest"
    output = Store(spark, output_dir, seed=data_dir)
    members = read_bootstrap_stream(query_name, output, MEMBERS, progress_dir)
    # Subdivisions share the member aggregation, using their refresh times as last_seen_at.
    subdivisions = read_bootstrap_stream(
        query_name, output, tables.API_SUBDIVISIONS, progress_dir
    ).selectExpr(
        "id",
        "false AS is_member",
        "last_scraped_at AS last_seen_at",
        "struct(id, name, first_seen_at, last_seen_at) AS subdivision",
    )
    events = _union_streams(
        _build_schedule_events(
            read_repartitioned_stream(spark, data_dir, tables.SCHEDULE_RESPONSES, pace)
        ),
        members.withColumn("is_member", F.lit(True)),
        subdivisions,
    )
    subdivision_agg = F.max("subdivision").alias("subdivision")
    aggregated = merge.aggregate_members(
        events, ["is_member", "rejected"], [subdivision_agg]
    )
    run(query_name, aggregated, apply_batch, output, progress_dir, pace)
    return union_registry_tables(
        output.open(tables.API_SUBDIVISIONS), output.open(tables.API_ADDRESSES)
    )


def stream_page_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert addresses from incoming pages with their first spelling and first/last seen times."""

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        updated, rejected = _split_updated_and_rejected(batch_df)
        store.commit(
            store.append_new(tables.FAILED_PAGES, pages.failed_pages(rejected)),
            _build_update_write(store, PAGE_ADDRESSES, updated),
        )

    query_name = "page_addresses"
    output = Store(spark, output_dir, seed=data_dir)
    events = _union_streams(
        _build_page_events(
            read_repartitioned_stream(spark, data_dir, tables.SCHEDULE_PAGES, pace)
        ),
        read_bootstrap_stream(query_name, output, PAGE_ADDRESSES, progress_dir),
    )
    aggregated = merge.aggregate_page_addresses(events, ["rejected"])
    run(query_name, aggregated, apply_batch, output, progress_dir, pace)
    return output.open(tables.PAGE_ADDRESSES)


def _build_schedule_events(raw_df: DataFrame) -> DataFrame:
    """Build one event per response, plus one per schedule line if the response is valid."""
    valid_lines_expr = "if(reason IS NULL, lines, array())"
    explode_expr = (
        f"posexplode(array_prepend({valid_lines_expr}, NULL)) AS (position, line)"
    )
    events = responses.decode_schedules(raw_df).selectExpr("*", explode_expr)
    observations = events.selectExpr(
        "position > 0 AS is_member",
        "coalesce(line.memberId, request_key) AS id",
        "subdivision_id",
        "line.address",
        "fetched_at",
        *merge.ARRIVAL_ORDER,
        _rejected_struct_expr(raw_df),
    )
    return merge.to_observations(observations, "fetched_at")


def _build_page_events(raw_df: DataFrame) -> DataFrame:
    """Build one event per address on each valid page, and one per rejected page."""
    addresses = F.when(F.isnull("reason"), pages.address_cells()).otherwise(
        F.array(F.lit(""))
    )
    events = pages.decode_schedule_pages(raw_df).select(
        "*", F.posexplode(addresses).alias("index", "address")
    )
    keyed = events.withColumn("address_id", address_key("request_key", "address"))
    observations = keyed.selectExpr(
        "address_id",
        "request_key AS subdivision_id",
        "address",
        "fetched_at",
        "seq",
        "index + 1 AS position",
        _rejected_struct_expr(raw_df),
    )
    return merge.to_observations(observations, "fetched_at")


def _rejected_struct_expr(raw_df: DataFrame) -> str:
    return f"if(reason IS NULL, NULL, struct({', '.join(raw_df.columns)}, reason)) AS rejected"


def _union_streams(*streams: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def _split_updated_and_rejected(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into updated rows and rejected raw input."""
    materialized = materialize(batch_df)
    return materialized.filter("rejected IS NULL"), materialized.filter(
        "rejected IS NOT NULL"
    ).select("rejected.*")


def _build_update_write(
    store: Store, table: tables.Table, updated: DataFrame
) -> TableWrite:
    """Build an upsert, or a replace for the first batch, which includes all bootstrapped rows."""
    df = updated.select(StructType.fromDDL(table.schema).names)
    return TableWrite(table, df, "upsert" if store.holds(table) else "replace")
