"""JSON route: refresh subdivisions and members from the service's API responses."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.clock import (
    REFRESH_INTERVAL,
    instant,
    is_refresh_due,
    to_micros,
    resolve_run_time,
)
from ditchbook.operators import merge
from ditchbook.operators.joins import semi_join
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources import responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table


class NoCatalogError(RuntimeError):
    """Raised when no landed catalog passes validation, so the refresh cannot proceed."""


class RefreshResult(NamedTuple):
    """The updated tables and rejected schedule responses from a refresh."""

    subdivisions: DataFrame
    addresses: DataFrame
    rejected_schedules: DataFrame


def refresh_from_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime | None = None,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Upsert the catalog, apply schedules for subdivisions that are due, and mark them refreshed.

    Existing tables are read from ``output_dir``, falling back to ``data_dir`` and then to empty
    tables. Each response is either applied in full or quarantined. Addresses are committed before
    the refresh timestamps, so a failure in between leaves the subdivisions due and a retry
    completes the run. A run is identified by its run time, interval and landed files, so repeating
    a completed run is a no-op.

    Returns both tables as written, combined by ``union_registry_tables``. Raises
    ``NoCatalogError``, leaving them unchanged, if no catalog is accepted.
    """
    now = resolve_run_time(now)
    store = Store(spark, output_dir, seed=data_dir)
    if output_dir:
        store = store.as_writer(_build_run_id(spark, data_dir, now, interval))
    catalogs = responses.materialize_decoded(responses.read_catalogs(spark, data_dir))
    rejected_catalogs_write = store.append_new(
        tables.REJECTED_CATALOGS, responses.rejected(catalogs)
    )
    if responses.accepted(catalogs).isEmpty():
        store.commit(rejected_catalogs_write)
        raise NoCatalogError(
            f"No usable catalog in {data_dir}; rejects are in {store.root}."
        )

    refresh = plan_refresh(
        store.open(tables.API_SUBDIVISIONS),
        store.open(tables.API_ADDRESSES),
        catalogs,
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.SCHEDULE_RESPONSES), "seq"
        ),
        now,
        interval,
    )
    store.commit(
        rejected_catalogs_write,
        store.append_new(tables.REJECTED_SCHEDULES, refresh.rejected_schedules),
        TableWrite(tables.API_ADDRESSES, refresh.addresses),
        TableWrite(tables.API_SUBDIVISIONS, refresh.subdivisions),
    )
    committed_store = store.as_writer(None)
    return union_registry_tables(
        committed_store.read(tables.API_SUBDIVISIONS),
        committed_store.read(tables.API_ADDRESSES),
    )


def _build_run_id(
    spark: SparkSession, data_dir: str, now: datetime, interval: timedelta
) -> str:
    """Build a run ID that is stable across retries, without reading response bodies."""
    metadata_cols = [
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    catalog_hashes, schedule_hashes = (
        read_table(spark, data_dir, table).select(
            F.xxhash64(
                F.lit(table.name), "seq", "request_key", "fetched_at", *metadata_cols
            ).alias("hash")
        )
        for table in (tables.CATALOG_RESPONSES, tables.SCHEDULE_RESPONSES)
    )
    run_hash = F.xxhash64(F.bit_xor("hash"), instant(now), F.lit(to_micros(interval)))
    return f"refresh-{catalog_hashes.union(schedule_hashes).agg(F.hex(run_hash)).first()[0]}"


def plan_refresh(
    subdivisions: DataFrame,
    addresses: DataFrame,
    catalogs: DataFrame,
    schedule_responses: DataFrame,
    now: datetime,
    interval: timedelta = REFRESH_INTERVAL,
) -> RefreshResult:
    """Compute the refreshed tables from existing tables, decoded catalogs and raw schedules."""
    catalog_entries = merge.to_observations(
        responses.explode_catalog_entries(catalogs), "fetched_at"
    )
    merged_subdivisions = materialize(
        merge.merge_subdivisions(subdivisions, catalog_entries)
    )
    due = merged_subdivisions.filter(
        is_refresh_due(F.col("last_scraped_at"), instant(now), interval)
    )

    # Filter to subdivisions that are due before parsing the responses.
    due_responses = semi_join(
        schedule_responses, due.selectExpr("id AS request_key"), ["request_key"]
    )
    # A response whose subdivision ID matches its request key has a known parent, so only the few
    # mismatches need the referential integrity join.
    is_key_mismatch = F.expr("coalesce(subdivision_id <> request_key, false)")
    decoded = responses.materialize_decoded(
        responses.decode_schedules(due_responses), in_doubt=is_key_mismatch
    )
    schedules = decoded.filter(~is_key_mismatch).unionByName(
        responses.reject_unknown_parents(
            decoded.filter(is_key_mismatch), merged_subdivisions
        )
    )

    accepted_schedules = responses.accepted(schedules)
    lines = merge.line_observations(
        responses.explode_schedule_lines(accepted_schedules)
    )
    return RefreshResult(
        subdivisions=merge.mark_subdivisions_refreshed(
            merged_subdivisions, accepted_schedules
        ),
        addresses=merge.merge_members(addresses, lines),
        rejected_schedules=responses.rejected(schedules),
    )


def union_registry_tables(subdivisions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Union both JSON route tables, labeled by ``entity``; ``value`` is the name or address."""
    seen_at_cols = ("first_seen_at", "last_seen_at")
    return addresses.selectExpr(
        "'address' AS entity", "id", "subdivision_id", "address AS value", *seen_at_cols
    ).unionByName(
        subdivisions.selectExpr(
            "'subdivision' AS entity",
            "id",
            "name AS value",
            *seen_at_cols,
            "last_scraped_at",
        ),
        allowMissingColumns=True,
    )


def rebuild_addresses_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the address table from scratch using all archived schedule responses.

    Intended for an initial load or recovery. Schedule lines are applied in fetch order, without
    staleness or referential integrity checks.
    """
    store = Store(spark, output_dir)
    schedules = responses.materialize_decoded(responses.read_schedules(spark, data_dir))
    lines = merge.line_observations(
        responses.explode_schedule_lines(responses.accepted(schedules))
    )
    store.commit(
        store.append_new(tables.REJECTED_SCHEDULES, responses.rejected(schedules)),
        TableWrite(
            tables.API_ADDRESSES,
            merge.aggregate_members(lines).drop(*merge.ARRIVAL_ORDER),
        ),
    )
    return store.read(tables.API_ADDRESSES)


def duplicates_after_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Dry-run a refresh and report the duplicate addresses it would create, keep or resolve."""
    store = Store(spark, data_dir)
    now = resolve_run_time(now)
    before = after = store.open(tables.API_ADDRESSES)
    catalogs = responses.read_catalogs(spark, data_dir)
    if not responses.accepted(catalogs).isEmpty():
        schedules = repartition_for_parallelism(
            store.read(tables.SCHEDULE_RESPONSES), "seq"
        )
        subdivisions = store.open(tables.API_SUBDIVISIONS)
        after = plan_refresh(
            subdivisions, before, catalogs, schedules, now, interval
        ).addresses

    combined = before.select("address").unionByName(after.select("address", "id"), True)
    return (
        combined.groupBy("address")
        .agg(
            F.count_if(F.isnull("id")).alias("members_before"),
            F.count("id").alias("members_after"),
            F.min("id").alias("keeper_id"),
        )
        .filter("members_before > 1 OR members_after > 1")
        .selectExpr(
            "address",
            "members_before",
            "members_after",
            """CASE WHEN members_before < 2 THEN 'new'
                    WHEN members_after < 2 THEN 'resolved'
                    ELSE 'continuing' END AS state""",
            "keeper_id",
        )
    )
