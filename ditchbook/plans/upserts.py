"""Standalone upsert jobs for the JSON route's tables.

The target table is read from ``output_dir``, falling back to ``data_dir`` and then to an empty
table. Each job is idempotent and returns the table as written.
"""

from pyspark.sql import DataFrame, SparkSession

from ditchbook import tables
from ditchbook.operators import merge
from ditchbook.operators.sightings import validate_sightings
from ditchbook.sources import responses
from ditchbook.sources.store import Store, TableWrite, read_table


def upsert_subdivisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert subdivisions from landed catalogs, preserving first-seen and refresh timestamps."""
    store = Store(spark, output_dir, seed=data_dir)
    entries = responses.explode_catalog_entries(
        responses.read_catalogs(spark, data_dir)
    )
    merged = merge.merge_subdivisions(
        store.open(tables.API_SUBDIVISIONS),
        merge.to_observations(entries, "fetched_at"),
    )
    return store.replace(tables.API_SUBDIVISIONS, merged)


def upsert_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sightings into the address table in arrival order (last write wins).

    Sightings that lack a required value or reference an unknown subdivision are quarantined.
    """
    store = Store(spark, output_dir, seed=data_dir)
    sightings = validate_sightings(
        read_table(spark, data_dir, tables.SIGHTINGS),
        store.open(tables.API_SUBDIVISIONS),
    )
    observations = merge.sighting_observations(sightings.filter("reason IS NULL"))
    merged = merge.merge_members(store.open(tables.API_ADDRESSES), observations)
    rejected = sightings.filter("reason IS NOT NULL").distinct()
    store.commit(
        store.append_new(tables.REJECTED_SIGHTINGS, rejected),
        TableWrite(tables.API_ADDRESSES, merged),
    )
    return store.read(tables.API_ADDRESSES)


def mark_refreshed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark each stored subdivision refreshed at the fetch time of its last valid schedule to arrive."""
    store = Store(spark, output_dir, seed=data_dir)
    valid_schedules = responses.accepted(responses.read_schedules(spark, data_dir))
    updated = merge.mark_subdivisions_refreshed(
        store.open(tables.API_SUBDIVISIONS), valid_schedules
    )
    return store.replace(tables.API_SUBDIVISIONS, updated)
