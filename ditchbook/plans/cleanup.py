"""Detection and removal of duplicate and short addresses.

Cleaned tables are written as separate outputs. Deleting from the registry would lose first-seen
timestamps, and the next refresh would reinsert the rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.text import MIN_ADDRESS_LENGTH, is_short
from ditchbook.operators import duplicates
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.ordered import OrderedGroups, RunningSum
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import (
    Store,
    TableWrite,
    publish,
    read_table,
    infer_report_table,
)


def duplicate_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all members who share an address string with another member, ordered by address."""
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    # Including the id in the sort key lets a very common address span several partitions.
    return duplicates.find_duplicate_address_rows(addresses).orderBy("address", "id")


def dedupe_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the address table deduplicated by address, keeping the smallest member id."""
    canonical_rows = duplicates.select_canonical_rows(
        read_table(spark, data_dir, tables.API_ADDRESSES)
    )
    return publish(canonical_rows, output_dir, "deduplicated_addresses")


def keep_only_duplicate_keepers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one member per duplicated address, excluding addresses that occur only once.

    This reproduces the output of the legacy duplicate delete, which dropped unique addresses along
    with the duplicates. To clean a table, use ``dedupe_addresses``.
    """
    canonical_rows = duplicates.select_canonical_rows(
        read_table(spark, data_dir, tables.API_ADDRESSES), min_members=2
    )
    return publish(canonical_rows, output_dir, "duplicate_keepers")


def duplicate_delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that ``keep_only_duplicate_keepers`` drops; ``unique`` marks a lost address."""
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    return duplicates.select_non_canonical_rows(addresses).selectExpr(
        "id",
        "subdivision_id",
        "address",
        "if(keeper_id IS NULL, 'unique', 'duplicate') AS reason",
        "keeper_id",
    )


def short_address_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_length: int = MIN_ADDRESS_LENGTH,
) -> DataFrame:
    """Write addresses shorter than ``min_length`` to a report and the rest to a cleaned table.

    Returns the union of both, with a ``deleted`` flag.
    """
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    is_too_short = is_short("address", min_length)
    report_table = infer_report_table("short_addresses", addresses)
    cleaned_table = infer_report_table("searchable_addresses", addresses)
    store = Store(spark, output_dir)
    store.commit(
        TableWrite(report_table, addresses.filter(is_too_short)),
        TableWrite(cleaned_table, addresses.filter(~is_too_short)),
    )
    deleted = store.read(report_table).withColumn("deleted", F.lit(True))
    return deleted.unionByName(
        store.read(cleaned_table).withColumn("deleted", F.lit(False))
    )


def publish_clean_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a numbered directory sorted by address, with short addresses and duplicates removed."""
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    subdivision_names = read_table(spark, data_dir, tables.API_SUBDIVISIONS).selectExpr(
        "id AS subdivision_id", "name AS subdivision_name"
    )
    searchable = addresses.filter(~is_short("address")).select(
        "id", "address", "subdivision_id"
    )
    enriched = lookup_join(
        duplicates.select_canonical_rows(searchable),
        subdivision_names,
        "subdivision_id",
    )

    # Use a constant group key for global row numbers, which are computed in slices.
    entries = materialize(enriched.withColumn("directory", F.lit(1)))
    numbered = OrderedGroups.of(entries, "directory", ["address"]).annotate(
        entries, position=RunningSum(F.lit(1))
    )
    directory = numbered.select("position", *enriched.columns).orderBy("position")
    return publish(directory, output_dir, "directory")
