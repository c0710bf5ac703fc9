"""Page route: refresh subdivisions and addresses from captured HTML pages."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.operators import merge
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources import pages
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table

logger = logging.getLogger(__name__)

RUN_SUMMARY = tables.Table(
    "page_run_summary", "successful BIGINT, failed BIGINT, total_addresses BIGINT"
)


def refresh_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the subdivisions listed in the dropdowns and the addresses on their schedule pages.

    Existing tables are read from ``output_dir``, falling back to ``data_dir`` and then to empty
    tables; timezone-naive timestamps are migrated on read. Unparseable pages are skipped and
    quarantined in ``failed_pages``. Run totals are logged and written to ``page_run_summary``.

    Returns the union of both tables as written, labeled by ``entity``.
    """
    store = Store(spark, output_dir, seed=data_dir)
    catalogs = pages.materialize_decoded(pages.read_catalog_pages(spark, data_dir))
    schedules = pages.materialize_decoded(pages.read_schedule_pages(spark, data_dir))
    try:
        _quarantine_pages(store, catalogs, schedules)
    except (Py4JJavaError, PySparkException):
        logger.exception("Could not keep the failed pages; going on without them")

    listed_subdivisions = materialize(get_listed_subdivisions(catalogs))
    if listed_subdivisions.isEmpty():
        logger.warning(
            "No dropdown page in %s lists a subdivision; nothing is applied", data_dir
        )
    applicable_pages = get_applicable_pages(schedules, listed_subdivisions)
    addresses = upsert_addresses_from_pages(
        store.open(tables.PAGE_ADDRESSES), applicable_pages
    )
    subdivisions = upsert_subdivisions_from_pages(
        store.open(tables.PAGE_SUBDIVISIONS), applicable_pages
    )
    store.commit(
        TableWrite(tables.PAGE_ADDRESSES, addresses),
        TableWrite(tables.PAGE_SUBDIVISIONS, subdivisions),
        TableWrite(RUN_SUMMARY, summarize_run(listed_subdivisions, schedules)),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Page refresh finished: %s", store.read(RUN_SUMMARY).first().asDict()
        )
    return _union_page_tables(store, "entity", "subdivision", "address")


def get_listed_subdivisions(catalogs: DataFrame) -> DataFrame:
    """Return each ID in the decoded dropdowns as ``request_key``, with its latest ``name``."""
    options = pages.explode_subdivision_options(catalogs).withColumnRenamed(
        "id", "request_key"
    )
    return merge.collapse_by_key(
        options, ["request_key"], merge.ARRIVAL_ORDER, last=["name"]
    )


def get_applicable_pages(
    schedules: DataFrame, listed_subdivisions: DataFrame
) -> DataFrame:
    """Return the valid schedule pages of listed subdivisions, with the subdivision's ``name``."""
    return lookup_join(
        schedules.filter("reason IS NULL"), listed_subdivisions, "request_key", "inner"
    )


def upsert_subdivisions_from_pages(
    existing: DataFrame, applicable_pages: DataFrame
) -> DataFrame:
    """Upsert the subdivision of each applicable page, including pages with no addresses."""
    sightings = applicable_pages.selectExpr(
        "request_key AS subdivision_id", "name", "seq", "1 AS position", "fetched_at"
    )
    return merge.merge_subdivisions(
        existing, merge.to_observations(sightings, "fetched_at"), "subdivision_id"
    )


def upsert_addresses_from_pages(
    existing: DataFrame, applicable_pages: DataFrame
) -> DataFrame:
    """Upsert the addresses on the applicable pages."""
    sightings = merge.to_observations(
        pages.page_addresses(applicable_pages), "fetched_at"
    )
    return merge.merge_page_addresses(existing, sightings)


def summarize_run(listed_subdivisions: DataFrame, schedules: DataFrame) -> DataFrame:
    """Count the listed subdivisions with and without a valid page, and the addresses found."""
    address_counts = (
        schedules.filter("reason IS NULL")
        .groupBy("request_key")
        .agg(F.sum(F.size(pages.address_cells())).alias("addresses"))
    )
    return listed_subdivisions.join(address_counts, "request_key", "left").selectExpr(
        "count(addresses) AS successful",
        "count_if(addresses IS NULL) AS failed",
        "coalesce(sum(addresses), 0) AS total_addresses",
    )


def page_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a page refresh without applying it. The address total includes duplicates."""
    listed_subdivisions = get_listed_subdivisions(
        pages.read_catalog_pages(spark, data_dir)
    )
    return summarize_run(
        listed_subdivisions, pages.read_schedule_pages(spark, data_dir)
    )


def extract_subdivision_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subdivisions from every captured dropdown page."""
    return pages.explode_subdivision_options(pages.read_catalog_pages(spark, data_dir))


def extract_schedule_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the addresses from every valid schedule page, each with its registry key."""
    return pages.page_addresses(pages.read_schedule_pages(spark, data_dir))


def quarantine_failed_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each unparseable page once, with its failure reason and a timestamped name."""
    store = Store(spark, output_dir)
    raw_pages = repartition_for_parallelism(
        read_table(spark, data_dir, tables.SCHEDULE_PAGES), "seq"
    )
    schedules = pages.check_schedule_pages(raw_pages)
    _quarantine_pages(store, pages.read_catalog_pages(spark, data_dir), schedules)
    return store.read(tables.FAILED_PAGES)


def migrate_legacy_timestamps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the page tables, converting timezone-naive UTC timestamps to timezone-aware ones.

    Opening a table converts only the columns whose stored type is timezone-naive (see
    ``convert_timestamps_to_utc``), so the migration is idempotent.
    """
    store = Store(spark, output_dir, seed=data_dir)
    page_tables = (tables.PAGE_ADDRESSES, tables.PAGE_SUBDIVISIONS)
    store.commit(*[TableWrite(table, store.open(table)) for table in page_tables])
    return _union_page_tables(
        store, "table_name", "page_subdivisions", "page_addresses"
    )


def _quarantine_pages(store: Store, catalogs: DataFrame, schedules: DataFrame) -> None:
    failed_pages = pages.failed_pages(catalogs).unionByName(
        pages.failed_pages(schedules)
    )
    store.commit(store.append_new(tables.FAILED_PAGES, failed_pages))


def _union_page_tables(
    store: Store, label_col: str, subdivision_label: str, address_label: str
) -> DataFrame:
    def read_with_label(table: tables.Table, label: str, value_col: str) -> DataFrame:
        return store.read(table).selectExpr(
            f"'{label}' AS {label_col}",
            f"{table.key[0]} AS id",
            "subdivision_id",
            f"{value_col} AS value",
            "first_seen_at",
            "last_seen_at",
        )

    return read_with_label(
        tables.PAGE_SUBDIVISIONS, subdivision_label, "name"
    ).unionByName(read_with_label(tables.PAGE_ADDRESSES, address_label, "address"))
