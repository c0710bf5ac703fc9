"""Individual stages of the refresh and cleanup jobs, for inspecting intermediate results."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock, streets, text, urls
from ditchbook.operators import duplicates, merge
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.sightings import get_complete_sightings
from ditchbook.operators.texts import with_street_address
from ditchbook.plans import fetching, page_route
from ditchbook.plans.archive import read_landed_responses
from ditchbook.sources import pages, responses
from ditchbook.sources.store import Store, read_table

# Stored tables


def stored_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON route's address table, or an empty DataFrame if it does not exist yet."""
    return Store(spark, data_dir).open(tables.API_ADDRESSES)


def stored_page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page route's address table, reading timezone-naive timestamps as UTC."""
    return Store(spark, data_dir).open(tables.PAGE_ADDRESSES)


def copy_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a full copy of the address table, as a backup or to compact streaming upserts."""
    return Store(spark, output_dir).replace(
        tables.API_ADDRESSES, _read_addresses(spark, data_dir)
    )


# The JSON route


def all_request_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule_base_url: str = fetching.SCHEDULE_BASE_URL,
    search_base_url: str = fetching.SEARCH_BASE_URL,
) -> DataFrame:
    """Rebuild the URL of every landed schedule and search request so it can be replayed."""
    url = F.when(
        F.col("endpoint") == "schedule",
        urls.schedule_url(schedule_base_url, "request_key"),
    ).otherwise(urls.search_url(search_base_url, "request_key"))
    requests = read_landed_responses(spark, data_dir).filter("endpoint <> 'catalog'")
    return requests.select("endpoint", "seq", url.alias("url"))


def status_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response by HTTP status alone as a payload, an empty schedule or an error."""
    category = (
        F.when(responses.is_successful(), "payload")
        .when(
            responses.is_not_found() & (F.col("endpoint") == "schedule"),
            "empty_schedule",
        )
        .otherwise("http_error")
    )
    return read_landed_responses(spark, data_dir).select(
        "endpoint", "seq", category.alias("meaning")
    )


def catalog_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elements of every parseable catalog, without validating their values."""
    elements = F.posexplode("entries").alias("index", "entry")
    catalogs = responses.read_catalogs(spark, data_dir)
    return catalogs.select("seq", elements).selectExpr(
        "seq", "index + 1 AS position", "entry.*"
    )


def schedule_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested and returned subdivision IDs, as strings, for each parseable schedule."""
    schedules = responses.read_schedules(spark, data_dir).filter("lines IS NOT NULL")
    return schedules.select("seq", "request_key", "subdivision_id")


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of the schedules that a refresh would accept if they were due."""
    schedules = responses.read_validated_schedules(spark, data_dir)
    return responses.explode_schedule_lines(responses.accepted(schedules))


def quarantine_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses from all three endpoints and return all quarantined rows."""
    decoded_by_table = {
        tables.REJECTED_CATALOGS: responses.read_catalogs(spark, data_dir),
        tables.REJECTED_SCHEDULES: responses.read_schedules(spark, data_dir),
        tables.REJECTED_SEARCHES: responses.read_searches(spark, data_dir),
    }
    store = Store(spark, output_dir)
    store.commit(
        *[
            store.append_new(table, responses.rejected(df))
            for table, df in decoded_by_table.items()
        ]
    )
    quarantined_dfs = [
        store.read(table).withColumn("table_name", F.lit(table.name))
        for table in decoded_by_table
    ]
    return reduce(DataFrame.union, quarantined_dfs)


def member_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lines of valid schedules to address rows, timestamped with their fetch time."""
    valid_schedules = responses.accepted(responses.read_schedules(spark, data_dir))
    return merge.line_observations(responses.explode_schedule_lines(valid_schedules))


def subdivision_observations(
    spark: SparkSession, data_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Convert catalog entries to subdivision rows, all with the same run timestamp."""
    entries = responses.explode_catalog_entries(
        responses.read_catalogs(spark, data_dir)
    )
    timestamped = entries.withColumn(
        "fetched_at", clock.instant(clock.resolve_run_time(now))
    )
    return merge.to_observations(timestamped, "fetched_at")


def folded_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sightings into an address table, ignoring the stored addresses."""
    sightings = get_complete_sightings(read_table(spark, data_dir, tables.SIGHTINGS))
    return merge.aggregate_members(merge.sighting_observations(sightings)).drop(
        *merge.ARRIVAL_ORDER
    )


def refresh_cutoffs(
    spark: SparkSession, data_dir: str, *, interval: timedelta = clock.REFRESH_INTERVAL
) -> DataFrame:
    """Compute each schedule fetch's staleness cutoff. It is due if the last refresh is earlier."""
    return read_table(spark, data_dir, tables.SCHEDULE_RESPONSES).select(
        "seq",
        "request_key",
        clock.shift_timestamp("fetched_at", -interval).alias("cutoff"),
    )


# The page route


def dropdown_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw value attribute and label of every option on the dropdown pages."""
    options = F.posexplode("options").alias("index", "option")
    catalogs = pages.read_catalog_pages(spark, data_dir)
    return catalogs.select("seq", options).selectExpr(
        "seq", "index + 1 AS position", "option.*"
    )


def labelled_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim option labels and drop options whose label is blank."""
    options = dropdown_options(spark, data_dir)
    return options.withColumn("label", text.strip_text("label")).filter("label <> ''")


def option_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each labelled option's ID from its value, falling back to its label."""
    return labelled_options(spark, data_dir).withColumn(
        "id", pages.option_id("value", "label")
    )


def schedule_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw first cell of every table body row on the valid schedule pages."""
    valid_pages = pages.read_schedule_pages(spark, data_dir).filter("reason IS NULL")
    cells = valid_pages.select("seq", F.posexplode("cells").alias("index", "cell"))
    return cells.selectExpr("seq", "index + 1 AS position", "cell")


def address_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim schedule cells and keep those that contain an address."""
    stripped = schedule_cells(spark, data_dir).withColumn(
        "cell", text.strip_text("cell")
    )
    return stripped.filter(pages.is_address_cell(F.col("cell")))


def named_page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses on the pages of listed subdivisions, with the subdivision's name."""
    subdivisions = page_route.get_listed_subdivisions(
        pages.read_catalog_pages(spark, data_dir)
    )
    subdivision_names = subdivisions.toDF("subdivision_id", "subdivision_name")
    addresses = page_route.extract_schedule_addresses(spark, data_dir)
    return lookup_join(addresses, subdivision_names, "subdivision_id", "inner")


def page_subdivisions_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the subdivision table after a page refresh, without writing it."""
    stored = Store(spark, data_dir).open(tables.PAGE_SUBDIVISIONS)
    return page_route.upsert_subdivisions_from_pages(
        stored, _read_applicable_pages(spark, data_dir)
    )


def page_addresses_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the address table after a page refresh, without writing it."""
    stored = stored_page_addresses(spark, data_dir)
    return page_route.upsert_addresses_from_pages(
        stored, _read_applicable_pages(spark, data_dir)
    )


def page_artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artifact name each schedule page is saved under if parsing fails."""
    schedule_pages = read_table(spark, data_dir, tables.SCHEDULE_PAGES)
    return schedule_pages.select(
        "seq", clock.artifact_name("fetched_at").alias("artifact_name")
    )


# Cleanup


def address_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's address with its length in code points."""
    return _read_addresses_with_columns(spark, data_dir, length=F.length("address"))


def stripped_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's address with leading and trailing whitespace removed."""
    return _read_addresses_with_columns(
        spark, data_dir, stripped=text.strip_text("address")
    )


def normalized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's address normalized for matching against other sources."""
    return _read_addresses_with_columns(
        spark, data_dir, normalized=text.normalize_address("address")
    )


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page route's address key for each member."""
    key = text.address_key("subdivision_id", "address")
    return _read_addresses_with_columns(spark, data_dir, address_id=key)


def sorted_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all members sorted by address, then ID."""
    return _read_addresses(spark, data_dir).orderBy("address", "id")


def short_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members whose address is too short to be searched for."""
    return _read_addresses(spark, data_dir).filter(text.is_short("address"))


def searchable_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members that remain once short addresses are deleted."""
    return _read_addresses(spark, data_dir).filter(~text.is_short("address"))


def shared_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses shared by multiple members, with the member count."""
    return duplicates.shared_addresses(_read_addresses(spark, data_dir)).drop(
        "keeper_id"
    )


def shared_address_keepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses shared by multiple members, with the member that deduplication keeps."""
    return duplicates.shared_addresses(_read_addresses(spark, data_dir)).drop(
        "member_count"
    )


def members_sharing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the duplicate report without the cost of sorting them."""
    return duplicates.find_duplicate_address_rows(_read_addresses(spark, data_dir))


def members_besides_keepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full rows that the legacy deduplication deletes."""
    return duplicates.select_non_canonical_rows(_read_addresses(spark, data_dir)).drop(
        "keeper_id"
    )


def complete_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parcel rows that have all four street fields."""
    return with_street_address(read_table(spark, data_dir, tables.PARCELS)).drop(
        "address"
    )


def assembled_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parcel row with its assembled address, or null if any street field is null."""
    parcels = read_table(spark, data_dir, tables.PARCELS)
    return parcels.withColumn("address", streets.assemble_street_address())


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, tables.API_ADDRESSES)


def _read_addresses_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        _read_addresses(spark, data_dir)
        .withColumns(columns)
        .select("id", "address", *columns)
    )


def _read_applicable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    subdivisions = page_route.get_listed_subdivisions(
        pages.read_catalog_pages(spark, data_dir)
    )
    return page_route.get_applicable_pages(
        pages.read_schedule_pages(spark, data_dir), subdivisions
    )
