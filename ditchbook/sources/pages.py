"""Parse subdivisions and addresses from scraped HTML pages.

Each decoder returns one row per page and adds a failure ``reason``, which is null for valid pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import markup
from ditchbook.functions.clock import artifact_name
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.text import address_key, strip_text
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table

# Markers in the utility's HTML: the dropdown option tag, the schedule heading, the keyword that
# identifies the schedule table, and the label of the row for the ditch itself (not a member).
OPTION_TAG = "mat-option"
SCHEDULE_HEADING = "Full schedule"
TABLE_KEYWORD = "Address"
DITCH_ROW = "Ditch"


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed dropdown ``options`` and the failure ``reason``."""
    return pages.withColumn(
        "options", evaluate_once(markup.options("html", OPTION_TAG))
    ).withColumn("reason", catalog_failure_reason("options"))


def decode_schedule_pages(pages: DataFrame) -> DataFrame:
    """Add ``cells`` (the first cell of each schedule table row) and the failure ``reason``."""
    return (
        pages.withColumn(
            "page",
            evaluate_once(markup.extract_headings_and_cells("html", TABLE_KEYWORD)),
        )
        .withColumns(
            {
                "cells": F.col("page.cells"),
                "reason": schedule_failure_reason("page.headings"),
            }
        )
        .drop("page")
    )


def check_schedule_pages(pages: DataFrame) -> DataFrame:
    """Add only the failure ``reason``, avoiding the cost of parsing the HTML tables."""
    return pages.withColumn(
        "reason", evaluate_once(schedule_failure_reason(markup.headings("html")))
    )


def materialize_decoded(decoded: DataFrame) -> DataFrame:
    """Materialize decoded pages for reuse across outputs, keeping HTML only for failed pages."""
    return materialize(
        decoded.withColumn("html", F.expr("if(reason IS NULL, NULL, html)"))
    )


def option_id(value: Column | str, name: Column | str) -> Column:
    """Return an option's ``value`` attribute, even if empty, falling back to ``name`` if absent."""
    return F.coalesce(value, name)


def is_address_cell(stripped: Column) -> Column:
    """Return whether a schedule row's trimmed first cell contains an address."""
    return stripped.isNotNull() & ~stripped.isin("", DITCH_ROW)


def labelled_options() -> Column:
    """Map a decoded page's ``options`` to ``(id, name)`` structs, dropping blank labels."""

    def parse_option(option: Column) -> Column:
        name = strip_text(option["label"])
        return F.struct(
            option_id(option["value"], name).alias("id"), name.alias("name")
        )

    return F.filter(
        F.transform("options", parse_option), lambda option: option["name"] != ""
    )


def explode_subdivision_options(catalog_pages: DataFrame) -> DataFrame:
    """Explode decoded catalog pages into one row per labelled option."""
    options = catalog_pages.select(
        "*", F.posexplode(labelled_options()).alias("index", "option")
    )
    return options.selectExpr(
        "seq",
        "request_key AS district",
        "index + 1 AS position",
        "option.*",
        "fetched_at",
    )


def page_addresses(schedule_pages: DataFrame) -> DataFrame:
    """Explode valid decoded schedule pages into one row per address, with its registry key."""
    return (
        schedule_pages.filter("reason IS NULL")
        .select("*", F.posexplode(address_cells()).alias("index", "address"))
        .select(
            "seq",
            (F.col("index") + 1).alias("position"),
            F.col("request_key").alias("subdivision_id"),
            "address",
            address_key("request_key", "address").alias("address_id"),
            "fetched_at",
        )
    )


def address_cells() -> Column:
    """Trim a decoded page's ``cells`` and keep those that contain an address."""
    return F.filter(F.transform("cells", strip_text), is_address_cell)


def failed_pages(decoded: DataFrame) -> DataFrame:
    """Return the pages that failed to parse, with an artifact name based on the fetch time."""
    return decoded.filter("reason IS NOT NULL").select(
        "reason",
        "seq",
        "request_key",
        "html",
        artifact_name("fetched_at").alias("artifact_name"),
    )


def read_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the dropdown pages in ``folder``."""
    return decode_catalog_pages(
        repartition_for_parallelism(
            read_table(spark, folder, tables.CATALOG_PAGES), "seq"
        )
    )


def read_schedule_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the schedule pages in ``folder``."""
    return decode_schedule_pages(
        repartition_for_parallelism(
            read_table(spark, folder, tables.SCHEDULE_PAGES), "seq"
        )
    )


def catalog_failure_reason(options: Column | str) -> Column:
    """Return ``no_options`` if a dropdown page's ``options`` array is empty, otherwise null."""
    return F.when(F.size(options) == 0, "no_options")


def schedule_failure_reason(headings: Column | str) -> Column:
    """Return ``no_schedule`` if the schedule heading is missing from ``headings``, otherwise null."""
    has_schedule_heading = F.exists(
        headings, lambda heading: strip_text(heading) == SCHEDULE_HEADING
    )
    return F.when(~has_schedule_heading, "no_schedule")
