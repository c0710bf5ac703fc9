"""Data quality checks for dropdown page problems that page ingestion cannot detect."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.clock import week_start
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.text import normalize_address
from ditchbook.operators.joins import lookup_join
from ditchbook.sources import pages
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table

logger = logging.getLogger(__name__)


def unreadable_dropdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each district and week whose captured dropdowns were all unreadable.

    Each alert includes the fetch time and subdivision count of the district's last readable page
    before that week. If no page is readable at all, log a warning and add a row with a null
    district and the total page count, so that an empty run is not mistaken for a success.
    """
    subdivision_count = F.size(F.array_distinct(pages.labelled_options()["id"])).cast(
        "bigint"
    )
    readable_page = F.when(
        F.isnull("reason"),
        F.struct("fetched_at", "seq", subdivision_count.alias("size")),
    )
    weekly_stats = materialize(
        pages.read_catalog_pages(spark, data_dir)
        .groupBy(
            F.col("request_key").alias("district"),
            week_start("fetched_at").alias("week_start"),
        )
        .agg(F.count("*").alias("page_count"), F.max(readable_page).alias("readable"))
    )
    # Each window partition has one row per week, regardless of the district's page count.
    cumulative_window = Window.partitionBy("district").orderBy("week_start")
    alerts = (
        weekly_stats.withColumn("last", F.max("readable").over(cumulative_window))
        .filter("readable IS NULL")
        .selectExpr(
            "district",
            "week_start",
            "page_count",
            "last.fetched_at AS last_readable_at",
            "last.size AS subdivision_count",
        )
    )
    if not weekly_stats.filter("readable IS NOT NULL").isEmpty():
        return alerts
    logger.warning("No dropdown page in %s can be read", data_dir)
    overall_alert = weekly_stats.selectExpr(
        "coalesce(sum(page_count), 0) AS page_count"
    )
    return alerts.unionByName(overall_alert, allowMissingColumns=True)


def shadowed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropdown options for which the scraper selects the wrong subdivision.

    The scraper clicks the first option containing the target name, so addresses stored for "Oak"
    may belong to "Oak Park". ``suspect_count`` is the number stored under the shadowed id.

    To avoid pairwise comparison, a page's names are joined with newlines, which normalized text
    never contains. The first line containing a name identifies the option selected for it.
    """
    normalized_names = F.transform("listed.name", lambda name: normalize_address(name))
    prefix_sql = "substring_index(lines, names[index], 1)"
    match_index_sql = f"length({prefix_sql}) - length(replace({prefix_sql}, '\\n'))"
    matches_sql = f"transform(listed, (option, index) -> struct(index, option, {match_index_sql} AS pick))"
    resolved_matches_sql = (
        f"transform({matches_sql}, each -> struct(each, listed[each.pick] AS picked))"
    )
    shadowed = (
        pages.read_catalog_pages(spark, data_dir)
        .withColumn("listed", evaluate_once(pages.labelled_options()))
        .withColumn("names", evaluate_once(normalized_names))
        .withColumn("lines", evaluate_once(F.array_join("names", "\n")))
        .selectExpr(
            "seq",
            "request_key",
            f"inline(filter({resolved_matches_sql}, found -> found.each.option.id <> found.picked.id))",
        )
        .selectExpr(
            "seq",
            "request_key AS district",
            "each.index + 1 AS position",
            "each.option.*",
            "each.pick + 1 AS picked_position",
            "picked.id AS picked_id",
            "picked.name AS picked_name",
        )
    )
    addresses = read_table(spark, data_dir, tables.PAGE_ADDRESSES)
    address_counts = addresses.groupBy(F.col("subdivision_id").alias("id")).count()
    return lookup_join(shadowed, address_counts, "id").selectExpr(
        *shadowed.columns, "coalesce(count, 0) AS suspect_count"
    )
