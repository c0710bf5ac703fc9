"""Failure analysis for captured pages that could not be parsed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import markup
from ditchbook.functions.clock import utc_date
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.text import strip_text
from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources import pages
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table


def group_failure_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable pages to distinguish layout changes from transient errors.

    Pages are grouped by ``page_type``, ``kind`` and ``message``. The kinds are

    * ``missing``: nothing was captured;
    * ``cut_off``: the document is truncated;
    * ``layout_changed``: the data is present without its expected markup, so retries will not help;
    * ``notice``: the site returned other content, such as an error page.

    The message is the text found only on failed pages, with each fragment prefixed by its tag and
    with digits masked. ``page_share`` is the group's share of all pages of its type.
    """
    fragments = materialize(_count_text_fragments(_classify_pages(spark, data_dir)))
    totals = (
        fragments.filter("index = 0")
        .groupBy("page_type")
        .agg(F.sum("count").alias("count"))
    )
    failed_pages = fragments.filter("index = 0 AND kind IS NOT NULL")
    groups = (
        failed_pages.join(
            _extract_failure_messages(fragments.filter("text <> ''")),
            ["page_type", "seq"],
            "left",
        )
        .groupBy("page_type", "kind", "message")
        .agg(
            F.count("*").alias("page_count"),
            F.count_distinct("request_key").alias("request_key_count"),
            F.count_distinct(utc_date("fetched_at")).alias("day_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max("seq").alias("example_seq"),
        )
    )
    return (
        lookup_join(groups, totals, "page_type")
        .withColumn("page_share", F.expr("page_count / count"))
        .drop("count")
    )


def _classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``page`` outline with its failure ``kind``, which is null for valid pages."""

    def classify(
        table: tables.Table, page_type: str, reason: Column, has_data_sql: str
    ) -> DataFrame:
        kind_sql = f"""CASE WHEN coalesce(trim(html), '') = '' THEN 'missing'
                        WHEN html NOT RLIKE '(?i)</html' THEN 'cut_off'
                        WHEN {has_data_sql} THEN 'layout_changed'
                        ELSE 'notice' END"""
        outline = markup.extract_page_outline(
            "html", pages.OPTION_TAG, pages.TABLE_KEYWORD
        )
        raw_pages = repartition_for_parallelism(
            read_table(spark, data_dir, table), "seq"
        )
        return raw_pages.withColumn("page", evaluate_once(outline)).select(
            F.lit(page_type).alias("page_type"),
            "seq",
            "request_key",
            "fetched_at",
            F.when(reason.isNotNull(), F.expr(kind_sql)).alias("kind"),
            "page",
        )

    catalog_reason = pages.catalog_failure_reason("page.options")
    schedule_reason = pages.schedule_failure_reason("page.headings")
    catalogs = classify(
        tables.CATALOG_PAGES,
        "catalog",
        catalog_reason,
        "html RLIKE '(?i)role=.?option'",
    )
    schedules = classify(
        tables.SCHEDULE_PAGES, "schedule", schedule_reason, "size(page.cells) > 0"
    )
    return catalogs.union(schedules)


def _count_text_fragments(classified_pages: DataFrame) -> DataFrame:
    """Explode pages into text fragments with a ``count``; ``index`` 0 represents the page itself.

    Page identifiers are set to null for valid pages, so their shared text aggregates into one row.
    """
    is_failed = F.isnotnull("kind")
    exploded_prose = F.posexplode(F.array_prepend("page.prose", F.lit(None))).alias(
        "index", "piece"
    )
    return (
        classified_pages.select("*", exploded_prose)
        .filter("index = 0 OR kind IS NULL OR kind IN ('layout_changed', 'notice')")
        .groupBy(
            "page_type",
            "kind",
            *[
                F.when(is_failed, F.col(c)).alias(c)
                for c in ("seq", "request_key", "fetched_at")
            ],
            F.when(is_failed | (F.col("index") == 0), F.col("index")).alias("index"),
            F.col("piece.tag").alias("tag"),
            F.regexp_replace(strip_text("piece.text"), "[0-9]+", "#").alias("text"),
        )
        .count()
    )


def _extract_failure_messages(fragments: DataFrame) -> DataFrame:
    """Build a message for each fully captured failed page from text that no valid page contains."""
    failure_fragments = (
        fragments.groupBy("tag", "text")
        .agg(
            F.expr("bool_and(kind IS NOT NULL) AS only_on_failures"),
            F.expr("min(request_key) < max(request_key) AS widespread"),
        )
        .filter("only_on_failures AND (widespread OR tag <> 'h1')")
    )
    # A title is usually the subdivision name, so use it only if it appears under multiple request
    # keys and the page has no other failure text.
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(index, '<' || tag || '>' || text AS piece)))"
    )
    return (
        semi_join(
            fragments.filter("kind IS NOT NULL"), failure_fragments, ["tag", "text"]
        )
        .groupBy("page_type", "seq", F.expr("tag = 'h1'").alias("is_title"))
        .agg(F.expr(f"array_join({sorted_fragments_sql}.piece, ' ') AS message"))
        .groupBy("page_type", "seq")
        .agg(F.min_by("message", "is_title").alias("message"))
    )
