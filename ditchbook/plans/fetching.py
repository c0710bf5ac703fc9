"""Request generation for the utility's API, and local address search against the registry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.clock import (
    REFRESH_INTERVAL,
    instant,
    is_refresh_due,
    resolve_run_time,
)
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.text import MIN_ADDRESS_LENGTH, is_short, normalize_address
from ditchbook.functions.urls import schedule_url, search_url
from ditchbook.operators.joins import prefix_join
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.operators.texts import with_normalized_address
from ditchbook.sources.store import publish, read_table

SCHEDULE_BASE_URL = "https://utility.example/schedule/subdivision/"
SEARCH_BASE_URL = "https://utility.example/address/search/"


def due_for_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime | None = None,
    interval: timedelta = REFRESH_INTERVAL,
    base_url: str = SCHEDULE_BASE_URL,
) -> DataFrame:
    """Write a schedule request for each subdivision that is stale or has never been refreshed."""
    due_subdivisions = read_table(spark, data_dir, tables.API_SUBDIVISIONS).filter(
        is_refresh_due(
            F.col("last_scraped_at"), instant(resolve_run_time(now)), interval
        )
    )
    requests = due_subdivisions.select(
        "id", "name", schedule_url(base_url, "id").alias("url")
    )
    return publish(requests, output_dir, "schedule_requests")


def search_request_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = SEARCH_BASE_URL,
) -> DataFrame:
    """Write one search request per distinct stored address that meets the minimum search length."""
    addresses = read_table(spark, data_dir, tables.API_ADDRESSES)
    terms = (
        addresses.filter(~is_short("address")).selectExpr("address AS term").distinct()
    )
    requests = terms.withColumn("url", search_url(base_url, "term"))
    return publish(requests, output_dir, "search_requests")


def search_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged search term to the members whose normalized address starts with it."""
    terms = (
        read_table(spark, data_dir, tables.SEARCH_RESPONSES)
        .select(evaluate_once(normalize_address("request_key")).alias("term"))
        .filter(~is_short("term"))
        .distinct()
    )
    members = with_normalized_address(
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.API_ADDRESSES), "id"
        )
    )
    return prefix_join(members, "text", terms, "term", MIN_ADDRESS_LENGTH).selectExpr(
        "term", "id AS member_id", "subdivision_id", "address"
    )
