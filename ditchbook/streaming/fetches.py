"""Streaming materialized views over schedule requests."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions import clock
from ditchbook.functions.lists import last_per_key
from ditchbook.operators.joins import lookup_join, time_range_join, semi_join
from ditchbook.operators.merge import collapse_by_key
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources import pages, responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table
from ditchbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    daily_log_table,
    read_landed_stream,
    read_repartitioned_stream,
    read_log_near_batch,
    run,
)
from ditchbook.tables import Table

_MEMBERS_SCHEMA = "ARRAY<STRUCT<member_id STRING, address STRING>>"
ROSTERS = Table(
    "rosters",
    f"request_key STRING, members {_MEMBERS_SCHEMA}, seq BIGINT, fetched_at TIMESTAMP",
    ("request_key",),
)
FETCH_SESSIONS = Table(
    "fetch_sessions",
    "request_key STRING, started_at TIMESTAMP, ended_at TIMESTAMP, attempt_count BIGINT,"
    " error_count BIGINT, last_status INT, last_seq BIGINT",
    ("request_key", "started_at"),
)
OVERDUE_SUBDIVISIONS = Table(
    "overdue_subdivisions",
    "id STRING, refreshed_at TIMESTAMP, failures_since BIGINT",
    ("id",),
)
FALLBACK_PAGES = Table(
    "fallback_pages",
    "response_seq BIGINT, request_key STRING, failed_at TIMESTAMP, page_seq BIGINT,"
    " captured_at TIMESTAMP",
    ("response_seq", "page_seq"),
)

# Changelog with a row per day a session spans. The sign is 1 on insert, -1 on retraction (merge).
_SESSION_CHANGES = daily_log_table(
    "session_changes", f"{FETCH_SESSIONS.schema}, sign INT"
)
_LATEST_FETCHES = Table(
    "latest_fetches", "id STRING, refreshed_at TIMESTAMP, fetched_at TIMESTAMP", ("id",)
)
_OPEN_FAILURES = Table(
    "open_failures", "seq BIGINT, id STRING, failed_at TIMESTAMP", ("seq",)
)
_FALLBACK_EVENTS = daily_log_table(
    "fallback_events",
    "seq BIGINT, request_key STRING, fetched_at TIMESTAMP, is_page BOOLEAN",
)


def stream_current_rosters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each subdivision's member list from its latest valid schedule.

    The latest schedule is kept in the state store, so even an empty one supersedes an older one
    that arrives late. The table has one row per subdivision, which an upsert replaces entirely.
    """

    def apply_batch(updated: DataFrame, store: Store) -> None:
        store.commit(TableWrite(ROSTERS, materialize(updated), "upsert"))

    raw_df = read_repartitioned_stream(spark, data_dir, tables.SCHEDULE_RESPONSES, pace)
    members = last_per_key(F.col("lines"), "memberId").cast(_MEMBERS_SCHEMA)
    valid_schedules = responses.accepted(responses.decode_schedules(raw_df)).withColumn(
        "members", members
    )
    order_cols = ["fetched_at", "seq"]
    latest = collapse_by_key(
        valid_schedules, ["request_key"], order_cols, last=["members", *order_cols]
    )
    output = Store(spark, output_dir)
    run("current_rosters", latest, apply_batch, output, progress_dir, pace)
    return output.open(ROSTERS).select(
        "request_key", F.inline("members"), "seq", "fetched_at"
    )


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    gap: timedelta = timedelta(minutes=30),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each subdivision's requests at most ``gap`` apart and report each final status.

    A late request can merge two sessions. Each batch reads only sessions in nearby day partitions.
    """

    def apply_batch(attempts: DataFrame, store: Store) -> None:
        gap_days = math.ceil(gap / clock.DAY)
        changelog = read_log_near_batch(
            store, _SESSION_CHANGES, _explode_by_day(attempts, sign=1), gap_days
        )
        existing = (
            semi_join(
                changelog, attempts.select("request_key").distinct(), ["request_key"]
            )
            .groupBy(*attempts.columns)
            .agg(F.sum("sign").alias("balance"))
            .filter("balance > 0")
            .drop("balance")
        )
        merged = materialize(_merge_sessions(existing.unionByName(attempts), gap))
        store.commit(
            TableWrite(
                _SESSION_CHANGES,
                _explode_by_day(merged, 1).unionByName(_explode_by_day(existing, -1)),
                "append",
            ),
            TableWrite(FETCH_SESSIONS, merged, "upsert", removed=existing),
        )

    # Initialize each request as a single-attempt session.
    stream = read_landed_stream(
        spark, data_dir, tables.SCHEDULE_RESPONSES, pace
    ).select(
        "request_key",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("attempt_count"),
        responses.is_failed_fetch().cast("bigint").alias("error_count"),
        F.col("status").alias("last_status"),
        F.col("seq").alias("last_seq"),
    )
    output = Store(spark, output_dir)
    run("fetch_sessions", stream, apply_batch, output, progress_dir, pace)
    return output.open(FETCH_SESSIONS).drop("last_seq")


def stream_overdue_subdivisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    interval: timedelta = clock.REFRESH_INTERVAL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track subdivisions that are due for a refresh, with failure counts since their last one.

    The current time is the maximum fetch time seen so far, so a subdivision can become due without
    any new events of its own. Failures are discarded once a later refresh is seen.
    """
    initial_refreshes = read_table(spark, data_dir, tables.API_SUBDIVISIONS).selectExpr(
        "id", "last_scraped_at AS refreshed_at", "timestamp(NULL) AS fetched_at"
    )

    def get_latest_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            F.max("refreshed_at").alias("refreshed_at"),
            F.max("fetched_at").alias("fetched_at"),
        )

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        attempts = materialize(
            responses.decode_schedules(
                repartition_for_parallelism(batch_df, "seq")
            ).selectExpr(
                "seq",
                "request_key AS id",
                "if(reason IS NULL, fetched_at, NULL) AS refreshed_at",
                "fetched_at",
            )
        )
        # Event time advances for all keys, so recompute the list from one row per subdivision.
        existing = initial_refreshes.unionByName(store.open(_LATEST_FETCHES))
        latest_fetches = store.replace(
            _LATEST_FETCHES,
            get_latest_timestamps(existing.unionByName(attempts.drop("seq"))),
        )

        new_failures = attempts.filter("refreshed_at IS NULL").selectExpr(
            "seq", "id", "fetched_at AS failed_at"
        )
        open_failures = (
            lookup_join(
                store.open(_OPEN_FAILURES).unionByName(new_failures),
                latest_fetches,
                "id",
            )
            .filter("refreshed_at IS NULL OR refreshed_at < failed_at")
            .select(*new_failures.columns)
        )
        store.commit(
            TableWrite(
                OVERDUE_SUBDIVISIONS,
                _find_overdue_subdivisions(latest_fetches, open_failures, interval),
            ),
            TableWrite(_OPEN_FAILURES, open_failures),
        )

    output = Store(spark, output_dir)
    stream = read_landed_stream(spark, data_dir, tables.SCHEDULE_RESPONSES, pace)
    run("overdue_subdivisions", stream, apply_batch, output, progress_dir, pace)
    if not output.holds(OVERDUE_SUBDIVISIONS):
        never_refreshed = _find_overdue_subdivisions(
            initial_refreshes, output.open(_OPEN_FAILURES), interval
        )
        return output.replace(OVERDUE_SUBDIVISIONS, never_refreshed)
    return output.read(OVERDUE_SUBDIVISIONS)


def stream_failed_fetch_fallbacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    within: timedelta = clock.DAY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join failed schedule fetches to the same subdivision's valid pages at most ``within`` apart.

    An unmatched fetch gets a row with null page columns, which is retracted if a match arrives.
    """

    def join_failures_to_pages(
        failures: DataFrame, captures: DataFrame, how: str
    ) -> DataFrame:
        return time_range_join(
            failures.filter("NOT is_page").selectExpr(
                "seq AS response_seq", "request_key", "fetched_at AS failed_at"
            ),
            captures.filter("is_page").selectExpr(
                "request_key", "seq AS page_seq", "fetched_at AS captured_at"
            ),
            "request_key",
            ("failed_at", "captured_at"),
            within,
            how,
        )

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        new_events = materialize(
            pages.check_schedule_pages(repartition_for_parallelism(batch_df, "seq"))
            .filter("NOT is_page OR reason IS NULL")
            .withColumn("day", clock.time_bucket("fetched_at", clock.DAY))
            .drop("html", "reason")
        )
        history = read_log_near_batch(
            store, _FALLBACK_EVENTS, new_events, days=math.ceil(within / clock.DAY)
        )
        late_matches = join_failures_to_pages(history, new_events, "inner")
        fallbacks = join_failures_to_pages(
            new_events, history.unionByName(new_events), "left"
        ).unionByName(late_matches)
        retracted_keys = late_matches.selectExpr(
            "response_seq", "bigint(NULL) AS page_seq"
        )
        store.commit(
            TableWrite(
                FALLBACK_PAGES, fallbacks, "upsert", removed=retracted_keys.distinct()
            ),
            TableWrite(_FALLBACK_EVENTS, new_events, "append"),
        )

    failed_fetches = (
        read_landed_stream(spark, data_dir, tables.SCHEDULE_RESPONSES, pace)
        .filter(responses.is_failed_fetch())
        .selectExpr("seq", "request_key", "fetched_at", "false AS is_page")
    )
    captured_pages = read_landed_stream(
        spark, data_dir, tables.SCHEDULE_PAGES, pace
    ).withColumn("is_page", F.lit(True))
    output = Store(spark, output_dir)
    stream = failed_fetches.unionByName(captured_pages, allowMissingColumns=True)
    run("failed_fetch_fallbacks", stream, apply_batch, output, progress_dir, pace)
    return output.open(FALLBACK_PAGES)


def _explode_by_day(sessions: DataFrame, sign: int) -> DataFrame:
    first_day, last_day = (
        clock.time_bucket(time_col, clock.DAY)
        for time_col in ("started_at", "ended_at")
    )
    return sessions.select(
        "*",
        F.lit(sign).alias("sign"),
        F.explode(F.sequence(first_day, last_day)).alias("day"),
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions with the same request key that overlap or are at most ``gap`` apart."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("request_key", "group")
            .agg(
                F.min("started_at").alias("started_at"),
                F.sum("attempt_count").alias("attempt_count"),
                F.sum("error_count").alias("error_count"),
                F.max(F.struct("ended_at", "last_seq", "last_status")).alias("last"),
            )
            .select(
                "request_key", "started_at", "attempt_count", "error_count", "last.*"
            )
        )

    # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them
    # limits the window to one row per bucket, however often a subdivision is requested.
    bucket = clock.time_bucket("started_at", max(gap, timedelta(microseconds=1)))
    pre_aggregated = aggregate_sessions(sessions.withColumn("group", bucket))
    window = Window.partitionBy("request_key").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = pre_aggregated.withColumn(
        "opens",
        clock.elapsed_micros(max_previous_end, "started_at") > clock.to_micros(gap),
    )
    return aggregate_sessions(
        with_start_flags.withColumn("group", F.count_if("opens").over(window))
    )


def _find_overdue_subdivisions(
    latest_fetches: DataFrame, failures: DataFrame, interval: timedelta
) -> DataFrame:
    now = latest_fetches.agg(F.max("fetched_at")).scalar()
    failure_counts = failures.groupBy("id").count()
    return (
        latest_fetches.filter(
            clock.is_refresh_due(F.col("refreshed_at"), now, interval)
        )
        .join(failure_counts, "id", "left")
        .selectExpr("id", "refreshed_at", "coalesce(count, 0) AS failures_since")
    )
