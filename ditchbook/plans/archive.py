"""Source change and fetch health analysis of the response archive.

Responses are ordered per request key by fetch time, then by arrival. The ordering uses a narrow
projection; bodies and arrays are joined back on the unique ``seq``. This avoids skew by spreading
a subdivision with very large or very many responses across all tasks.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.clock import REFRESH_INTERVAL, is_refresh_due, utc_date
from ditchbook.functions.evaluation import evaluate_once
from ditchbook.functions.json_text import decode_json, is_valid_json, json_type
from ditchbook.functions.lists import last_per_key
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.ordered import LastNonNull, OrderedGroups, Lag
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.operators.throttle import throttle
from ditchbook.sources import responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import publish, read_table

ENDPOINTS = {
    "catalog": tables.CATALOG_RESPONSES,
    "schedule": tables.SCHEDULE_RESPONSES,
    "search": tables.SEARCH_RESPONSES,
}


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses of all three endpoints, adding an ``endpoint`` column."""
    endpoint_dfs = [
        read_table(spark, data_dir, table).withColumn("endpoint", F.lit(endpoint))
        for endpoint, table in ENDPOINTS.items()
    ]
    return reduce(DataFrame.union, endpoint_dfs)


def get_fetch_order(df: DataFrame) -> OrderedGroups:
    """Return the ordering of each request key's responses by ``fetched_at``, then ``seq``."""
    return OrderedGroups.of(df, "request_key", ["fetched_at", "seq"])


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subdivisions added, removed or renamed between a district's accepted catalogs."""
    catalogs = responses.accepted(responses.read_catalogs(spark, data_dir))
    catalog_pairs = _with_previous(catalogs, last_per_key(F.col("entries"), "id"))
    combined_entries = F.expr(
        """concat(transform(before, e -> struct(e.id, e.name AS old_name, NULL AS new_name)),
                  transform(after, e -> struct(e.id, NULL AS old_name, e.name AS new_name)))"""
    )
    return (
        catalog_pairs.filter("before <> after")
        .select("seq", "request_key", "fetched_at", F.inline(combined_entries))
        .groupBy("seq", "request_key", "fetched_at", "id")
        .agg(F.max("old_name").alias("old_name"), F.max("new_name").alias("new_name"))
        .filter("NOT old_name <=> new_name")
        .selectExpr(
            "seq",
            "request_key AS district",
            "fetched_at",
            "id",
            """CASE WHEN old_name IS NULL THEN 'added'
                    WHEN new_name IS NULL THEN 'removed'
                    ELSE 'renamed' END AS change""",
            "old_name",
            "new_name",
        )
    )


def schedule_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members who joined, left or changed address between a subdivision's valid schedules."""
    return compute_roster_changes(responses.read_schedules(spark, data_dir)).drop(
        "previous_fetched_at"
    )


def compute_roster_changes(schedules: DataFrame) -> DataFrame:
    """Compare each valid decoded schedule with the previous one, using each member's last line."""
    schedule_pairs = _with_previous(
        responses.accepted(schedules), last_per_key(F.col("lines"), "memberId")
    )
    # Spark intersects string arrays by hashing, but struct arrays by pairwise comparison.
    serialize_line_sql = (
        "line -> concat(length(line.memberId), ':', line.memberId, line.address)"
    )
    overlap = F.expr(f"""struct(
            size(array_intersect(before.memberId, after.memberId)) AS members,
            size(array_intersect(transform(before, {serialize_line_sql}), transform(after, {serialize_line_sql}))) AS lines
        )""")
    return schedule_pairs.withColumn("common", evaluate_once(overlap)).selectExpr(
        "seq",
        "request_key",
        "fetched_at",
        "previous_seq",
        "previous.fetched_at AS previous_fetched_at",
        "bigint(size(after)) AS member_count",
        "bigint(size(after) - common.members) AS joined_count",
        "bigint(size(before) - common.members) AS left_count",
        "bigint(common.members - common.lines) AS respelled_count",
    )


def replay_refresh_decisions(
    spark: SparkSession, data_dir: str, *, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Classify each fetch by replaying the staleness rule over the archive.

    Each subdivision's watermark starts at its stored ``last_scraped_at``. A response is ``not_due``
    or, if due, either ``refreshed`` or ``failed``. Only a refresh advances the watermark.
    """
    stored_watermarks = read_table(spark, data_dir, tables.API_SUBDIVISIONS).selectExpr(
        "id AS request_key", "last_scraped_at"
    )
    attempts = materialize(
        lookup_join(
            _read_fetch_attempts(spark, data_dir), stored_watermarks, "request_key"
        )
    )
    eligible = attempts.filter("usable").filter(
        is_refresh_due(F.col("last_scraped_at"), F.col("fetched_at"), interval)
    )
    refreshes = throttle(eligible, "request_key", "fetched_at", interval)
    flagged = attempts.join(
        refreshes.withColumn("refreshed", F.lit(True)), "seq", "left"
    )
    with_last_refresh = get_fetch_order(attempts).annotate(
        flagged, refreshed_at=LastNonNull(F.expr("if(refreshed, fetched_at, NULL)"))
    )
    watermark = F.coalesce("refreshed_at", "last_scraped_at")
    action = (
        F.when(F.col("refreshed"), "refreshed")
        .when(is_refresh_due(watermark, F.col("fetched_at"), interval), "failed")
        .otherwise("not_due")
    )
    return with_last_refresh.select(
        "seq",
        "request_key",
        "fetched_at",
        action.alias("action"),
        watermark.alias("mark_after"),
    )


def failure_streaks(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Find runs of consecutive unusable responses per subdivision, with their recovery times."""
    fetch_order = get_fetch_order(
        read_table(spark, data_dir, tables.SCHEDULE_RESPONSES)
    )
    return (
        fetch_order.runs(_read_fetch_attempts(spark, data_dir), ["usable"])
        .filter(~F.col("usable") & (F.col("length") >= min_failures))
        .selectExpr(
            "request_key",
            "first.seq AS first_seq",
            "first.fetched_at AS started_at",
            "last.fetched_at AS ended_at",
            "length AS failure_count",
            "next.fetched_at AS recovered_at",
        )
    )


def compact_response_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the schedule responses, collapsing consecutive identical responses into one row."""
    raw_responses = read_table(spark, data_dir, tables.SCHEDULE_RESPONSES)
    hashed_responses = raw_responses.withColumn(
        "digest", F.unhex(F.sha2("body", 256))
    ).drop("body")
    runs = get_fetch_order(raw_responses).runs(hashed_responses, ["status", "digest"])
    # Use a sort-merge join to prevent auto-broadcast: bodies are far larger in memory than on disk.
    bodies = raw_responses.select("seq", "body").hint("merge")
    compacted = runs.join(bodies, F.expr("first.seq = seq")).selectExpr(
        "request_key",
        "seq AS first_seq",
        "status",
        "body",
        "first.fetched_at AS first_fetched_at",
        "last.fetched_at AS last_fetched_at",
        "length AS response_count",
    )
    return publish(compacted, output_dir, "compacted_schedule_responses")


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by outcome per endpoint and UTC day, with endpoint and overall totals.

    A 404 counts as a failure except on the schedule endpoint, where it is a valid response.
    """
    outcomes = ["no_answer", "not_found", "error", "bad_json", "ok"]
    outcome = (
        F.when(F.isnull("status"), "no_answer")
        .when(responses.is_not_found(), "not_found")
        .when(~responses.is_successful(), "error")
        .when(~is_valid_json("body"), "bad_json")
        .otherwise("ok")
    )
    requests = repartition_for_parallelism(
        read_landed_responses(spark, data_dir), "seq"
    ).select(
        "endpoint",
        utc_date("fetched_at").alias("day"),
        evaluate_once(outcome).alias("outcome"),
    )
    is_failure_sql = (
        "outcome <> 'ok' AND NOT (outcome = 'not_found' AND endpoint = 'schedule')"
    )
    daily = materialize(
        requests.groupBy("endpoint", "day").agg(
            F.count("*").alias("request_count"),
            *[
                F.expr(f"count_if(outcome = '{name}') AS {name}_count")
                for name in outcomes
            ],
            F.expr(f"count_if({is_failure_sql}) AS failures"),
        )
    )
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    totals = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in daily.columns[2:]
    ]
    return (
        daily.unionByName(
            daily.groupBy("endpoint").agg(*totals), allowMissingColumns=True
        )
        .unionByName(daily.agg(*totals), allowMissingColumns=True)
        .withColumn("failure_rate", F.try_divide("failures", "request_count"))
        .drop("failures")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of schedules and lines, with first and last fetch times."""
    object_schema = "MAP<STRING, VARIANT>"
    raw_responses = repartition_for_parallelism(
        read_table(spark, data_dir, tables.SCHEDULE_RESPONSES), "seq"
    )
    schedules = raw_responses.filter(responses.is_successful()).select(
        "seq",
        "fetched_at",
        evaluate_once(decode_json(spark, "body", object_schema)).alias("schedule"),
    )
    lines = F.try_variant_get(
        F.col("schedule")["scheduleDetails"], "$", f"ARRAY<{object_schema}>"
    )
    objects = F.array_prepend(F.coalesce(lines, F.array()), F.col("schedule"))
    return (
        schedules.select(
            "seq", "fetched_at", F.posexplode(objects).alias("index", "object")
        )
        .select(
            "seq", "fetched_at", "index", F.explode("object").alias("field", "value")
        )
        .groupBy(
            F.expr("if(index = 0, 'schedule', 'line')").alias("level"),
            "field",
            json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("occurrence_count"),
            F.count_distinct("seq").alias("response_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _read_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.read_schedules(spark, data_dir).selectExpr(
        "seq", "request_key", "fetched_at", "reason IS NULL AS usable"
    )


def _with_previous(decoded: DataFrame, content: Column) -> DataFrame:
    """Pair the ``content`` of each key's consecutive responses as ``before`` and ``after``."""
    snapshots = materialize(
        decoded.select("seq", "request_key", "fetched_at", content.alias("content"))
    )
    lagged = get_fetch_order(snapshots).annotate(
        snapshots.drop("content"), previous=Lag(F.struct("seq", "fetched_at"))
    )
    # Use sort-merge joins to prevent auto-broadcast: arrays are far larger in memory than on disk.
    after = snapshots.selectExpr("seq", "content AS after").hint("merge")
    before = snapshots.selectExpr("seq AS previous_seq", "content AS before").hint(
        "merge"
    )
    return lagged.join(before, F.expr("previous.seq = previous_seq")).join(after, "seq")
