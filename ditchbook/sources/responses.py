"""Decoders for raw responses from the JSON API.

Each decoder returns one row per response and adds a rejection ``reason``, which is null if the
entire response is valid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.evaluation import bind, evaluate_once
from ditchbook.functions.json_text import decode_json
from ditchbook.operators.constraints import flag_orphans
from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table

# API payload schemas. IDs are numbers in the JSON but strings in the registry.
CATALOG_SCHEMA = "ARRAY<STRUCT<id STRING, name STRING>>"
SCHEDULE_LINE_SCHEMA = "STRUCT<memberId STRING, address STRING>"
SCHEDULE_SCHEMA = (
    f"STRUCT<subdivisionId STRING, scheduleDetails ARRAY<{SCHEDULE_LINE_SCHEMA}>>"
)
SEARCH_HIT_SCHEMA = (
    "STRUCT<waterAccountNumber STRING, completeAddress STRING, subdivisionId STRING>"
)


def is_successful() -> Column:
    """Return whether a response was received with a non-error HTTP status."""
    return F.expr("status IS NOT NULL AND status NOT BETWEEN 400 AND 599")


def is_not_found() -> Column:
    """Return whether the status is 404, which for a schedule means it has no members."""
    return F.expr("status <=> 404")


def is_failed_fetch() -> Column:
    """Return whether a schedule request failed, based only on its HTTP status."""
    return ~is_successful() & ~is_not_found()


def decode_catalogs(responses: DataFrame) -> DataFrame:
    """Add ``entries`` and ``reason``. A catalog is rejected if any entry has a null ID or name."""
    entries = F.when(
        is_successful(), decode_json(responses.sparkSession, "body", CATALOG_SCHEMA)
    )
    return responses.withColumn("entries", evaluate_once(entries)).withColumn(
        "reason",
        F.when(~is_successful(), "http_error")
        .when(F.isnull("entries"), "bad_json")
        .when(_has_null_field("entries", "id", "name"), "null_value"),
    )


def decode_schedules(responses: DataFrame) -> DataFrame:
    """Parse each body and add ``subdivision_id``, ``lines``, ``line_count`` and ``reason``.

    ``lines`` is empty for a 404 or a schedule without details, and null if the response cannot be
    parsed. A schedule is rejected if any line has a null member ID or address.
    """
    schedule = decode_json(
        responses.sparkSession,
        "body",
        SCHEDULE_SCHEMA,
        lambda value: value["scheduleDetails"].isNotNull(),
    )
    lines = F.coalesce("schedule.scheduleDetails", F.array())
    decoded = responses.withColumn(
        "schedule", evaluate_once(F.when(is_successful(), schedule))
    ).withColumns(
        {
            "subdivision_id": F.col("schedule.subdivisionId"),
            "lines": F.when(is_not_found() | F.isnotnull("schedule"), lines),
        }
    )
    reason = (
        F.when(is_failed_fetch(), "http_error")
        .when(F.isnull("lines"), "bad_json")
        .when(_has_null_field("lines", "memberId", "address"), "null_value")
    )
    line_count = F.array_size("lines").cast("bigint")
    return decoded.drop("schedule").withColumns(
        {"line_count": line_count, "reason": reason}
    )


def decode_searches(responses: DataFrame) -> DataFrame:
    """Add ``hits`` and ``reason``. The body may be a single hit or an array of hits."""
    spark = responses.sparkSession
    single_hit = bind(
        decode_json(spark, "body", SEARCH_HIT_SCHEMA),
        lambda hit: F.when(hit.isNotNull(), F.array(hit)),
    )
    hits = F.when(F.col("body").rlike(r"^\s*\{"), single_hit).otherwise(
        decode_json(spark, "body", f"ARRAY<{SEARCH_HIT_SCHEMA}>")
    )
    return responses.withColumn(
        "hits", evaluate_once(F.when(is_successful(), hits))
    ).withColumn(
        "reason",
        F.when(~is_successful(), "http_error").when(F.isnull("hits"), "bad_json"),
    )


def reject_unknown_parents(schedules: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Reject non-empty decoded schedules that reference an unknown subdivision."""
    flagged = flag_orphans(schedules, "subdivision_id", subdivisions, "id")
    reason = F.coalesce(
        "reason", F.when(F.expr("is_orphan AND line_count > 0"), "unknown_parent")
    )
    return flagged.withColumn("reason", reason).drop("is_orphan")


def materialize_decoded(
    decoded: DataFrame, in_doubt: Column | bool = False
) -> DataFrame:
    """Materialize decoded responses to avoid parsing them again for each output.

    Raw bodies are only needed for quarantine. They are retained for rejected responses and for
    those matching ``in_doubt``, which a later validation step may reject.
    """
    needs_body = F.isnotnull("reason") | in_doubt
    return materialize(decoded.withColumn("body", F.when(needs_body, F.col("body"))))


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded responses that passed validation."""
    return decoded.filter("reason IS NULL")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected responses with their raw columns and ``reason``."""
    return decoded.filter("reason IS NOT NULL").select(
        "seq", "request_key", "status", "body", "fetched_at", "reason"
    )


def explode_catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Explode accepted catalogs into one row per entry."""
    return _explode_with_position(accepted(catalogs), "entries").selectExpr(
        "seq",
        "request_key AS district",
        "position",
        "item.id",
        "item.name",
        "fetched_at",
    )


def explode_schedule_lines(schedules: DataFrame) -> DataFrame:
    """Explode decoded schedules into one row per line, without filtering out rejected ones."""
    return _explode_with_position(schedules, "lines").selectExpr(
        "seq",
        "request_key",
        "position",
        "subdivision_id",
        "item.memberId AS member_id",
        "item.address",
        "fetched_at",
    )


def explode_search_hits(searches: DataFrame) -> DataFrame:
    """Explode accepted searches into one row per hit."""
    return _explode_with_position(searches, "hits").selectExpr(
        "seq",
        "request_key AS term",
        "position",
        "item.waterAccountNumber AS account_number",
        "item.completeAddress AS complete_address",
        "item.subdivisionId AS subdivision_id",
        "fetched_at",
    )


def read_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the catalog responses in ``data_dir``."""
    return decode_catalogs(
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.CATALOG_RESPONSES), "seq"
        )
    )


def read_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the schedule responses in ``data_dir``."""
    return decode_schedules(
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.SCHEDULE_RESPONSES), "seq"
        )
    )


def read_validated_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read schedules and reject any whose parent is neither stored nor in an accepted catalog."""
    stored = read_table(spark, data_dir, tables.API_SUBDIVISIONS)
    catalog_entries = explode_catalog_entries(read_catalogs(spark, data_dir))
    known_ids = stored.select("id").union(catalog_entries.select("id")).distinct()
    return reject_unknown_parents(read_schedules(spark, data_dir), known_ids)


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the search responses in ``data_dir``."""
    return decode_searches(
        repartition_for_parallelism(
            read_table(spark, data_dir, tables.SEARCH_RESPONSES), "seq"
        )
    )


def _has_null_field(array_col: str, first_field: str, second_field: str) -> Column:
    return F.exists(
        array_col, lambda item: item[first_field].isNull() | item[second_field].isNull()
    )


def _explode_with_position(decoded: DataFrame, array_col: str) -> DataFrame:
    exploded = decoded.select("*", F.posexplode(array_col).alias("index", "item"))
    return exploded.withColumn("position", F.col("index") + 1)
