"""Parsing of raw JSON responses into structured tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.sources import responses
from ditchbook.sources.store import Store


def read_catalog_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per catalog entry. Invalid catalogs are quarantined in full."""
    catalogs = responses.materialize_decoded(responses.read_catalogs(spark, data_dir))
    _quarantine_rejected(Store(spark, output_dir), tables.REJECTED_CATALOGS, catalogs)
    return responses.explode_catalog_entries(catalogs)


def read_schedule_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each parseable schedule, without validating the values."""
    return responses.explode_schedule_lines(responses.read_schedules(spark, data_dir))


def read_search_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per address search hit. Unparseable responses are quarantined."""
    searches = responses.materialize_decoded(responses.read_searches(spark, data_dir))
    _quarantine_rejected(Store(spark, output_dir), tables.REJECTED_SEARCHES, searches)
    return responses.explode_search_hits(searches)


def classify_schedule_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each schedule response as a whole and return its outcome.

    The outcome is ``ok``, ``not_found`` or the quarantine reason. A parent subdivision is known if
    it is already stored or appears in an accepted catalog.
    """
    validated_schedules = responses.read_validated_schedules(spark, data_dir)
    validation_results = responses.materialize_decoded(
        validated_schedules.drop("lines")
    )
    _quarantine_rejected(
        Store(spark, output_dir), tables.REJECTED_SCHEDULES, validation_results
    )

    outcome = F.coalesce(
        "reason", F.when(responses.is_not_found(), "not_found"), F.lit("ok")
    )
    return validation_results.select(
        "seq", "request_key", outcome.alias("outcome"), "line_count"
    )


def _quarantine_rejected(store: Store, table: tables.Table, decoded: DataFrame) -> None:
    store.commit(store.append_new(table, responses.rejected(decoded)))
