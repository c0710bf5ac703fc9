"""Constraint violation reports for the registry and its inputs."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.operators import constraints, merge
from ditchbook.operators.sightings import REQUIRED_COLUMNS, get_complete_sightings
from ditchbook.sources import responses
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, read_table

# The only nullable columns in the registry.
_NULLABLE_COLUMN_BY_TABLE = {
    tables.API_SUBDIVISIONS: "last_scraped_at",
    tables.API_ADDRESSES: "subdivision_id",
}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys. A distinct row count of 1 indicates exact duplicates."""
    tables_to_check = (*tables.REGISTRY_TABLES, tables.SIGHTINGS, tables.PARCELS)
    return constraints.find_key_violations(
        {
            table.name: (read_table(spark, data_dir, table), table.key[0])
            for table in tables_to_check
        }
    )


def not_null_violations(
    spark: SparkSession, data_dir: str, *, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Find distinct sightings that are missing a required value."""
    sightings = read_table(spark, data_dir, tables.SIGHTINGS)
    return constraints.find_incomplete_rows(sightings, required).distinct()


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct sightings that reference a subdivision missing from the registry."""
    sightings = read_table(spark, data_dir, tables.SIGHTINGS)
    subdivisions = read_table(spark, data_dir, tables.API_SUBDIVISIONS)
    return constraints.find_orphans(
        sightings, "subdivision_id", subdivisions, "id"
    ).distinct()


def audit_stored_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report not-null and foreign key violations in the registry, one row per invalid value.

    Tables are read from ``registry_dir``, falling back to ``data_dir``. Two streaming jobs and the
    rebuild job write addresses without validating foreign keys. If ``data_dir`` contains a job's
    input, the table it would produce is also audited, under the job's name. No table is modified.
    """
    registry = Store(
        spark, registry_dir or data_dir, seed=data_dir if registry_dir else None
    )
    subdivisions = registry.open(tables.API_SUBDIVISIONS)
    audit_targets = [
        (table.name, table, registry.open(table)) for table in tables.REGISTRY_TABLES
    ]
    unvalidated = _build_unvalidated_results(
        Store(spark, data_dir), registry.open(tables.API_ADDRESSES)
    )
    audit_targets += [(name, tables.API_ADDRESSES, df) for name, df in unvalidated]

    def find_violations(name: str, table: tables.Table, df: DataFrame) -> DataFrame:
        required = [
            column
            for column in df.columns
            if column != _NULLABLE_COLUMN_BY_TABLE.get(table)
        ]
        checks = [
            (F.isnull(column), column, "not_null", F.lit(None)) for column in required
        ]
        if table == tables.API_ADDRESSES:
            foreign_key = "subdivision_id"
            df = constraints.flag_orphans(df, foreign_key, subdivisions, "id")
            checks.append(
                (F.col("is_orphan"), foreign_key, "foreign_key", F.col(foreign_key))
            )
        violation_exprs = [
            F.when(
                is_violated,
                F.struct(
                    F.lit(column), F.lit(rule), value.cast("string").alias("value")
                ),
            )
            for is_violated, column, rule, value in checks
        ]
        return df.select(
            F.lit(name),
            table.key[0],
            F.inline(F.array_compact(F.array(*violation_exprs))),
        )

    violations = reduce(
        DataFrame.union, [find_violations(*target) for target in audit_targets]
    )
    return violations.toDF("table_name", "row_id", "column_name", "rule", "value")


def _build_unvalidated_results(
    landing_store: Store, stored: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each job's name and the address table it would produce from ``landing_store``."""

    def merge_with_stored(observations: DataFrame) -> DataFrame:
        combined = observations.unionByName(stored, allowMissingColumns=True)
        return merge.aggregate_members(combined).drop(*merge.ARRIVAL_ORDER)

    if landing_store.holds(tables.SIGHTINGS):
        sightings = merge.sighting_observations(
            get_complete_sightings(landing_store.read(tables.SIGHTINGS))
        )
        yield "stream_address_upserts", merge_with_stored(sightings)
    if landing_store.holds(tables.SCHEDULE_RESPONSES):
        valid_schedules = responses.accepted(
            responses.read_schedules(landing_store.spark, landing_store.root)
        )
        lines = merge.line_observations(
            responses.explode_schedule_lines(valid_schedules)
        )
        schedule_members = materialize(merge.aggregate_members(lines))
        yield "stream_schedule_ingest", merge_with_stored(schedule_members)
        yield "rebuild_addresses_from_archive", schedule_members.drop(
            *merge.ARRIVAL_ORDER
        )
