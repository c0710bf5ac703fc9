"""Checks for primary key, not-null and foreign key constraints, which Parquet cannot enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.joins import lookup_join, semi_join, anti_join
from ditchbook.sources.scratch import materialize


def find_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Find null or duplicate keys in ``tables``, a mapping of name to (DataFrame, key column).

    The result has ``table_name``, ``key_value``, ``row_count`` and ``distinct_rows``. Only keys and
    row hashes are shuffled. Full rows are re-read only for keys with conflicting rows.
    """

    def to_report_rows(table_name: str, key_col: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_col).cast("string").alias("key_value"),
            *df.drop(key_col).columns,
        )

    def find_invalid_keys(table_name: str) -> DataFrame:
        df, key_col = tables[table_name]
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        key_counts = (
            df.select(key_col, row_hash.alias("_print"))
            .groupBy(key_col)
            .agg(
                F.count("*").alias("row_count"),
                F.expr("min(_print) <> max(_print) AS differ"),
            )
        )
        return to_report_rows(
            table_name,
            key_col,
            key_counts.filter(F.isnull(key_col) | (F.col("row_count") > 1)),
        )

    violations = materialize(reduce(DataFrame.union, map(find_invalid_keys, tables)))

    def count_distinct_rows(table_name: str) -> DataFrame:
        df, key_col = tables[table_name]
        conflicts = violations.filter(
            F.col("differ") & (F.col("table_name") == table_name)
        )
        keys = conflicts.select(
            F.col("key_value").try_cast(df.schema[key_col].dataType).alias(key_col)
        )
        return to_report_rows(
            table_name,
            key_col,
            semi_join(df, keys, [key_col]).distinct().groupBy(key_col).count(),
        )

    distinct_counts = reduce(DataFrame.union, map(count_distinct_rows, tables))
    return lookup_join(
        violations, distinct_counts, ["table_name", "key_value"]
    ).selectExpr(
        "table_name", "key_value", "row_count", "coalesce(count, 1) AS distinct_rows"
    )


def has_missing_required(required_cols: Sequence[str]) -> Column:
    """Check whether any of ``required_cols`` is null."""
    return F.expr(
        " OR ".join(f"`{column}` IS NULL" for column in required_cols) or "false"
    )


def find_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in ``required_cols``, listing the null columns in ``missing``."""
    missing_cols = F.concat_ws(
        ",", *[F.when(F.isnull(column), column) for column in required_cols]
    )
    return df.filter(has_missing_required(required_cols)).withColumn(
        "missing", missing_cols
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key``."""
    parent_keys = parent_df.select(F.col(parent_key).alias(foreign_key))
    return anti_join(
        child_df.filter(F.isnotnull(foreign_key)), parent_keys, [foreign_key]
    )


def flag_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return all child rows, with ``is_orphan`` true for those that ``find_orphans`` returns."""
    parent_keys = parent_df.select(
        F.col(parent_key).alias(foreign_key), F.lit(False).alias("is_orphan")
    )
    return lookup_join(child_df, parent_keys, foreign_key).withColumn(
        "is_orphan", F.coalesce("is_orphan", F.isnotnull(foreign_key))
    )
