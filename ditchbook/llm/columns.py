"""Helpers for adding result columns to a DataFrame without temporary column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.operators.joins import lookup_join


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields, replacing columns of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, evaluate_once(struct_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` by matching ``join_key`` to its unique ``key`` column.

    The lookup columns replace any columns of the same name and are null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    keyed_df = df.withColumn(key_col, join_key).drop(*lookup_df.drop("key").columns)
    return lookup_join(
        keyed_df, lookup_df.withColumnRenamed("key", key_col), key_col
    ).drop(key_col)


def document_key() -> Column:
    """Return a compact key that identifies a document even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
