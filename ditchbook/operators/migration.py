"""Migrate legacy tables to timezone-aware timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from ditchbook.functions.clock import naive_to_utc


def convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Interpret naive timestamps as UTC. Idempotent, as timezone-aware columns are unchanged."""
    return df.withColumns(
        {
            field.name: naive_to_utc(df[field.name])
            for field in df.schema
            if isinstance(field.dataType, TimestampNTZType)
        }
    )
