"""Helpers for the array of records in a single response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import bind


def last_per_key(records: Column, key: str) -> Column:
    """Deduplicate an array of structs by the field ``key``, keeping the last occurrence."""

    def keep_last(sorted_entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~entry["key"].eqNullSafe(F.get(sorted_entries, index + 1)["key"])

        return F.filter(sorted_entries, is_last)["record"]

    def add_sort_key(record: Column, index: Column) -> Column:
        return F.struct(
            record[key].alias("key"), index.alias("index"), record.alias("record")
        )

    has_unique_keys = F.size(F.array_distinct(records[key])) == F.size(records)
    return F.when(has_unique_keys, records).otherwise(
        bind(F.sort_array(F.transform(records, add_sort_key)), keep_last)
    )
