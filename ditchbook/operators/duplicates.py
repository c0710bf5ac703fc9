"""Detect and deduplicate members with the same address.

Addresses are matched exactly, across subdivisions. Ids are compared as strings, so "10" sorts
before "9". Placeholders such as "-" can heavily skew the table, so these operators use aggregations,
which partially aggregate before the shuffle, rather than windows partitioned by address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.joins import lookup_join, semi_join


def address_groups(addresses: DataFrame) -> DataFrame:
    """Return each ``address`` with its ``member_count`` and minimum id as ``keeper_id``."""
    return addresses.groupBy("address").agg(
        F.count("*").alias("member_count"), F.min("id").alias("keeper_id")
    )


def shared_addresses(addresses: DataFrame) -> DataFrame:
    """Return the ``address_groups`` with at least two members."""
    return address_groups(addresses).filter("member_count > 1")


def find_duplicate_address_rows(addresses: DataFrame) -> DataFrame:
    """Return all rows whose address appears more than once."""
    return semi_join(addresses, shared_addresses(addresses), ["address"])


def select_canonical_rows(addresses: DataFrame, min_members: int = 1) -> DataFrame:
    """Return the row with the minimum id for each address with at least ``min_members`` rows."""
    value_columns = [
        column for column in addresses.columns if column not in ("id", "address")
    ]
    return (
        addresses.groupBy("address")
        .agg(
            F.min(F.struct("id", *value_columns)).alias("keeper"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") >= min_members)
        .select("address", "keeper.*")
        .select(*addresses.columns)
    )


def select_non_canonical_rows(addresses: DataFrame) -> DataFrame:
    """Drop each duplicate group's canonical row and add ``keeper_id`` (null for unique addresses)."""
    canonical_ids = shared_addresses(addresses).select("address", "keeper_id")
    return lookup_join(addresses, canonical_ids, "address").filter(
        "NOT id <=> keeper_id"
    )
