"""Consolidation of the API and page registries into a single registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.text import normalize_address
from ditchbook.operators.joins import lookup_join, anti_join
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import Store, TableWrite, read_table
from ditchbook.tables import Table

MERGED_SUBDIVISIONS = Table(
    "merged_subdivisions",
    f"origin STRING, {tables.API_SUBDIVISIONS.schema}",
    ("origin", "id"),
)
MERGED_ADDRESSES = Table(
    "merged_addresses",
    f"origin STRING, {tables.API_ADDRESSES.schema}",
    ("origin", "id"),
)
PAGE_KEY_MAP = Table("page_key_map", "entity STRING, page_key STRING, id STRING")

_SEEN_COLUMNS = ("first_seen_at", "last_seen_at")


def merge_page_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the page registry with the API registry, replacing page keys with API ids.

    Page subdivision ids are matched by id, falling back to a unique match on subdivision name.
    A page address matches every member of that subdivision with the same normalized address.
    Matched rows take the earliest ``first_seen_at`` and latest ``last_seen_at`` across their
    matches; ``origin`` records which sources contain each row.

    Writes ``merged_subdivisions``, ``merged_addresses`` and ``page_key_map``, which maps each page
    key to its API ids, or null if unmatched. The source registries are not modified.
    """
    api_subdivisions, api_addresses, page_subdivisions, page_addresses = (
        read_table(spark, data_dir, table) for table in tables.REGISTRY_TABLES
    )
    page_ids = page_subdivisions.select("subdivision_id").union(
        page_addresses.select("subdivision_id")
    )
    id_mapping = materialize(
        _map_subdivision_ids(page_ids.distinct(), api_subdivisions)
    )

    keyed_page_subdivisions = lookup_join(
        page_subdivisions, id_mapping, "subdivision_id"
    ).selectExpr("subdivision_id AS id", "name", *_SEEN_COLUMNS, "real_id AS meeting")
    subdivisions, subdivision_key_map = _merge(
        api_subdivisions.selectExpr("*", "id AS meeting"), keyed_page_subdivisions
    )

    def with_join_key(addresses: DataFrame, parent_column: str) -> DataFrame:
        normalized_address = normalize_address("address").alias("text")
        join_key = F.struct(F.col(parent_column).alias("parent"), normalized_address)
        return addresses.withColumn(
            "meeting", F.when(F.isnotnull(parent_column), join_key)
        )

    mapped_page_addresses = lookup_join(page_addresses, id_mapping, "subdivision_id")
    keyed_page_addresses = with_join_key(mapped_page_addresses, "real_id").selectExpr(
        "address_id AS id",
        "coalesce(real_id, subdivision_id) AS subdivision_id",
        "address",
        *_SEEN_COLUMNS,
        "meeting",
    )
    addresses, address_key_map = _merge(
        with_join_key(api_addresses, "subdivision_id"), keyed_page_addresses
    )

    store = Store(spark, output_dir)
    store.commit(
        TableWrite(PAGE_KEY_MAP, _union_entities(subdivision_key_map, address_key_map)),
        TableWrite(MERGED_SUBDIVISIONS, subdivisions),
        TableWrite(MERGED_ADDRESSES, addresses),
    )
    return _union_entities(
        store.read(MERGED_SUBDIVISIONS).withColumnRenamed("name", "value"),
        store.read(MERGED_ADDRESSES).withColumnRenamed("address", "value"),
    ).select(
        "entity",
        "origin",
        "id",
        "subdivision_id",
        "value",
        *_SEEN_COLUMNS,
        "last_scraped_at",
    )


def _map_subdivision_ids(page_ids: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Map each page ``subdivision_id`` to its API id (``real_id``), or null if unmatched."""
    by_id = subdivisions.selectExpr("id AS subdivision_id", "id")
    by_name = (
        subdivisions.groupBy(normalize_address("name").alias("label"))
        .agg(F.min("id").alias("named_id"), F.count("*").alias("namesakes"))
        .filter("namesakes = 1")
    )
    normalized_page_ids = page_ids.withColumn(
        "label", normalize_address("subdivision_id")
    )
    return lookup_join(
        normalized_page_ids.join(by_id, "subdivision_id", "left"), by_name, "label"
    ).selectExpr("subdivision_id", "coalesce(id, named_id) AS real_id")


def _merge(api_rows: DataFrame, page_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rows merged on the non-null join key ``meeting``, and a ``page_key`` to id mapping."""
    seen_ranges = (
        page_rows.filter("meeting IS NOT NULL")
        .groupBy("meeting")
        .agg(F.min("first_seen_at").alias("first"), F.max("last_seen_at").alias("last"))
        .withColumn("origin", F.lit("both"))
    )
    updated_api_rows = lookup_join(api_rows, seen_ranges, "meeting").withColumns(
        {
            "origin": F.coalesce("origin", F.lit("api")),
            "first_seen_at": F.least("first_seen_at", "first"),
            "last_seen_at": F.greatest("last_seen_at", "last"),
        }
    )
    api_keys = api_rows.filter("meeting IS NOT NULL").select("meeting", "id")
    unmatched = anti_join(page_rows, api_keys, ["meeting"]).withColumn(
        "origin", F.lit("page")
    )
    merged = updated_api_rows.unionByName(unmatched, allowMissingColumns=True)
    # Placeholders shared by many members cause skew; an inner join can be split on either side.
    key_map = (
        page_rows.selectExpr("id AS page_key", "meeting")
        .join(api_keys, "meeting")
        .drop("meeting")
    )
    key_map = key_map.unionByName(
        unmatched.selectExpr("id AS page_key"), allowMissingColumns=True
    )
    return merged.drop("meeting", "first", "last"), key_map


def _union_entities(subdivisions: DataFrame, addresses: DataFrame) -> DataFrame:
    return subdivisions.withColumn("entity", F.lit("subdivision")).unionByName(
        addresses.withColumn("entity", F.lit("address")), allowMissingColumns=True
    )
