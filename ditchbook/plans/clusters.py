"""Clustering and similarity analysis of members, address spellings and subdivisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.text import is_short, starts_with_digit
from ditchbook.operators.cooccurrence import find_frequent_pairs
from ditchbook.operators.edit_distance import one_edit_links
from ditchbook.operators.graph import connected_components
from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.operators.set_overlap import find_similar_sets
from ditchbook.operators.sightings import get_complete_sightings
from ditchbook.operators.texts import with_normalized_address
from ditchbook.sources.scratch import materialize
from ditchbook.sources.store import read_table


def member_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members connected by shared current or past addresses to find duplicate accounts.

    Only values that look like street addresses link members; placeholders do not. The cluster id
    is the smallest member id in the cluster.
    """
    stored_addresses = read_table(spark, data_dir, tables.API_ADDRESSES).selectExpr(
        "id AS node", "address"
    )
    observed_addresses = _read_complete_sightings(spark, data_dir).selectExpr(
        "member_id AS node", "address"
    )
    member_addresses = materialize(
        with_normalized_address(
            stored_addresses.union(observed_addresses).distinct()
        ).drop("address")
    )

    # Link all members at an address to a single hub member to avoid generating every pair.
    street_addresses = member_addresses.filter(
        starts_with_digit("text") & ~is_short("text")
    )
    hubs = (
        street_addresses.groupBy("text")
        .agg(F.min("node").alias("b"), F.max("node").alias("other"))
        .filter("b <> other")
    )
    edges = lookup_join(street_addresses, hubs, "text", "inner").selectExpr(
        "node AS a", "b"
    )
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    clustered_members = lookup_join(components, clusters, "component")
    members = member_addresses.select("node").distinct()
    return members.join(clustered_members, "node", "left").selectExpr(
        "node AS member_id",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings linked by edit distance 1 and propose the most frequent as the standard.

    Spellings with different house numbers are never linked.
    """
    raw_counts = (
        _read_complete_sightings(spark, data_dir)
        .groupBy("address")
        .agg(F.count_distinct("seq").alias("seen"))
    )
    normalized_counts = (
        with_normalized_address(raw_counts)
        .filter(starts_with_digit("text"))
        .groupBy("text")
        .agg(F.sum("seen").alias("sighting_count"))
    )
    # Addresses can be long, so use numeric surrogate keys. Materializing makes the keys stable.
    nodes = materialize(
        normalized_counts.withColumn("node", F.monotonically_increasing_id())
    )
    clustered_nodes = materialize(
        nodes.join(connected_components(one_edit_links(nodes)), "node")
    )
    clusters = clustered_nodes.groupBy("component").agg(
        F.count("*").alias("cluster_size"),
        F.expr("min_by(text, (-sighting_count, text)) AS standard_address"),
    )
    standard_addresses = lookup_join(
        clustered_nodes.select("node", "component"), clusters, "component"
    )
    return nodes.join(standard_addresses, "node", "left").selectExpr(
        "text AS address",
        "sighting_count",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(standard_address, text) AS standard_address",
    )


def overlapping_subdivisions(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find all pairs of subdivisions with similar address sets, which may cover the same area."""
    subdivision_addresses = (
        read_table(spark, data_dir, tables.SIGHTINGS)
        .filter("subdivision_id IS NOT NULL AND address IS NOT NULL")
        .select("subdivision_id", "address")
        .distinct()
    )
    memberships = (
        with_normalized_address(subdivision_addresses)
        .selectExpr("subdivision_id AS owner", "text AS item")
        .distinct()
    )
    return find_similar_sets(memberships, threshold).withColumnsRenamed(
        {"a": "subdivision_a", "b": "subdivision_b"}
    )


def mine_word_variants(
    spark: SparkSession, data_dir: str, *, min_members: int = 2
) -> DataFrame:
    """Mine abbreviations and misspellings from members with multiple address spellings.

    Two words are variants if swapping one for the other turns an address of a member into another
    address of that member. House numbers are excluded.
    """
    member_addresses = (
        _read_complete_sightings(spark, data_dir)
        .select("member_id", "address")
        .distinct()
    )
    multi_address_members = (
        member_addresses.groupBy("member_id").count().filter("count > 1")
    )
    spellings = (
        with_normalized_address(
            semi_join(member_addresses, multi_address_members, ["member_id"])
        )
        .select("member_id", "text")
        .distinct()
        .withColumn("words", F.split("text", " "))
    )
    # Variants share a context: the same position and surrounding words. Its 128-bit fingerprint is
    # the XOR of the other words' hashes, which costs O(1) per word regardless of address length.
    word_hashes_sql = "transform(words, (item, index) -> xxhash64({}, index, item))"
    address_hash_sql = (
        f"aggregate({word_hashes_sql}, 0L, (so_far, next) -> so_far ^ next)"
    )
    context_key_sql = (
        "struct(index, high ^ xxhash64(1, index, item), low ^ xxhash64(2, index, item))"
    )
    word_contexts = (
        spellings.selectExpr(
            "*",
            f"{address_hash_sql.format(1)} AS high",
            f"{address_hash_sql.format(2)} AS low",
        )
        .select("*", F.posexplode("words").alias("index", "item"))
        .filter("index > 0")
        .selectExpr("member_id AS owner", f"{context_key_sql} AS basket", "item")
    )
    return find_frequent_pairs(word_contexts, min_members).toDF(
        "word_a", "word_b", "member_count"
    )


def _read_complete_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_complete_sightings(read_table(spark, data_dir, tables.SIGHTINGS))
