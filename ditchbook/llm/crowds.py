"""Exact link counts within and between near-duplicate clusters, without enumerating the links.

By the triangle inequality, two vectors within half the threshold angle of the same point are
linked. Links within a cluster's core, the region around its centroid, can therefore be counted with
a sum regardless of its size. Only non-core vectors are compared with the rest of the cluster, in
tiles of bounded size that return one count per vector.

By the same inequality, two clusters can be linked only if the angle between their centroids is at
most the threshold angle plus both radii. These candidate pairs are also compared in tiles.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import iter_sorted_groups
from ditchbook.llm.vectors import (
    cosine,
    cosine_similarities,
    is_valid_vector,
    to_unit_matrix,
)
from ditchbook.operators.joins import lookup_join
from ditchbook.sources.scratch import materialize

TILE_ROWS = 1_024

# Margin added to each radius, in radians, so that cosine rounding errors never prune a true link.
_TOLERANCE = 1e-5


def count_intra_cluster_links(
    members: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return partial ``n_links`` counts that sum to each ``node``'s links within its cluster.

    ``members`` has the columns ``node``, ``crowd`` (the cluster id), ``vector`` and ``copies``
    (the weight of a link to that node).
    """
    members = materialize(with_core_flag(members, threshold))
    core_sizes = members.groupBy("crowd").agg(
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies")
    )
    core_members = lookup_join(members.filter("in_core"), core_sizes, "crowd")
    core_counts = core_members.selectExpr("node", "core_copies - copies AS n_links")
    return core_counts.union(_count_non_core_links(members, threshold, tile_rows))


def find_inter_cluster_links(
    members: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Find all links between clusters. See ``count_intra_cluster_links`` for the input schema.

    Returns partial ``n_links`` counts that sum to each ``node``'s links to other clusters, and one
    bridge edge (``a``, ``b``) for each linked pair of clusters.
    """
    centroids = materialize(_compute_centroids(members))
    angle = evaluate_once(F.acos(cosine("vector", "centre")))
    cluster_bounds = materialize(
        lookup_join(members, centroids, "crowd")
        .select("crowd", angle.alias("angle"))
        .groupBy("crowd")
        .agg((F.max("angle") + _TOLERANCE).alias("radius"), F.count("*").alias("size"))
        .join(centroids, "crowd")
    )
    candidates = materialize(
        _candidate_cluster_pairs(cluster_bounds, threshold, tile_rows)
    )
    if candidates.isEmpty():
        return candidates.limit(0).toDF("node", "n_links"), candidates.limit(0).toDF(
            "a", "b"
        )

    def count_tile_links(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, source_clusters, copies, is_query = (
            tile[name].to_numpy() for name in ("node", "home", "copies", "asks")
        )
        unit_vectors = to_unit_matrix(tile["vector"])
        linked = (
            cosine_similarities(unit_vectors[is_query], unit_vectors[~is_query])
            >= threshold
        )
        counts = np.zeros(len(ids), np.int64)
        counts[is_query], counts[~is_query] = (
            linked @ copies[~is_query],
            copies[is_query] @ linked,
        )
        cols = [
            col[counts > 0]
            for col in (ids, counts, source_clusters, tile["crowd"].to_numpy())
        ]
        yield pa.record_batch(cols, ["node", "n_links", "a", "b"])

    targets = members.selectExpr("crowd", "crowd AS home", "node", "vector", "copies")
    queries = lookup_join(
        targets.drop("crowd").join(candidates, "home"), cluster_bounds, "crowd"
    )
    in_range = F.col("angle") <= F.col("radius") + math.acos(threshold)
    queries = materialize(
        queries.withColumn("angle", angle).filter(in_range).select(targets.columns)
    )
    schema = "node BIGINT, n_links BIGINT, a BIGINT, b BIGINT"
    links = materialize(
        _compare_tiles(queries, targets, count_tile_links, schema, tile_rows)
    )
    return (
        links.select("node", "n_links"),
        links.filter("a <> b").select("a", "b").distinct(),
    )


def with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``in_core``, flagging vectors close enough to their centroid to be mutually linked."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    joined = lookup_join(members, _compute_centroids(members), "crowd")
    return joined.withColumn("in_core", cosine("vector", "centre") >= min_cosine).drop(
        "centre"
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute cluster centroids. Any point gives the same counts; the mean gives a large core."""
    fallback = F.array_repeat(F.lit(1.0), F.size("centre"))
    centroid = F.when(is_valid_vector("centre"), F.col("centre")).otherwise(fallback)
    return (
        members.select("crowd", F.posexplode("vector").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
        .withColumn("centre", centroid)
    )


def _candidate_cluster_pairs(
    bounds: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return cluster pairs that could be linked, as ``home`` (smaller) and ``crowd`` (larger)."""

    def find_pairs_in_tile(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, radii, sizes, is_query = (
            tile[name].to_numpy() for name in ("node", "radius", "size", "asks")
        )
        unit_vectors = to_unit_matrix(tile["vector"])
        gaps = (
            np.arccos(
                cosine_similarities(unit_vectors[is_query], unit_vectors[~is_query])
            )
            - radii[is_query, None]
            - radii[~is_query]
        )
        left, right = np.nonzero(gaps <= math.acos(threshold))
        left = np.flatnonzero(is_query)[left]
        right = np.flatnonzero(~is_query)[right]
        size_ranks = np.argsort(np.lexsort((ids, sizes)))
        is_smaller = (size_ranks[left] < size_ranks[right]) & (ids[left] != ids[right])
        yield pa.record_batch(
            [ids[left[is_smaller]], ids[right[is_smaller]]], ["home", "crowd"]
        )

    centroids = bounds.selectExpr(
        "size(centre) AS crowd", "crowd AS node", "centre AS vector", "radius", "size"
    )
    return _compare_tiles(
        centroids, centroids, find_pairs_in_tile, "home BIGINT, crowd BIGINT", tile_rows
    )


def _count_non_core_links(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    def count_tile_links(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, in_core, is_query = (
            tile[name].to_numpy() for name in ("node", "copies", "in_core", "asks")
        )
        unit_vectors = to_unit_matrix(tile["vector"])
        linked = (
            cosine_similarities(unit_vectors[is_query], unit_vectors[~is_query])
            >= threshold
        )
        linked &= ids[is_query, None] != ids[~is_query]
        counts = np.zeros(len(ids), np.int64)
        counts[is_query] = linked @ copies[~is_query]
        counts[~is_query] = copies[is_query] @ linked * in_core[~is_query]
        yield pa.record_batch(
            [ids[counts > 0], counts[counts > 0]], ["node", "n_links"]
        )

    members = members.select("crowd", "node", "vector", "copies", "in_core")
    non_core = members.filter("NOT in_core")
    return _compare_tiles(
        non_core, members, count_tile_links, "node BIGINT, n_links BIGINT", tile_rows
    )


def _compare_tiles(
    queries: DataFrame,
    targets: DataFrame,
    compare_fn: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``compare_fn`` to tiles of about ``tile_rows`` rows from each input.

    The ``asks`` column is true for query rows. Each query ``node`` shares exactly one tile with
    each target node that has the same ``crowd``.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "meeting", sys.maxsize):
            yield from compare_fn(tile)

    combined = queries.withColumn("asks", F.lit(True))
    combined = combined.unionByName(targets.withColumn("asks", F.lit(False)))
    tile_counts = combined.groupBy("crowd").agg(
        F.ceil(F.count_if("asks") / tile_rows).alias("asking"),
        F.ceil(F.count_if(~F.col("asks")) / tile_rows).alias("answering"),
    )
    tile_key_expr = (
        "xxhash64(crowd, if(asks, own, other), if(asks, other, own)) AS meeting"
    )
    return (
        lookup_join(
            combined,
            tile_counts.filter("asking > 0 AND answering > 0"),
            "crowd",
            "inner",
        )
        .selectExpr(
            *combined.columns,
            "pmod(xxhash64(node), if(asks, asking, answering)) AS own",
            "explode(sequence(0, if(asks, answering, asking) - 1)) AS other",
        )
        .selectExpr(*combined.columns, tile_key_expr)
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compare_partition, schema)
    )
