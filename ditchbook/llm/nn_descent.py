"""Approximate nearest-neighbour graph construction with NN-descent.

Random hyperplanes partition the vectors into small leaves, which provide the initial neighbour
lists. Each pass then self-joins the graph to compare every vector with its neighbours' neighbours
and keeps the most similar. A list is saturated when all its entries are links, meaning that they
meet the threshold. A saturated list may be missing links, so its width doubles in the next pass.

A leaf too large to compare at once is split into tiles, which are compared pairwise. Pairs of
different core tiles are skipped, since the triangle inequality guarantees their vectors are linked.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import iter_sorted_groups
from ditchbook.llm.crowds import TILE_ROWS, with_core_flag
from ditchbook.llm.vectors import (
    group_by_dimension,
    cosine,
    cosine_similarities,
    to_unit_matrix,
)
from ditchbook.operators.joins import lookup_join, semi_join, anti_join
from ditchbook.sources.scratch import materialize, release

_CODE_BITS = 48


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the neighbour search."""

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 32
    max_passes: int = 8
    leaf_size: int = 256
    # Probability that two vectors exactly at the threshold share no leaf. Sets the number of trees.
    miss_rate: float = 0.001

    @property
    def floor(self) -> float:
        """Minimum cosine for a neighbour. One more than three links away leads to no new links."""
        return math.cos(min(3 * math.acos(self.threshold), math.pi))


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of an NN-descent run.

    ``lists`` has the columns ``node``, ``neighbour``, ``cosine`` and ``saturated``, which flags
    lists that may be missing links. ``bridges`` has pairs (``a``, ``b``) known to be transitively
    linked, so that links truncated from the neighbour lists still connect their components.
    """

    lists: DataFrame
    bridges: DataFrame
    width: int


def build_neighbour_graph(
    nodes: DataFrame,
    config: SearchConfig,
    seed: int = 0,
    previous: NeighbourGraph | None = None,
) -> NeighbourGraph:
    """Build a graph from distinct ``node`` and ``vector`` rows, or refine a ``previous`` graph."""
    initial_edges = materialize(_compare_leaves(nodes, config, seed))
    edges = initial_edges.filter("cosine IS NOT NULL").withColumn("fresh", F.lit(True))
    bridges = initial_edges.filter("cosine IS NULL").selectExpr(
        "node AS a", "neighbour AS b"
    )
    width = config.neighbours
    if previous:
        edges = edges.union(_mark_not_fresh(previous.lists))
        bridges = bridges.union(previous.bridges)
        width = previous.width

    lists = _keep_top_neighbours(edges, width, config)
    for _ in range(config.max_passes):
        # Further passes cannot complete a list that is saturated at the maximum width.
        is_active = ~F.col("saturated") | F.lit(width < config.max_neighbours)
        any_fresh, any_saturated = (
            lists.filter(is_active).agg(F.max("fresh"), F.max("saturated")).first()
        )
        if not any_fresh:
            break
        if any_saturated:
            width = min(2 * width, config.max_neighbours)
        candidates = _score_pairs(_neighbours_of_neighbours(lists, is_active), nodes)
        old_lists = lists
        lists = _keep_top_neighbours(
            _mark_not_fresh(lists).union(candidates), width, config
        )
        release(old_lists)
    return NeighbourGraph(lists, bridges, width)


def _mark_not_fresh(neighbour_lists: DataFrame) -> DataFrame:
    return neighbour_lists.selectExpr("node", "neighbour", "cosine", "false AS fresh")


def _neighbours_of_neighbours(
    neighbour_lists: DataFrame, is_active: Column
) -> DataFrame:
    """Return node pairs two hops apart where at least one of the two edges is new.

    Hub nodes have the same list size limit as other nodes, so the join fan-out is bounded.
    """
    first_hop = neighbour_lists.filter(is_active).selectExpr(
        "node", "neighbour AS middle", "fresh"
    )
    second_hop = neighbour_lists.selectExpr(
        "node AS middle", "neighbour", "fresh AS fresh_onward"
    )
    return (
        first_hop.join(second_hop, "middle")
        .filter("node <> neighbour AND (fresh OR fresh_onward)")
        .selectExpr(
            "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
        )
        .distinct()
    )


def _score_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for key in ("node", "neighbour"):
        pairs = lookup_join(
            pairs, nodes.selectExpr(f"node AS {key}", f"vector AS {key}_vector"), key
        )
    similarity = evaluate_once(cosine("node_vector", "neighbour_vector")).alias(
        "cosine"
    )
    return pairs.select("node", "neighbour", similarity, F.lit(True).alias("fresh"))


def _keep_top_neighbours(
    edges: DataFrame, width: int, config: SearchConfig
) -> DataFrame:
    """Symmetrize the edges and keep the top ``width`` neighbours of each node.

    Neighbours ranked beyond ``config.neighbours`` are kept only if they meet the threshold.
    """
    both_directions = (
        "array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour))"
    )
    is_link = F.col("cosine") >= config.threshold
    window = Window.partitionBy("node")
    return materialize(
        edges.filter(F.col("cosine") >= config.floor)
        .selectExpr(f"inline({both_directions})", "cosine", "fresh")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumn(
            "place", F.row_number().over(window.orderBy(F.desc("cosine"), "neighbour"))
        )
        .filter(F.col("place") <= width)
        .withColumn("saturated", F.count_if(is_link).over(window) == width)
        .filter(is_link | (F.col("place") <= config.neighbours))
        .drop("place")
    )


def _compare_leaves(nodes: DataFrame, config: SearchConfig, seed: int) -> DataFrame:
    """Return each node's nearest neighbours within its leaves, plus bridges with a null cosine."""
    num_bits = min(
        math.ceil(math.log2(max(nodes.count() / config.leaf_size, 1))), _CODE_BITS
    )
    split_prob = 1 - (1 - math.acos(config.threshold) / math.pi) ** num_bits
    num_trees = (
        max(1, math.ceil(math.log(config.miss_rate, split_prob))) if split_prob else 1
    )

    def compute_hash_codes(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), num_trees), np.int64)
        for rows, unit_vectors in group_by_dimension(vectors):
            for tree in range(num_trees):
                planes = np.random.default_rng([seed, tree]).normal(
                    size=(len(unit_vectors.T), _CODE_BITS)
                )
                codes[rows, tree] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), num_trees).cast(
            pa.list_(pa.int64())
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_groups(batches, "meeting", sys.maxsize):
            ids = block["node"].to_numpy()
            tiles = block["tile"].to_numpy()
            unit_vectors = to_unit_matrix(block["vector"])
            if (in_second_tile := tiles != tiles[0]).any():
                has_link = _has_cross_tile_link(
                    unit_vectors, in_second_tile, config.threshold
                )
                ids = ids[has_link]
                unit_vectors = unit_vectors[has_link]
            yield from _compare_block(ids, unit_vectors, config)

    codes = F.arrow_udf(compute_hash_codes, "ARRAY<BIGINT>")("vector")
    leaf = F.xxhash64(
        "tree", F.size("vector"), F.shiftright("code", _CODE_BITS - num_bits)
    )
    assignments = nodes.select(
        "node", "vector", F.posexplode(codes).alias("tree", "code")
    )
    assignments = assignments.select("node", "vector", leaf.alias("leaf"))

    # A core tile must be large enough to saturate its nodes' lists, signalling further links.
    tile_rows = max(TILE_ROWS, 4 * config.max_neighbours)
    large_leaves = materialize(
        assignments.groupBy("leaf").count().filter(F.col("count") > tile_rows)
    )
    blocks = anti_join(assignments, large_leaves, ["leaf"]).selectExpr(
        "node", "vector", "0L AS tile", "leaf AS meeting"
    )

    def compare_blocks(blocks: DataFrame) -> DataFrame:
        partitioned = blocks.repartition("meeting").sortWithinPartitions(
            "meeting", "node"
        )
        return partitioned.mapInArrow(
            compare_partition, "node BIGINT, neighbour BIGINT, cosine DOUBLE"
        )

    if large_leaves.isEmpty():
        return compare_blocks(blocks)
    clusters = semi_join(assignments, large_leaves, ["leaf"]).withColumnRenamed(
        "leaf", "crowd"
    )
    clusters = materialize(with_core_flag(clusters, config.threshold))
    edges = compare_blocks(blocks.unionByName(_assign_tile_pairs(clusters, tile_rows)))
    return edges.union(_core_bridges(clusters))


def _assign_tile_pairs(clusters: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each node a ``tile`` and replicate it for each pair of tiles it is compared in.

    The ``meeting`` column is the key of the tile pair. Each tile is also paired with itself.
    """
    tile_counts = clusters.groupBy("crowd").agg(
        F.ceil(F.count_if("in_core") / tile_rows).alias("core_tiles"),
        F.ceil(F.count_if(~F.col("in_core")) / tile_rows).alias("rim_tiles"),
    )
    # Non-core tiles are numbered first.
    node_hash = F.xxhash64("node", "crowd")
    tile = F.when(
        F.col("in_core"), F.col("rim_tiles") + F.pmod(node_hash, "core_tiles")
    )
    paired_tiles_expr = """CASE
        WHEN NOT in_core THEN sequence(0, rim_tiles + core_tiles - 1)
        WHEN rim_tiles > 0 THEN array_append(sequence(0, rim_tiles - 1), tile)
        ELSE array(tile)
    END"""
    pair_key = F.xxhash64(
        "crowd", F.least("tile", "other"), F.greatest("tile", "other")
    )
    return (
        lookup_join(clusters, tile_counts, "crowd")
        .withColumn("tile", tile.otherwise(F.pmod(node_hash, "rim_tiles")))
        .withColumn("other", F.explode(F.expr(paired_tiles_expr)))
        .select("node", "vector", "tile", pair_key.alias("meeting"))
    )


def _core_bridges(clusters: DataFrame) -> DataFrame:
    core_nodes = clusters.filter("in_core").select("crowd", "node")
    min_nodes = core_nodes.groupBy("crowd").agg(F.min("node").alias("neighbour"))
    return lookup_join(core_nodes, min_nodes, "crowd").selectExpr(
        "node", "neighbour", "double(NULL) AS cosine"
    )


def _has_cross_tile_link(
    unit_vectors: np.ndarray, in_second_tile: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the rows in a tile pair that have a link to the other tile."""
    linked = (
        cosine_similarities(unit_vectors[~in_second_tile], unit_vectors[in_second_tile])
        >= threshold
    )
    has_link = np.empty(len(unit_vectors), bool)
    has_link[~in_second_tile], has_link[in_second_tile] = linked.any(
        axis=1
    ), linked.any(axis=0)
    return has_link


def _compare_block(
    ids: np.ndarray, unit_vectors: np.ndarray, config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    names = ["node", "neighbour", "cosine"]
    similarities = cosine_similarities(unit_vectors, unit_vectors)
    np.fill_diagonal(similarities, -np.inf)
    has_neighbour = (similarities >= config.floor).any(axis=1)
    if not has_neighbour.any():
        return
    ids = ids[has_neighbour]
    similarities = similarities[np.ix_(has_neighbour, has_neighbour)]

    k = min(config.neighbours, len(ids))
    top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
    scores = np.take_along_axis(similarities, top_k, axis=1)
    in_range = scores >= config.floor
    yield pa.record_batch(
        [ids[in_range.nonzero()[0]], ids[top_k[in_range]], scores[in_range]], names
    )

    adjacency = similarities >= config.threshold
    if adjacency.sum(axis=1).max() > config.neighbours:
        roots = ids[_component_roots(adjacency)]
        non_root = roots != ids
        yield pa.record_batch(
            [ids[non_root], roots[non_root], pa.nulls(non_root.sum(), pa.float64())],
            names,
        )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots
