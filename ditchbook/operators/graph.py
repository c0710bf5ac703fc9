"""Connected components and graph traversal for paths of any length.

Each algorithm runs for a number of iterations logarithmic in the longest path, and materializes
its state to the shared scratch directory after every iteration.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.operators.joins import lookup_join, semi_join
from ditchbook.sources.scratch import materialize, release

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration contracts nodes into leaders and continues with the edges between different
    leaders. Leaders are chosen randomly each time, so even a path graph shrinks by a constant
    factor. Edges are never grouped by node, so a high-degree node does not overload a task.

    Labels depend on partitioning; use ``components_by_min_node`` for deterministic labels.
    """
    leader_mappings = []
    edges = materialize(_normalize_edges(edges))
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = previous_edges = edges
        for endpoint in ("a", "b"):
            contracted = lookup_join(
                contracted, leaders.withColumnRenamed("node", endpoint), endpoint
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_edges(contracted))
        release(previous_edges)

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labels = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = labels.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def components_by_min_node(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` and label each ``component`` with its minimum node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("name"))
    return lookup_join(labels, min_nodes, "component").selectExpr(
        "node", "name AS component"
    )


def resolve_chain_ends(steps: DataFrame) -> DataFrame:
    """Add each chain's terminal node (``end``) and the number of ``hops`` to reach it.

    ``steps`` has one ``(node, next)`` edge per node. Both new columns are null if the chain enters
    a cycle. Pointer jumping doubles the distance covered in each iteration. If an iteration resolves
    no new nodes, all remaining chains lead to cycles.
    """
    non_terminal_nodes = steps.selectExpr("node AS next", "true AS continues")
    paths = lookup_join(steps, non_terminal_nodes, "next").selectExpr(
        "node", "next", "next AS end", "1L AS hops", "continues IS NULL AS ended"
    )
    paths = materialize(paths)
    previous_count = None
    unresolved_count = paths.filter("NOT ended").count()
    while unresolved_count not in (0, previous_count):
        successors = paths.selectExpr(
            "node AS end", "struct(end, hops, ended) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("NOT ended"), successors, "end"
        ).selectExpr(
            "node", "next", "onward.end", "hops + onward.hops AS hops", "onward.ended"
        )
        paths = materialize(paths.filter("ended").unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.selectExpr(
        "node", "next", "if(ended, end, NULL) AS end", "if(ended, hops, NULL) AS hops"
    )


def find_reachable_nodes(start_nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, including the start nodes.

    Chains must be disjoint and acyclic, and ``steps`` must have at most one ``next`` per ``node``.
    Pointer jumping doubles the step length in each iteration.
    """
    visited = materialize(start_nodes)
    steps = materialize(steps)
    while True:
        new_nodes = materialize(
            semi_join(steps, visited, ["node"]).selectExpr("next AS node")
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        successors = steps.selectExpr("node AS next", "next AS onward")
        doubled_steps = lookup_join(steps, successors, "next", "inner").selectExpr(
            "node", "onward AS next"
        )
        steps = materialize(doubled_steps)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any one chunk of edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    batches_per_chunk = BATCHES_PER_CHUNK

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            yield _choose_chunk_leaders(pa.Table.from_batches(chunk))

    return (
        edges.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            process_partition, f"node {node_type}, leader {node_type}, rank BIGINT"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _choose_chunk_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    nodes = encoded.dictionary
    node_indices = encoded.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])

    # Union-find: index nodes by rank, then link roots to lower ones until no edge spans two trees.
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[node_indices], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]

    leaders = rank_order[root]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(leaders),
            "rank": ranks[leaders],
        }
    )
