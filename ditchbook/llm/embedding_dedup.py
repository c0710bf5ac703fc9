"""Near-duplicate detection for embeddings, using NN-descent edges that meet a cosine threshold.

Identical vectors are deduplicated into one graph node. For nodes with more links than a neighbour
list can hold, links are counted exactly, both within and between clusters. Recall is audited
against a brute-force search on a sample of nodes, and the search is retried with new trees while
recall is below the target.
"""

import itertools
import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.llm.crowds import count_intra_cluster_links, find_inter_cluster_links
from ditchbook.llm.nn_descent import NeighbourGraph, SearchConfig, build_neighbour_graph
from ditchbook.llm.vectors import (
    group_by_dimension,
    cosine_similarities,
    is_valid_vector,
)
from ditchbook.operators.graph import connected_components, components_by_min_node
from ditchbook.operators.joins import lookup_join
from ditchbook.sources.scratch import materialize

MIN_RECALL = 0.98
# After this many attempts, recall below the target is accepted if it meets MIN_ACCEPTABLE_RECALL.
MAX_ATTEMPTS = 3
MIN_ACCEPTABLE_RECALL = 0.9
# The audit's initial sample size, and the minimum number of sampled nodes that must have a link.
AUDIT_QUERIES = 1_000
AUDIT_MIN_LINKED = 100

_QUERY_BATCH_SIZE = 16_384
_PAIR_BATCH_SIZE = 1 << 20

_log = logging.getLogger(__name__)


def link_near_duplicates(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    min_recall: float = MIN_RECALL,
    audit_queries: int = AUDIT_QUERIES,
    audit_min_linked: int = AUDIT_MIN_LINKED,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    ``n_links`` counts the other ids whose ``embedding`` was found to meet the cosine similarity
    threshold. ``component_id`` is the minimum id in the connected component, and the row with that
    id is flagged as ``kept``. ``audited_recall`` is null if the audit found no true links; see
    ``audit_recall``.

    A vector has no links if it is null, is zero, contains a non-finite value or has a null id.
    Vectors of different dimensions are never linked. Rows with a duplicate id are represented by
    their maximum vector and all receive its result. Other columns are ignored.
    """
    vectors = materialize(
        embeddings.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("vector"))
    )
    nodes = materialize(
        vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    graph = None
    for attempt in itertools.count():
        graph = build_neighbour_graph(nodes, config, attempt, graph)
        link_counts = materialize(_summarize_links(nodes, graph, config))
        recall = audit_recall(
            nodes, link_counts, config.threshold, audit_queries, audit_min_linked
        )
        if recall is None or recall >= min_recall:
            break
        if attempt + 1 >= MAX_ATTEMPTS:
            _log.warning(
                "The audited recall is %.3f after %d searches.", recall, attempt + 1
            )
            if recall >= MIN_ACCEPTABLE_RECALL:
                break

    results = lookup_join(
        vectors, nodes.join(link_counts, "node", "left"), "vector"
    ).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(embeddings.select("vec_id"), results, "vec_id").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def audit_recall(
    nodes: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    queries: int,
    min_linked: int = AUDIT_MIN_LINKED,
) -> float | None:
    """Return the mean recall of sampled nodes that have true links, or None if there are none.

    The sample starts at about ``queries`` nodes and grows until ``min_linked`` of them have a true
    link or it covers all nodes. If fewer nodes than that have links, every pair is compared.
    """
    num_nodes = nodes.count()
    bucket = F.pmod(F.xxhash64("node"), F.lit(num_nodes))
    recalls, start = [], 0
    while start < num_nodes:
        stop = start + min(max(queries, start, 1), _QUERY_BATCH_SIZE)
        sample = nodes.filter(bucket.between(start, stop - 1)).join(
            link_counts, "node", "left"
        )
        recalls += _recall_per_node(nodes, sample.toArrow(), threshold)
        if len(recalls) >= min_linked:
            break
        start = stop
    return float(np.mean(recalls)) if recalls else None


def _recall_per_node(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> list[float]:
    """Return ``n_links`` divided by the true link count for each sampled node with true links."""
    if not len(sample):
        return []
    ids = sample["node"].to_numpy()
    sample_groups = group_by_dimension(sample["vector"].combine_chunks())
    queries_bc = nodes.sparkSession.sparkContext.broadcast(
        {
            len(unit_vectors.T): (ids[rows], unit_vectors)
            for rows, unit_vectors in sample_groups
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_PAIR_BATCH_SIZE // len(ids)):
                for rows, unit_vectors in group_by_dimension(chunk["vector"]):
                    query_ids, query_vectors = queries_bc.value.get(
                        len(unit_vectors.T), (ids[:0], unit_vectors[:0])
                    )
                    linked = (
                        cosine_similarities(query_vectors, unit_vectors) >= threshold
                    )
                    linked &= query_ids[:, None] != chunk["node"].to_numpy()[rows]
                    counts = linked @ chunk["copies"].to_numpy()[rows]
                    yield pa.record_batch(
                        [query_ids[counts > 0], counts[counts > 0]], ["node", "n"]
                    )

    true_counts = (
        nodes.mapInArrow(count_links, "node BIGINT, n BIGINT")
        .groupBy("node")
        .sum("n")
        .collect()
    )
    queries_bc.destroy()
    found_counts = dict(zip(ids.tolist(), sample["n_links"].fill_null(0).to_pylist()))
    return [found_counts[node] / true_count for node, true_count in sorted(true_counts)]


def _summarize_links(
    nodes: DataFrame, graph: NeighbourGraph, config: SearchConfig
) -> DataFrame:
    """Return each linked ``node``'s ``component_id`` and ``n_links`` to other nodes' copies."""
    linked_neighbours = graph.lists.filter(F.col("cosine") >= config.threshold)
    links = linked_neighbours.selectExpr("node AS a", "neighbour AS b")
    components = materialize(connected_components(links.union(graph.bridges)))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    # A neighbour list may have been truncated at its initial width, even if it is no longer full.
    dense_nodes = (
        linked_neighbours.groupBy("node")
        .count()
        .filter(F.col("count") >= config.neighbours)
    )
    members = materialize(
        lookup_join(components, component_ids, "component")
        .join(nodes, "node")
        .join(dense_nodes.selectExpr("node", "true AS crowded"), "node", "left")
    )

    # Count links between two dense nodes from the clusters, and the rest from the neighbour lists.
    edges = links.union(links.select("b", "a")).distinct()
    edges = lookup_join(
        edges, members.selectExpr("node AS a", "crowded AS a_crowded"), "a"
    )
    edges = lookup_join(
        edges, members.selectExpr("node AS b", "crowded AS b_crowded", "copies"), "b"
    )
    sparse_edges = edges.filter("a_crowded IS NULL OR b_crowded IS NULL")
    clusters = members.filter("crowded").selectExpr(
        "node", "component_id AS crowd", "vector", "copies"
    )
    inter_cluster_counts, bridges = find_inter_cluster_links(clusters, config.threshold)
    labels = members.select("node", "component_id")
    if not bridges.isEmpty():
        merged = components_by_min_node(bridges).withColumnRenamed(
            "node", "component_id"
        )
        labels = lookup_join(labels, merged, "component_id").selectExpr(
            "node", "coalesce(component, component_id) AS component_id"
        )
    return (
        count_intra_cluster_links(clusters, config.threshold)
        .union(inter_cluster_counts)
        .union(sparse_edges.select("a", "copies"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labels, "node", "right")
    )
