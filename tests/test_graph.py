import random

import pytest

from ditchbook.operators import graph
from tests.support import assert_rows, find_components, make_df, collect_rows


@pytest.mark.parametrize("edges_per_chunk", [1, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "BATCHES_PER_CHUNK", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)})
    rng = random.Random(3)
    edges = [(f"path{i:03}", f"path{i + 1:03}") for i in range(300)]
    edges += [("hub", f"spoke{i}") for i in range(300)]
    edges += [tuple(map(str, rng.sample(range(300), 2))) for _ in range(140)]

    edges_df = make_df(
        spark, "a STRING, b STRING", [*edges, *edges[:50], ("hub", "hub")]
    )
    labels = collect_rows(graph.connected_components(edges_df))
    components = {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert components == find_components(edges)
    assert len(labels) == sum(map(len, components))


def test_resolve_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    path_edges = [(i, i + 1) for i in range(37)]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    edges_df = make_df(
        spark, "node INT, next INT", [*path_edges, (50, 36), *cyclic_edges]
    )
    assert_rows(
        graph.resolve_chain_ends(edges_df),
        [(*edge, 37, 37 - edge[0]) for edge in path_edges]
        + [(50, 36, 37, 2)]
        + [(*edge, None, None) for edge in cyclic_edges],
    )
