import math

import numpy as np
from pyspark.sql import functions as F

from ditchbook.llm import queries
from ditchbook.llm.crowds import count_intra_cluster_links, find_inter_cluster_links
from ditchbook.llm.embedding_dedup import audit_recall, link_near_duplicates
from ditchbook.llm.nn_descent import SearchConfig, build_neighbour_graph
from tests.llm import plain
from tests.llm.corpus import collect_sorted, table, write_corpus
from tests.support import assert_rows, collect_rows


def make_clusters(*sizes_and_stddevs):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=48) + stddev * rng.normal(size=(size, 48))
        for size, stddev in sizes_and_stddevs
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def exact_adjacency_matrix(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def make_nodes_df(spark, vectors):
    return table(spark, "embeddings", enumerate(vectors)).toDF("node", "vector")


def test_links_and_components_match_brute_force(spark, tmp_path):
    # Singletons, pairs near the threshold, exact duplicates, small and large dense clusters, and
    # a sparse cluster.
    cluster_specs = (
        [(1, 0)] * 300
        + [(2, 0.22)] * 60
        + [(40, 0), (20, 0.1), (300, 0.05), (80, 0.17)]
    )
    chain = np.zeros((12, 48), np.float32)
    chain[:, :2] = [
        (math.cos(0.25 * step), math.sin(0.25 * step)) for step in range(12)
    ]
    vectors = np.vstack(
        [make_clusters(*cluster_specs), chain, 2 * chain[:3], chain[:2]]
    )

    adjacency = exact_adjacency_matrix(vectors)
    component_ids = plain.label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result = queries.embedding_groups(
        spark, write_corpus(tmp_path, embeddings=enumerate(vectors))
    )
    assert_rows(
        result,
        [
            (node, adjacency[node].sum(), component_id, node == component_id, 1.0)
            for node, component_id in component_ids.items()
        ],
    )


def test_nn_descent_recovers_missed_links_and_grows_saturated_neighbour_lists(spark):
    vectors = make_clusters(*[(24, 0.1)] * 12)
    expected = set(map(tuple, np.argwhere(exact_adjacency_matrix(vectors)).tolist()))

    def find_links(max_passes):
        config = SearchConfig(leaf_size=4, miss_rate=0.3, max_passes=max_passes)
        neighbour_lists = build_neighbour_graph(
            make_nodes_df(spark, vectors), config
        ).lists
        return set(
            collect_rows(
                neighbour_lists.filter("cosine >= 0.95").select("node", "neighbour")
            )
        )

    assert len(find_links(0)) < 0.4 * len(expected)
    assert find_links(8) == expected


def test_intra_cluster_link_counts_are_exact_across_core_periphery_and_tiles(spark):
    vectors = make_clusters((150, 0.2))
    copy_counts = np.arange(150) % 3 + 1
    members = make_nodes_df(spark, vectors).selectExpr(
        "*", "0 AS crowd", "node % 3 + 1 AS copies"
    )
    link_counts = (
        count_intra_cluster_links(members, 0.95, tile_rows=20)
        .groupBy("node")
        .agg(F.sum("n_links"))
    )
    assert_rows(
        link_counts,
        [
            row
            for row in enumerate(exact_adjacency_matrix(vectors) @ copy_counts)
            if row[1]
        ],
    )


def test_audit_reports_true_recall_of_low_recall_search(spark, caplog):
    vectors = make_clusters(*[(2, 0.18)] * 400)
    low_recall_config = SearchConfig(leaf_size=1, miss_rate=0.99, max_passes=0)
    result = link_near_duplicates(
        table(spark, "embeddings", enumerate(vectors)), low_recall_config
    )
    link_count, recall = result.agg(F.sum("n_links"), F.max("audited_recall")).first()
    assert 0.7 < recall < 0.98 and math.isclose(
        recall, link_count / exact_adjacency_matrix(vectors).sum()
    )
    assert "after 3 searches" in caplog.text


def test_invalid_or_mismatched_dimension_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1, 1, 1]),
        (21, [1, 1]),
        (22, [3e38, 3e38]),
    ]
    rows += [(22, [3e38, 3e38]), (None, [1, 1])]
    embeddings = table(spark, "embeddings", rows).selectExpr(
        "*", "1 AS node", "'x' AS kept"
    )
    assert collect_sorted(
        link_near_duplicates(embeddings), "n_links", "component_id", "kept"
    ) == [
        *[(0, vec_id, True) for vec_id in [*range(12), 20]],
        (1, 21, True),
        *[(1, 21, False)] * 2,
        (0, None, True),
    ]


def exact_similar_pairs(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return {
        (start + a, b)
        for start in range(0, len(unit_vectors), 500)
        for a, b in np.argwhere(
            unit_vectors[start : start + 500] @ unit_vectors.T >= 0.95
        ).tolist()
        if start + a != b
    }


def test_finds_all_planted_pairs_in_dense_multi_tile_leaf(spark):
    base_vectors = make_clusters((12_000, 0.45))
    near_duplicates = base_vectors[:300] + 0.3 * np.random.default_rng(1).normal(
        size=(300, 48)
    )
    vectors = np.vstack([base_vectors, near_duplicates]).astype(np.float32)
    single_leaf_config = SearchConfig(leaf_size=len(vectors), max_passes=0)
    neighbour_lists = build_neighbour_graph(
        make_nodes_df(spark, vectors), single_leaf_config
    ).lists
    actual = set(
        collect_rows(
            neighbour_lists.filter("cosine >= 0.95").select("node", "neighbour")
        )
    )
    expected = exact_similar_pairs(vectors)
    assert len(actual) == len(expected) > 400
    assert actual == expected


def test_large_leaf_core_forms_one_component_and_links_to_periphery(spark):
    # Both calls use the same seed, so the clusters share a centre.
    vectors = np.vstack([make_clusters((4_500, 0.05)), make_clusters((200, 0.3))])
    single_leaf_config = SearchConfig(leaf_size=len(vectors), max_passes=0)
    result = link_near_duplicates(
        table(spark, "embeddings", enumerate(vectors)), single_leaf_config
    )
    assert collect_sorted(result, "n_links", "component_id") == [
        (link_count, 0 if link_count else node)
        for node, link_count in enumerate(exact_adjacency_matrix(vectors).sum(axis=1))
    ]


def make_bridged_clusters(size, seed):
    """Generate two dense clusters linked only through the first vector of each.

    All other inter-cluster pairs fall just below the similarity threshold.
    """
    rng = np.random.default_rng(seed)
    angles = np.array([0.01, *[0] * (size - 1), 0.32, *[0.33] * (size - 1)])
    noise = 0.001 * rng.normal(size=(2 * size, 46))
    rotation = np.linalg.qr(rng.normal(size=(48, 48))).Q
    return (np.column_stack([np.cos(angles), np.sin(angles), noise]) @ rotation).astype(
        np.float32
    )


def test_link_missing_from_both_saturated_lists_is_counted_and_merges_clusters(spark):
    sizes = [12, 40] * 8 + [1_100]
    vectors = np.vstack(
        [make_bridged_clusters(size, seed) for seed, size in enumerate(sizes)]
    )
    few_trees_config = SearchConfig(leaf_size=2, miss_rate=0.3)
    result = link_near_duplicates(
        table(spark, "embeddings", enumerate(vectors)), few_trees_config
    )
    link_counts, component_ids = np.array(
        collect_sorted(result, "n_links", "component_id")
    ).T

    component_sizes = 2 * np.array(sizes)
    expected_ids = np.repeat(
        np.cumsum(component_sizes) - component_sizes, component_sizes
    )
    count_mismatches = link_counts != exact_adjacency_matrix(vectors).sum(axis=1)
    assert (count_mismatches.sum(), (component_ids != expected_ids).sum()) == (0, 0)


def test_inter_cluster_link_counts_are_exact_across_tiles(spark):
    vectors = make_clusters((90, 0.22), (60, 0.1))
    cluster_ids = np.arange(150) % 25
    copy_counts = np.arange(150) % 3 + 1
    members = make_nodes_df(spark, [*vectors, [1, 2]]).selectExpr(
        "*", "if(node < 150, node % 25, node) AS crowd", "node % 3 + 1 AS copies"
    )
    partial_counts, cluster_links = find_inter_cluster_links(members, 0.95, tile_rows=4)

    inter_cluster_adjacency = exact_adjacency_matrix(vectors) & (
        cluster_ids[:, None] != cluster_ids
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("n_links"))
    assert_rows(
        link_counts,
        [row for row in enumerate(inter_cluster_adjacency @ copy_counts) if row[1]],
    )
    expected_links = {
        tuple(sorted(pair))
        for pair in cluster_ids[np.argwhere(inter_cluster_adjacency)].tolist()
    }
    assert_rows(
        cluster_links.selectExpr("least(a, b)", "greatest(a, b)"), list(expected_links)
    )


def test_audit_grows_sample_until_it_finds_rare_links(spark):
    nodes = make_nodes_df(spark, make_clusters(*[(1, 0)] * 600, (2, 0.05))).selectExpr(
        "*", "1L AS copies"
    )
    empty_link_counts = spark.createDataFrame([], "node BIGINT, n_links BIGINT")
    assert audit_recall(nodes, empty_link_counts, 0.95, queries=20) == 0


def test_recall_is_null_when_no_links_exist(spark):
    singletons = table(spark, "embeddings", enumerate(make_clusters(*[(1, 0)] * 20)))
    assert (
        collect_sorted(link_near_duplicates(singletons), "audited_recall")
        == [None] * 20
    )


def test_search_retries_until_recall_is_acceptable(spark):
    vectors = make_clusters(*[(2, 0.18)] * 400)
    low_recall_config = SearchConfig(leaf_size=1, miss_rate=0.99, max_passes=0)
    result = link_near_duplicates(
        table(spark, "embeddings", enumerate(vectors)), low_recall_config
    )
    assert (
        sum(collect_sorted(result, "n_links")) / exact_adjacency_matrix(vectors).sum()
        >= 0.9
    )
