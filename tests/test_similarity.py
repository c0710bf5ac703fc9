"""Tests that text and set similarity searches match brute-force comparison exactly."""

import functools
import itertools
import random
from collections import defaultdict

import pytest

from ditchbook.operators.cooccurrence import (
    find_frequent_pairs,
    generate_candidate_pairs,
)
from ditchbook.operators.edit_distance import find_fuzzy_matches, one_edit_links
from ditchbook.operators.set_overlap import find_candidate_pairs, find_similar_sets
from ditchbook.sources.scratch import materialize
from tests.support import assert_rows, find_components, make_df, collect_rows


@functools.cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    if one[0] == other[0]:
        return edits(one[1:], other[1:])
    return 1 + min(
        edits(one[1:], other), edits(one, other[1:]), edits(one[1:], other[1:])
    )


def brute_force_close_pairs(left_texts, right_texts, max_distance):
    return [
        (left, right, edits(left, right))
        for left, right in itertools.product(left_texts, right_texts)
        if left.split()[0] == right.split()[0]
        and abs(len(left) - len(right)) <= max_distance
        and edits(left, right) <= max_distance
    ]


def generate_misspellings(seed, count):
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        text = rng.choice(
            ["1", "1 A", "1 N OAK ST", "12 N OAK ST", "1 W PEÑA HILL AVE"]
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(1, len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "A", " ", "🏠"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(" ".join(text.split()))
    return sorted(texts)


@pytest.mark.parametrize(
    ("limit", "crowded_above"), [(0, 64), (1, 1), (2, 64), (2, 2), (3, 8)]
)
def test_find_fuzzy_matches_agrees_with_brute_force(spark, limit, crowded_above):
    text_lists = generate_misspellings(1, 120), generate_misspellings(2, 120)
    dfs = [make_df(spark, "text STRING", zip(texts)) for texts in text_lists]
    assert_rows(
        find_fuzzy_matches(*dfs, limit, crowded_above).distinct(),
        brute_force_close_pairs(*text_lists, limit),
    )


def test_one_edit_links_preserve_connected_components(spark):
    texts = generate_misspellings(3, 300)
    edges = collect_rows(
        one_edit_links(make_df(spark, "node INT, text STRING", enumerate(texts)))
    )
    linked_pairs = {(texts[a], texts[b]) for a, b in edges}
    all_pairs = {
        (left, right)
        for left, right, distance in brute_force_close_pairs(texts, texts, 1)
        if distance
    }
    assert linked_pairs <= all_pairs
    assert find_components(linked_pairs) == find_components(all_pairs)


def test_one_edit_links_detect_edits_across_positions_and_lengths(spark):
    letters = "".join(random.Random(4).choices("ABCDEFG", k=130))
    edit_pairs = [
        (letters[:length], letters[:pos] + replacement + letters[pos + 1 : length])
        for length in [*range(2, 20), *range(79, 83), 120, 121]
        for pos in range(length)
        for replacement in ("", "Z")
    ]
    texts = [
        f"{case_id} {text}" for case_id, pair in enumerate(edit_pairs) for text in pair
    ]
    edges = collect_rows(
        one_edit_links(make_df(spark, "node INT, text STRING", enumerate(texts)))
    )
    assert {tuple(sorted(edge)) for edge in edges} == {
        (n, n + 1) for n in range(0, len(texts), 2)
    }


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 1.0])
def test_find_similar_sets_agrees_with_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    sets = {
        str(owner): {
            0,
            *[owner // 8 * 5 + item for item in rng.sample(range(9), owner % 8)],
        }
        for owner in range(120)
    }
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    ]
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    assert_rows(
        find_similar_sets(make_df(spark, "owner STRING, item INT", rows), threshold),
        [
            (a, b, round(jaccard, 9))
            for a, b, jaccard in similarities
            if jaccard >= threshold
        ],
    )


def make_memberships_df(spark, sets):
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    return make_df(spark, "owner INT, item INT", rows)


@pytest.mark.parametrize(
    ("common_above", "items_per_slice"), [(1, 3), (4, 100), (200, 100)]
)
def test_find_similar_sets_is_independent_of_frequency_threshold(
    spark, monkeypatch, common_above, items_per_slice
):
    monkeypatch.setattr("ditchbook.operators.set_overlap.COMMON_ABOVE", common_above)
    monkeypatch.setattr(
        "ditchbook.operators.set_overlap.ITEMS_PER_SLICE", items_per_slice
    )
    rng = random.Random(9)
    sets = [
        {owner // 9 * 10 + item for item in rng.sample(range(12), 1 + owner % 9)}
        for owner in range(90)
    ]
    sets += [{-1}, {None}, {-1, None}, {-1, -2}, sets[8], {-1, *sets[17]}] * 3 + [
        {-1, -3}
    ]
    similarities = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2)
    ]
    assert_rows(
        find_similar_sets(make_memberships_df(spark, sets), 0.5),
        [(a, b, round(jaccard, 9)) for a, b, jaccard in similarities if jaccard >= 0.5],
    )


@pytest.mark.parametrize("copies", [2, 20])
def test_duplicate_sets_do_not_each_materialize_a_row_per_band(
    spark, monkeypatch, copies
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("ditchbook.operators.set_overlap.materialize", materialize_spy)
    sets = [
        range(start, start + 10) for start in range(0, 500, 10) for _ in range(copies)
    ]
    assert (
        find_similar_sets(make_memberships_df(spark, sets), 0.5).count()
        == len(sets) * (copies - 1) // 2
    )
    assert sum(df.count() for df in materialized_dfs) < 5 * sum(map(len, sets))


def test_sets_sharing_only_a_placeholder_are_not_candidates(spark):
    memberships = make_memberships_df(spark, [{-1, owner // 2} for owner in range(200)])
    assert_rows(
        find_candidate_pairs(memberships, memberships, 0.5),
        [(owner, owner + 1, 4) for owner in range(0, 200, 2)],
    )


@pytest.mark.parametrize(
    ("min_owners", "large_above"), [(1, 3), (2, 3), (3, 5), (2, 100)]
)
def test_find_frequent_pairs_agrees_with_brute_force(
    spark, monkeypatch, min_owners, large_above
):
    monkeypatch.setattr("ditchbook.operators.cooccurrence.ITEMS_PER_TASK", 5)
    rng = random.Random(7)
    rows = []
    owners_by_pair = defaultdict(set)
    for owner, basket in itertools.product(range(10), range(2)):
        items = sorted(rng.sample(range(30), rng.choice([1, 2, 3, 12])))
        rows += [(owner, basket, item) for item in items]
        for pair in itertools.combinations(items, 2):
            owners_by_pair[pair].add(owner)
    df = make_df(spark, "owner INT, basket INT, item INT", rows)
    assert_rows(
        find_frequent_pairs(df, min_owners, large_above),
        [
            (*pair, len(owners))
            for pair, owners in owners_by_pair.items()
            if len(owners) >= min_owners
        ],
    )


@pytest.mark.parametrize("sets", [2_000, 4_000])
def test_random_sets_of_low_cardinality_items_yield_fewer_candidates_than_sets(
    spark, sets
):
    rng = random.Random(8)
    rows = [
        (owner, item) for owner in range(sets) for item in rng.sample(range(500), 10)
    ]
    memberships = make_df(spark, "owner INT, item INT", rows)
    assert find_candidate_pairs(memberships, memberships, 0.5).count() < sets / 2


@pytest.mark.parametrize("size", [1_650, 3_300])
def test_large_basket_of_shared_items_does_not_generate_all_pairs(spark, size):
    rows = [(0, 0, item, size) for item in range(size)]
    rows += [(1 + item // 33, 0, item, 33) for item in range(size)]
    large_baskets = make_df(spark, "owner INT, basket INT, item INT, count INT", rows)
    assert generate_candidate_pairs(large_baskets, 2).count() == size * 32 // 2
