import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ditchbook.llm import golay, queries, simhash
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, write_corpus
from tests.support import assert_rows, make_df


def signed(value):
    return value - (value >> 63 << 64)


def test_golay_code_is_perfect_and_bit_flips_decode_to_nearby_codewords():
    words = np.random.default_rng(0).integers(1 << golay.CODEWORD_BITS, size=20_000)
    nearby = golay.nearby_codeword_indices(words)
    assert nearby.max() < 1 << golay.INDEX_BITS
    assert (golay._syndromes(golay._CORRECTIONS[:, 0]) == np.arange(2_048)).all()
    for bit in range(golay.CODEWORD_BITS):
        assert (
            (golay.nearby_codeword_indices(words ^ 1 << bit)[:, :1] == nearby)
            .any(axis=1)
            .all()
        )


def test_fingerprints_within_two_bits_share_a_blocking_key():
    rng = random.Random(0)
    error_masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        variants = pa.array([signed(value ^ mask) for mask in [0, *error_masks]])
        original_keys, *variant_keys = map(
            set, simhash._golay_keys(variants).to_pylist()
        )
        assert all(original_keys & keys for keys in variant_keys)


@pytest.mark.parametrize("distance", [1, 2])
def test_near_duplicate_pairs_match_brute_force_for_large_and_small_clusters(
    spark, distance
):
    rng, values = random.Random(1), set()
    for cluster_size in [400, *[5] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            )
    expected = [
        tuple(sorted(map(signed, pair)))
        for pair in itertools.combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints = make_df(spark, "fingerprint BIGINT", zip(map(signed, values)))
    assert_rows(simhash.find_near_duplicate_pairs(fingerprints, distance), expected)


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [f"{prose(n % 6, 400)} {prose(n, n % 9)}" for n in range(60)]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "a b c d",
        prose(0, 70_000),
        near_duplicates[7],
    ]
    fingerprints = list(map(plain.simhash, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    group_ids = plain.label_connected_components(range(len(texts)), edges)
    groups = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_rows(
        groups,
        [(n, f"{fingerprints[n]:016x}", group_id) for n, group_id in group_ids.items()],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = map(prose, range(3))
    rows = [
        (None, a),
        (5, a),
        (3, a.upper()),
        (3, a.upper()),
        (5, b),
        (None, c),
        (8, None),
        (9, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(table(spark, "documents", rows))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(3, a.upper()), (5, b), (None, c), (8, None)],
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="up to 2 bits"):
        simhash.find_near_duplicate_pairs(make_df(spark, "fingerprint BIGINT", []), 3)
