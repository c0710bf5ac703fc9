import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ditchbook.llm import byte_bpe, queries
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_rows, sql_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
AB_WORDS = [
    bytes(word) for size in (2, 3, 4) for word in itertools.product(b"ab", repeat=size)
]


@pytest.fixture(scope="module")
def ranks():
    return plain.read_ranks(queries.RANK_FILE)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("block_bytes", [1, byte_bpe.BLOCK_BYTES])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 4_001,
        " " * 3_000 + "x",
        "=-" * 2_000,
        prose(0, 50_000),
    ]
    vocabulary = byte_bpe.Vocabulary(ranks)
    encoded = byte_bpe.encode(
        documents(spark, texts), vocabulary, block_bytes=block_bytes
    )
    reference_encode = plain.make_bpe_encoder(ranks)
    assert collect_sorted(byte_bpe.decode(encoded, vocabulary), "ids", "decoded") == [
        (as_bytes(reference_encode(text or "")), (text or "").encode())
        for text in texts
    ]


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from(AB_WORDS), unique=True),
    st.lists(st.text("aab ", max_size=30), min_size=1, max_size=8),
)
def test_merges_match_sequential_bpe_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    block = pa.array(texts, pa.large_binary())
    actual = byte_bpe._encode_block(
        block, byte_bpe.Vocabulary(ranks), byte_bpe.SPLIT_PATTERN
    )
    assert actual.to_pylist() == list(
        map(as_bytes, map(plain.make_bpe_encoder(ranks), texts))
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(ranks):
    # A contraction stays intact after a letter or digit, but its apostrophe is grouped with a
    # preceding symbol.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 101),
    ]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}2" for code_point in code_points]
    block = pa.array(texts, pa.large_binary())
    actual = byte_bpe._encode_block(
        block, byte_bpe.Vocabulary(ranks), byte_bpe.SPLIT_PATTERN
    )
    expected = map(as_bytes, map(plain.make_bpe_encoder(ranks), texts))
    assert [
        text for text, a, b in zip(texts, actual.to_pylist(), expected) if a != b
    ] == []


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def test_round_trip_digests_match_reference_on_supplied_documents(
    spark, supplied, ranks
):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    reference_encode = plain.make_bpe_encoder(ranks)
    expected = [
        (
            doc_id,
            len(reference_encode(text)),
            sha256_hex(as_bytes(reference_encode(text))),
            sha256_hex(text.encode()),
        )
        for doc_id, text in sql_rows(
            supplied(0.01), "SELECT doc_id, text FROM documents"
        )
    ]
    assert_rows(queries.bpe_round_trip(spark, supplied(0.01)), expected)
