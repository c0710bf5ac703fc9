import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ditchbook.llm import packing, queries, tokenizing
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, prose, table
from tests.support import collect_row_counts, sql_rows

TOKENIZER = plain.tokenizer_file(queries.PACKING_TOKENIZER)


def reference_token_ids(texts, tokenizer_file=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def reassemble_token_ids(pieces, group_col, offset_col):
    """Concatenate token IDs per document or sequence, asserting that its pieces are contiguous."""
    ids = {}
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == len(ids.setdefault(piece[group_col], []))
        ids[piece[group_col]] += as_ids(piece.ids)
    return ids


def test_packs_each_token_once_with_minimal_padding(spark, supplied):
    doc_ids, texts = zip(
        *sql_rows(supplied(0.01), "SELECT doc_id, text FROM documents")
    )
    expected = {
        doc_id: [*ids, 2] for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = queries.pack_for_training(
        table(spark, "documents", zip(doc_ids, texts))
    ).collect()
    assert reassemble_token_ids(pieces, "doc_id", "start") == expected
    assert len(pieces) == sum(math.ceil(len(ids) / 4_096) for ids in expected.values())
    for piece in pieces:
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids) // 4,
            zlib.crc32(piece.ids),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])

    seq_lengths = list(
        map(len, reassemble_token_ids(pieces, "sequence_id", "offset").values())
    )
    assert max(seq_lengths) <= 4_096 and np.mean(seq_lengths) > 0.99 * 4_096
    row_counts = collect_row_counts(queries.packed_pieces(spark, supplied(0.01)))
    assert row_counts == {tuple(piece)[:-1]: 1 for piece in pieces}


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_full_text_encoding(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000, "de"), "a \x01 b"]
    path = plain.tokenizer_file(name)
    actual = collect_sorted(
        tokenizing.tokenize(documents(spark, texts), path, by_word), "ids"
    )
    assert list(map(as_ids, actual)) == reference_token_ids(texts, path)


@pytest.fixture(scope="module")
def encoder():
    return tokenizing._CachingEncoder(TOKENIZER)


@settings(max_examples=300)
@given(
    st.lists(st.text("aZs İ'.,!*<|> \n\x01\xa0\u0301=\u03387") | st.text(), min_size=1)
)
def test_encode_by_word_matches_encode(encoder, texts):
    actual = encoder.encode_by_word(pa.array(texts, pa.large_binary()))
    assert actual == encoder.encode(pa.array(texts, pa.large_binary()))


def test_full_cache_does_not_affect_token_ids(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 15_000)
    texts = list(map(prose, range(40)))
    actual = collect_sorted(
        tokenizing.tokenize(documents(spark, texts), TOKENIZER, by_word=True), "ids"
    )
    assert list(map(as_ids, actual)) == reference_token_ids(texts)


def test_packs_all_duplicate_rows(spark):
    docs = table(
        spark, "documents", [(1, "one two three")] * 90 + [(None, None), (2, "a " * 40)]
    )
    pieces = packing.pack_documents(
        docs, TOKENIZER, 2, capacity=16, pieces_per_group=10
    ).collect()
    seq_lengths = list(
        map(len, reassemble_token_ids(pieces, "sequence_id", "offset").values())
    )
    assert sum(seq_lengths) == 90 * 4 + 1 + 41 and max(seq_lengths) <= 16


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    packed_df = packing.pack_documents(
        documents(spark, ["a " * 7, "a " * 10]), TOKENIZER, 2, 16
    )
    [[a_id]] = reference_token_ids(["a"])
    sequences = collect_sorted(
        packing.assemble_sequences(packed_df, pad_id=9, capacity=16), "ids"
    )
    assert sorted(map(as_ids, sequences), key=len) == [
        [a_id] * 7 + [2],
        [a_id] * 10 + [2] + [9] * 5,
    ]


def test_partition_by_differencing_matches_known_results():
    pieces = [(length, (length,)) for length in (8, 7, 6, 5, 4)]
    assert [load for load, _ in packing._partition_by_differencing(pieces, 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in packing._partition_by_differencing(pieces, 3)] == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_all_pieces_fit():
    assert len(packing.pack_balanced_windows([6] * 10, 10)) == 10
    assert len(packing.pack_balanced_windows([5] * 10, 10)) == 5


@settings(max_examples=200)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_windows_contain_each_piece_once_and_respect_capacity(lengths):
    windows = packing.pack_balanced_windows(lengths, 50)
    assert sorted(itertools.chain(*windows)) == list(range(len(lengths)))
    assert all(0 < sum(lengths[index] for index in window) <= 50 for window in windows)
