"""Byte-level BPE tokenization, with merges vectorized across documents.

Each task takes a block of the corpus and concatenates its distinct words into a linked list of
tokens. An inverted index maps each pending merge to the positions of its token pair. Merges are
applied in rank order to all their positions at once, and only the two neighbours of a merged pair
are reindexed. Each word is therefore tokenized once per block regardless of its frequency, and no
shuffle is needed.

Token ids are stored as binary values of little-endian uint32, the layout data loaders memory-map.
"""

import base64
import heapq
import itertools
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    cut,
    flatten_binary,
    map_blocks,
    take_and_concat,
)
from ditchbook.llm.columns import with_struct_fields
from ditchbook.llm.sharing import broadcast_with_code
from ditchbook.llm.word_split import split_words

# Matches contractions, runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Amount of text processed in one pass over the merges.
BLOCK_BYTES = 8 * MEGABYTE

_NONE = -1


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and a merge table for token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:pos]] * self.size + ranks[token[pos:]]: rank
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), _NONE], np.int32)
        left_ids = np.repeat(self.byte_ids, 256)
        right_ids = np.tile(self.byte_ids, 256)
        self.merged_bytes = self.merged(left_ids, right_ids).reshape(256, 256)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ``(left, right)`` token pair, or -1 if it has no merge."""
        pairs = np.where(
            (left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right
        )
        return self._merged[self._pairs.get_indexer(pairs)]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, encoding each match of ``pattern`` independently.

    There are no special tokens. Null or empty text produces no ids, and long text is not truncated.
    Ties between equal pairs go to the leftmost. All rows are kept, including duplicates, and any
    existing ``ids`` column is replaced. ``block_bytes`` does not affect the result.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)
    ids = map_blocks(
        "text",
        lambda texts: _encode_block(texts, broadcast_vocab.value, pattern),
        "BINARY",
        block_bytes,
    )
    return docs.withColumn("ids", evaluate_once(ids))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error, because it means the
    data does not match the vocabulary.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    decoded = map_blocks(
        "ids", lambda ids: _decode_block(ids, broadcast_tokens.value), "BINARY"
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.LargeBinaryArray) -> pa.Array:
        ids = _encode_block(texts, broadcast_vocab.value, pattern)
        decoded = _decode_block(
            ids.cast(pa.large_binary()), broadcast_vocab.value.tokens
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result_struct = map_blocks(
        "text", round_trip, "ids BINARY, decoded BINARY", BLOCK_BYTES
    )
    return with_struct_fields(docs, result_struct)


def _encode_block(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary, pattern: str
) -> pa.Array:
    words, offsets = split_words(texts, pattern)
    word_ids = _MergeState(words.dictionary.cast(pa.large_binary()), vocabulary).run()
    return take_and_concat(word_ids, words.indices, offsets)


def _decode_block(
    encoded: pa.LargeBinaryArray, tokens: pa.LargeBinaryArray
) -> pa.Array:
    data, offsets = flatten_binary(encoded)
    return take_and_concat(tokens, pa.array(data.view("<u4")), offsets // 4)


class _PairIndex:
    """Inverted index from each pending merge rank to the recorded positions of its token pair."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        # Unmergeable pairs (rank -1) sort first and never start a run, so they are skipped.
        starts = np.flatnonzero(ranks != _shift_right(ranks))
        runs = itertools.pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), runs):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its positions until the index is empty."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


class _MergeState:
    """BPE merge state: one linked list of tokens, with a sentinel before and after each word."""

    def __init__(self, words: pa.LargeBinaryArray, vocabulary: Vocabulary):
        data, offsets = flatten_binary(words)
        self.vocabulary = vocabulary
        self.gaps = offsets + np.arange(len(offsets))

        # A word already in the vocabulary becomes one token, even if merges would not produce it.
        word_ranks = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words.to_pylist()], int
        )
        is_single_token = (word_ranks != _NONE) & (np.diff(offsets) > 0)
        tokens = np.where(
            np.repeat(is_single_token, np.diff(offsets)),
            _NONE,
            vocabulary.byte_ids[data],
        )
        tokens[offsets[:-1][is_single_token]] = word_ranks[is_single_token]
        self.tokens = np.insert(tokens, offsets, _NONE)

        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.insert(
            vocabulary.merged_bytes[data, np.roll(data, -1)], offsets, _NONE
        )
        self.pending[np.roll(self.tokens, -1) == _NONE] = _NONE
        self.index = _PairIndex()
        self.index.add(self.pending, positions)

    def run(self) -> pa.LargeBinaryArray:
        """Apply all merges and return the token ids of each word."""
        for rank, positions in self.index.drain():
            if len(valid_positions := positions[self.pending[positions] == rank]):
                self._merge(rank, np.sort(valid_positions))
        has_token = self.tokens != _NONE
        return cut(
            self.tokens[has_token].astype("<u4"), np.cumsum(has_token)[self.gaps]
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = self._without_overlaps(candidates)
        positions, left_ranks, right_ranks = self._until_outranked(rank, positions)
        removed = self.after[positions]
        following = self.after[removed]
        self.tokens[positions], self.tokens[removed], self.pending[removed] = (
            rank,
            _NONE,
            _NONE,
        )
        self.after[positions], self.before[following] = following, positions

        # For adjacent merges, the later one has the correct rank for the pair between them.
        preceding = self.before[positions]
        self.pending[positions] = right_ranks
        self.pending[preceding] = left_ranks
        to_reindex = np.concatenate(
            [candidates, preceding[preceding != _shift_right(positions)]]
        )
        self.index.add(self.pending[to_reindex], to_reindex)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in a run like "aaaa"."""
        overlaps = self.before[positions] == _shift_right(positions)
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _until_outranked(
        self, rank: int, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions to merge now, and the ranks of their new left and right pairs.

        A merge can create a lower-rank pair, which takes priority over later merges in that word.
        """
        merged_ids = np.full(len(positions), rank)
        is_adjacent = self.before[positions] == _shift_right(self.after[positions])
        left = np.where(is_adjacent, rank, self.tokens[self.before[positions]])
        right = self.tokens[self.after[self.after[positions]]]
        new_ranks = self.vocabulary.merged(
            np.append(left, merged_ids), np.append(merged_ids, right)
        )
        new_ranks = new_ranks.reshape(2, -1)
        creates_lower_rank = ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        if creates_lower_rank.any():
            word_indices = np.searchsorted(self.gaps, positions)
            can_merge = word_indices != _shift_right(
                np.maximum.accumulate(np.where(creates_lower_rank, word_indices, _NONE))
            )
            positions = positions[can_merge]
            new_ranks = new_ranks[:, can_merge]
        return positions, *new_ranks


def _shift_right(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[_NONE], values[:-1]], dtype=values.dtype)
