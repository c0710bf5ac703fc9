"""Learn word vectors by random indexing and pool them into document features.

Every word has a fixed, sparse index vector with a few +1 or -1 entries. Its word vector is the sum
of its neighbours' index vectors over the whole corpus. Words are hashed into a fixed number of
slots (the hashing trick), so the vector table is 8 MB regardless of corpus size.

A word is a case-sensitive run of letters, digits or symbols: "Hi!!" splits into "Hi" and "!!".
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.llm.batches import MEGABYTE, iter_blocks, lengths_to_offsets

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
DIMENSIONS = 64
# A document's mean word vector plus four summary features: the norm of the mean, the log word
# count, the type-token ratio and its log.
POOLED_FEATURES = DIMENSIONS + 4

_NONZEROS = 4
_HASH_BASE = 0x9E3779B1
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)


def learn_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Learn a unit vector per slot from every ``text``. Slots with no neighbours get zero vectors.

    The sums use integers, so the result is independent of partitioning. Each task pre-aggregates
    its texts and emits one row per slot, regardless of word frequency.
    """
    columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_blocks = (
            block for batch in batches for block in iter_blocks(batch["text"], MEGABYTE)
        )
        sums = _context_sums(text_blocks, seed)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T.copy()], ["slot", *columns]
        )

    totals = (
        docs.select("text")
        .mapInArrow(
            aggregate_partition,
            ", ".join(f"{name} BIGINT" for name in ["slot", *columns]),
        )
        .groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
        .sort_by("slot")
    )
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    if len(totals):
        unit_vectors = _normalize_rows(
            np.column_stack([totals[name] for name in columns]).astype(float)
        )
        # Subtract the mean: all words co-occur with the most frequent ones, which adds no signal.
        vectors[totals["slot"].to_numpy()] = _normalize_rows(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def pool_word_vectors(texts: pa.LargeBinaryArray, vectors: np.ndarray) -> np.ndarray:
    """Pool each full text into a row of ``POOLED_FEATURES`` values, or zeros if it has no words."""
    slots, offsets = hash_words_to_slots(texts)
    pooled = np.zeros((len(texts), POOLED_FEATURES))
    for row, (start, stop) in zip(pooled, pairwise(offsets)):
        if start < stop:
            unique_slots, counts = np.unique(slots[start:stop], return_counts=True)
            num_words = stop - start
            term_freqs = (counts / num_words).astype(np.float32)
            type_token_ratio = len(unique_slots) / num_words
            row[:DIMENSIONS] = mean = term_freqs @ vectors.take(unique_slots, axis=0)
            row[DIMENSIONS:] = (
                math.sqrt(mean @ mean),
                math.log(num_words),
                type_token_ratio,
                math.log(type_token_ratio),
            )
    return pooled


def hash_words_to_slots(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of every word in order, and the offsets that delimit each text."""
    texts = texts.to_pylist()
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    kinds = _BYTE_KINDS.take(data)
    run_starts = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))

    # Polynomial hash of each run. The modular inverse cancels out its position in the block.
    powers = np.full(len(data), _HASH_BASE, np.uint32).cumprod(dtype=np.uint32)
    inverses = np.full(len(data), pow(_HASH_BASE, -1, 1 << 32), np.uint32).cumprod(
        dtype=np.uint32
    )
    hashes = (
        np.add.reduceat(powers * data, run_starts, dtype=np.uint32)
        * inverses[run_starts]
    )
    slots = (hashes ^ hashes >> 15) * np.uint32(_HASH_BASE) >> (32 - SLOT_BITS)

    is_word = kinds[run_starts] != _SPACE
    text_starts = lengths_to_offsets(len(text) + 1 for text in texts)
    return slots[is_word].astype(np.int32), np.searchsorted(
        run_starts[is_word], text_starts
    )


def index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the nonzero entries, each with one column per slot."""
    rng = np.random.default_rng(seed)
    band_size = DIMENSIONS // _NONZEROS
    offsets_in_band = rng.integers(band_size, size=(_NONZEROS, SLOTS))
    signs = rng.choice([-1, 1], size=(_NONZEROS, SLOTS))
    return offsets_in_band + band_size * np.arange(_NONZEROS)[:, None], signs


def _context_sums(text_blocks: Iterator[pa.LargeBinaryArray], seed: int) -> np.ndarray:
    nonzero_entries = list(zip(*index_vectors(seed)))
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for texts in text_blocks:
        slots, offsets = hash_words_to_slots(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        same_text = text_indices[:-1] == text_indices[1:]
        left = slots[:-1][same_text].astype(np.intp)
        right = slots[1:][same_text].astype(np.intp)
        for row_offsets, neighbours in (
            (left * DIMENSIONS, right),
            (right * DIMENSIONS, left),
        ):
            for dimensions, signs in nonzero_entries:
                np.add.at(
                    sums,
                    row_offsets + dimensions.take(neighbours),
                    signs.take(neighbours),
                )
    return sums.reshape(SLOTS, DIMENSIONS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _byte_kind(byte: bytes) -> int:
    if byte.isalpha() or not byte.isascii():
        return _LETTER
    return _SPACE if byte.isspace() else _DIGIT if byte.isdigit() else _SIGN


_BYTE_KINDS = np.array([_byte_kind(bytes([byte])) for byte in range(256)], np.uint8)
