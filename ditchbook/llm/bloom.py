"""A blocked Bloom filter, built by aggregation and small enough to broadcast.

A key sets one bit in each of the eight 64-bit words of one block, so a lookup touches a single
cache line. The filter size is capped; once the cap is reached the false positive rate rises, but
there are never false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a broadcast array of 64-bit words, with one row per block."""

    words: Broadcast

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter from the column ``key``, capped at ``max_bytes`` (minimum one block)."""
        num_blocks = max(
            1, min(df.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES
        )
        block_hash, bit_hash = _hashes(F.col(key))
        word_exprs = [
            f"bit_or(1L << (pattern >> {6 * n} & 63)) AS word{n}"
            for n in range(_WORDS_PER_BLOCK)
        ]
        populated_blocks = (
            df.select(
                (block_hash % num_blocks).alias("block"), bit_hash.alias("pattern")
            )
            .groupBy("block")
            .agg(*map(F.expr, word_exprs))
            .toArrow()
        )
        words = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
        words[populated_blocks["block"].to_numpy()] = np.column_stack(
            populated_blocks.columns[1:]
        )
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership. False positives are possible; false negatives are not."""
        words = self.words

        def probe(block_hashes: pa.Array, bit_hashes: pa.Array) -> pa.Array:
            blocks = words.value[block_hashes.to_numpy() % len(words.value)]
            bit_positions = (
                bit_hashes.to_numpy()[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63
            )
            return pa.array((blocks >> bit_positions & 1).all(axis=1))

        return F.arrow_udf(probe, "BOOLEAN")(*_hashes(key))


def _hashes(key: Column) -> tuple[Column, Column]:
    """Return two hashes: one selects the block, and the other selects the bits within it."""
    return F.shiftrightunsigned(F.xxhash64(key), 1), F.xxhash64(F.lit(1), key)
