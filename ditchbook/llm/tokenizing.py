"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ditchbook.functions.evaluation import evaluate_once
from ditchbook.llm.batches import (
    MEGABYTE,
    iter_blocks,
    lengths_to_offsets,
    cut,
    map_blocks,
    take_and_concat,
)
from ditchbook.llm.sharing import broadcast_with_code

# Maximum size of each Python worker's cache of words and their token ids.
MEMO_BYTES = 24 * MEGABYTE

_BLOCK_BYTES = 4 * MEGABYTE
_BYTES_PER_CALL = 4_096
# A single-token word that rarely occurs in real text.
_SEPARATOR = b" \x01 "


def tokenize(docs: DataFrame, tokenizer_file: str, by_word: bool = False) -> DataFrame:
    """Add the untruncated token ``ids`` of ``text`` as little-endian unsigned 32-bit integers.

    No special tokens are added, and null text yields no ids. All rows are preserved, and any
    existing ``ids`` column is replaced.

    Set ``by_word`` if the tokenizer discards whitespace and splits punctuation from letters. This
    produces the same ids several times faster by caching previously seen words.
    """
    # Workers reuse a broadcast across tasks, so its word cache is reused too.
    broadcast_encoder = broadcast_with_code(
        docs.sparkSession, _CachingEncoder(tokenizer_file)
    )

    def encode_block(texts: pa.LargeBinaryArray) -> pa.Array:
        encode = (
            broadcast_encoder.value.encode_by_word
            if by_word
            else broadcast_encoder.value.encode
        )
        return encode(texts).cast(pa.binary())

    ids = map_blocks(F.make_valid_utf8("text"), encode_block, "BINARY", _BLOCK_BYTES)
    return docs.withColumn("ids", evaluate_once(ids))


class _CachingEncoder:
    """A tokenizer with a bounded word cache. Caching does not affect the output."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separator_ids = self._tokenizer.encode(
            _SEPARATOR.decode(), add_special_tokens=False
        ).ids
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._memo = (pa.array([], pa.large_binary()),) * 2

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        ids = list(map(self._ids, texts.to_pylist()))
        return cut(np.concatenate(ids), lengths_to_offsets(map(len, ids)))

    def encode_by_word(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_split_punctuation(words), self._recall),
        )

    def _ids(self, text: bytes) -> np.ndarray:
        # Spark allocates one core per task, and each extra thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _recall(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        cached_words, cached_ids = self._memo
        input_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids = map(self._encode_words, iter_blocks(new_words, _BYTES_PER_CALL))
        ids = pa.concat_arrays([cached_ids, *new_ids])
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._memo = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode delimited words in one call, or via ``encode`` if any contains the separator."""
        ids = self._ids(_SEPARATOR.join([*words.to_pylist(), b""]))
        is_separator = ids == self._divider_id
        if is_separator.sum() != len(words):
            return self.encode(words)
        return cut(
            ids[~is_separator], np.append(0, np.cumsum(~is_separator)[is_separator])
        )


def _encode_by_word(
    texts: pa.LargeBinaryArray, encode: Callable
) -> pa.LargeBinaryArray:
    """Apply ``encode`` to the distinct words in ``texts`` and reassemble each text's token ids."""
    words_by_text = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    words = words_by_text.flatten().view(pa.large_binary()).dictionary_encode()
    ids = take_and_concat(
        encode(words.dictionary), words.indices, words_by_text.offsets.to_numpy()
    )
    return ids.cast(pa.large_binary())


def _split_punctuation(words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Split off trailing punctuation so that "end." reuses the cache entry for "end"."""
    return pc.replace_substring_regex(words, r"([A-Za-z])([!#$%&*,.:;?]+)$", r"\1 \2")
