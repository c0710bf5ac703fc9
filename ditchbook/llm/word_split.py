"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The ``regex`` module uses a newer Unicode version than tokenizer libraries, so it recognizes letters
and digits that they treat as symbols. Those characters are split as symbols here too; otherwise
token ids would differ between training and serving.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers

from ditchbook.llm.batches import lengths_to_offsets, flatten_binary

# A code point that no Unicode version will assign.
_UNASSIGNED_CODE_POINT = 0x10FFFF


def split_words(
    texts: pa.LargeBinaryArray, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all matches of ``pattern`` in order, and the offsets delimiting each text's words."""
    compiled = regex.compile(pattern)
    words, offsets = _dictionary_encode_words(
        map(compiled.findall, _decode_texts(texts))
    )
    if unknown_chars := _unknown_to_tokenizers(words.dictionary):
        replacements = dict.fromkeys(map(ord, unknown_chars), _UNASSIGNED_CODE_POINT)
        words, offsets = _dictionary_encode_words(
            [
                text[slice(*match.span())]
                for match in compiled.finditer(text.translate(replacements))
            ]
            for text in _decode_texts(texts)
        )
    return words, offsets


def _decode_texts(texts: pa.LargeBinaryArray) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def _dictionary_encode_words(
    words_by_text: Iterable[list[str]],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_arrays = [pa.array(words, pa.binary()) for words in words_by_text]
    return pa.concat_arrays(word_arrays).dictionary_encode(), lengths_to_offsets(
        map(len, word_arrays)
    )


def _unknown_to_tokenizers(words: pa.BinaryArray) -> str:
    data, _ = flatten_binary(words.cast(pa.large_binary()))
    non_ascii_chars = "".join(set(data[data >= 0x80].tobytes().decode()))
    return normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(non_ascii_chars)
