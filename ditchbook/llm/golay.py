"""The binary Golay code (23, 12), used as a hash that tolerates bit flips.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. After a single bit flip, a word decodes to the same codeword or to one of five others.
"""

import itertools

import numpy as np

CODEWORD_BITS = 23
INDEX_BITS = 12
NEARBY_CODEWORDS = 6

_CHECK_BITS = CODEWORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's codeword index, followed by those reachable with a single bit flip.

    If every single bit flip decodes to the same codeword, its index is repeated six times.
    """
    return (words[:, None] ^ _CORRECTIONS[_syndromes(words)]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build the table of XOR masks from a word to its nearby codewords, indexed by syndrome."""
    flips = 1 << np.arange(CODEWORD_BITS)
    errors = np.array(
        [sum(bits) for n in range(4) for bits in itertools.combinations(flips, n)]
    )
    coset_leaders = errors[np.argsort(_syndromes(errors))]
    after_flip = (
        flips
        ^ coset_leaders[np.arange(len(coset_leaders))[:, None] ^ _syndromes(flips)]
    )
    table = np.repeat(coset_leaders[:, None], NEARBY_CODEWORDS, axis=1)
    for row, corrections in zip(table, after_flip.tolist()):
        alternatives = sorted(set(corrections) - {row[0]})
        row[1 : 1 + len(alternatives)] = alternatives
    return table


_CORRECTIONS = _build_correction_table()
