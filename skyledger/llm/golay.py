"""List decoding of the binary Golay code, used to map similar 23-bit words to shared 12-bit keys.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word at distance
3 has five more codewords at distance 4, and no other word has any. Each word therefore has either one or six codewords
within distance 4, and they include the nearest codeword of each of its one-bit neighbours.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
LIST_SIZE = 6
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial. Codewords have syndrome 0."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by weight and repeated to fill the row."""
    bit_masks = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [
            reduce(xor, masks, 0)
            for weight in range(5)
            for masks in combinations(bit_masks, weight)
        ]
    )
    errors_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(
        errors.tolist(), compute_syndromes(errors).tolist(), strict=True
    ):
        errors_by_syndrome[syndrome].append(error)
    return np.array(
        [(patterns * LIST_SIZE)[:LIST_SIZE] for patterns in errors_by_syndrome],
        np.int32,
    )


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word of codeword indices within Hamming distance 4, nearest first. Indices may repeat."""
    return (words[:, None] ^ _SYNDROME_TABLE[compute_syndromes(words)]) >> _CHECK_BITS
