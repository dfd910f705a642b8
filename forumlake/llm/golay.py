"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit segment is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a segment and its 23 one-bit neighbours gives one or six codeword indices. Two segments that differ in at most
two bits have overlapping radius-1 neighbourhoods, and therefore share an index.
"""

from itertools import combinations

import numpy as np

SEGMENT_BITS = 23
TOLERATED_ERRORS = 2

_CHECK_BITS = 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def decode(segments: np.ndarray) -> np.ndarray:
    """Return the index of each segment's nearest codeword, which is that codeword's upper twelve bits."""
    return (segments ^ _ERROR_BY_SYNDROME[_syndromes(segments)]) >> _CHECK_BITS


def nearby_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each segment and its one-bit neighbours.

    Return the number of distinct codeword indices per segment, and those indices as a flat array.
    """
    indices = np.sort(decode(segments[:, None] ^ _error_patterns(1)))
    is_distinct = np.diff(indices, prepend=-1) != 0
    return is_distinct.sum(axis=1), indices[is_distinct]


def _syndromes(segments: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, SEGMENT_BITS)):
        segments = segments ^ (
            (segments >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return segments


def _error_patterns(max_errors: int) -> np.ndarray:
    positions = (
        bits
        for count in range(max_errors + 1)
        for bits in combinations(range(SEGMENT_BITS), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in positions], np.int32)


_ERROR_BY_SYNDROME = _error_patterns(3)[np.argsort(_syndromes(_error_patterns(3)))]
