"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding a word and its 23
neighbours gives one or six codewords. Two words within Hamming distance 2 share a neighbour, and
therefore a codeword.

Each fingerprint is split into three segments. Two bit flips leave at least one segment unchanged,
so a key combines one exact segment with a codeword index for each of the other two. This gives at
most 108 keys of 45 bits or more; unrelated fingerprints collide about once in 2 * 10^10 pairs.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayKeys:
    """Generates fuzzy matching keys from a precomputed syndrome decoding table."""

    def __init__(self):
        bits = [1 << position for position in range(_LENGTH)]
        error_patterns = np.array(
            [
                sum(subset)
                for weight in range(4)
                for subset in combinations(bits, weight)
            ]
        )
        error_by_syndrome = error_patterns[np.argsort(_syndromes(error_patterns))]
        flip_masks = np.array([0, *bits])
        corrections = (
            flip_masks
            ^ error_by_syndrome[_syndromes(error_by_syndrome[:, None] ^ flip_masks)]
        )
        # Per syndrome: XOR masks from a word's top 12 bits to each nearby codeword index, or -1.
        self._changes = np.full((len(error_patterns), _MAX_NEARBY_CODEWORDS), -1)
        for row, index_masks in zip(self._changes, corrections >> _CHECK_BITS):
            unique_masks = np.unique(index_masks)
            row[: len(unique_masks)] = unique_masks

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return a row of nearby codeword indices per 23-bit word, padded with negative values."""
        return (words >> _CHECK_BITS)[:, None] ^ self._changes[_syndromes(words)]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys for the signed 64-bit fingerprints, and each key's source fingerprint."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        codeword_indices = [self.nearby(segment) for segment in segments]
        key_grids = [
            (segment_index << _LENGTH | segments[segment_index])[:, None, None]
            << 2 * _INDEX_BITS
            | codeword_indices[segment_index - 1][:, :, None] << _INDEX_BITS
            | codeword_indices[segment_index - 2][:, None, :]
            for segment_index in range(len(segments))
        ]
        keys = np.stack(key_grids, axis=1)
        is_valid = keys >= 0
        return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=(1, 2, 3)))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
