"""An FM-index built by each task over one shard of words (Ferragina and Manzini, JACM 2005).

All operations are vectorized over arrays of queries.
"""

import numpy as np

from claimtrail.llm.chunks import offsets_of, run_start_mask

SAMPLE_RATE = 16


class FmIndex:
    """Counts and locates phrases in a text of positive symbols, without storing the text.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the position of every
    `sample_rate`-th suffix.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = _suffix_array(text)
        self._size = len(text)
        self._smaller = offsets_of(np.bincount(text))
        self._preceding = _WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrase `i` is `symbols[ends[i] - lengths[i]:ends[i]]`. Negative symbols never match.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        active = np.arange(len(ends))
        match_length = 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            high[active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] += self._samples[
                self._sampled.ones_before(rows[is_sampled])
            ]
            active = active[~is_sampled]
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbol] + rank
            positions[active] += 1
        return positions


class _BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(
            packed, np.zeros(8 - len(packed) % 8 + 8, np.uint8)
        ).view("<u8")
        self._ones = offsets_of(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class _WaveletTree:
    """A pointerless wavelet tree: one bit vector per level, with all zero children first."""

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = np.searchsorted(
            symbols, np.arange(alphabet_size, dtype=symbols.dtype)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, symbols >> level & 1 == 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_one = bits.get(positions)
            symbols[is_one] |= 1 << level
            positions = self._descend(bits, positions, is_one)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        bits: _BitVector, positions: np.ndarray, is_one: np.ndarray
    ) -> np.ndarray:
        ones = bits.ones_before(positions)
        return np.where(is_one, bits.zeros + ones, positions - ones)


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique zero sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    depth = min(62 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    indices = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(indices):
        order = np.argsort(keys)
        active_suffixes = suffixes[indices] = suffixes[indices[order]]
        is_group_start = run_start_mask(keys[order])
        ranks[active_suffixes] = np.maximum.accumulate(indices * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        indices = indices[is_tied]
        active_suffixes = active_suffixes[is_tied]
        keys = ranks[active_suffixes] * size + ranks[active_suffixes + depth]
        depth *= 2
    return suffixes
