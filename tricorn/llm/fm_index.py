"""An FM-index over the word symbols of one shard, with support for batched queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000. The index stores
the Burrows-Wheeler transform in a wavelet tree and the suffix array only at sampled text positions.
"""

from __future__ import annotations

import numpy as np

from tricorn.llm.batches import sizes_to_offsets, run_starts

_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Rank and access queries over a symbol sequence, using one bit vector per tree level.

    The nodes of each level are stored contiguously, left children first (Claude and Navarro, "The
    Wavelet Matrix", 2012).
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range(alphabet_size.bit_length())):
            is_right = (symbols & (1 << shift)) != 0
            self._levels.append((1 << shift, RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        starts = run_starts(symbols)
        self._leaf_start = np.zeros(alphabet_size, dtype=np.int64)
        self._leaf_start[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels:
            ones = level.rank(positions)
            positions = np.where(symbols & bit, level.zeros + ones, positions - ones)
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros_like(positions)
        for bit, level in self._levels:
            is_right = level.get(positions)
            ones = level.rank(positions)
            symbols += bit * is_right
            positions = np.where(is_right, level.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """An FM-index over a text of positive symbols terminated by a single 0 sentinel."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        self._first_row = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % _SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffix array rows that start with each phrase in ``symbols``.

        Uses backward search, stopping early for a phrase once its range is empty. A negative symbol
        denotes one that does not occur in the text.
        """
        ranges = np.zeros((2, len(starts)), dtype=np.int64)
        ranges[1] = self._first_row[-1]
        remaining = lengths.copy()
        active = np.flatnonzero(lengths)
        while active.size:
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            ranges[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            ranges[:, active] = self._first_row[symbol] + self._preceding.rank(
                symbol, ranges[:, active]
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (remaining[active] > 0)
            ]
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each suffix array row's text position by LF-mapping back to a sampled position."""
        positions = np.zeros_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            if not pending.size:
                break
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. ``text`` must end with a unique sentinel.

    Each pass doubles the compared prefix length and re-sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    ranks = text.astype(np.int64)
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while tied.size:
        suffixes = suffix_array[tied]
        sort_keys = (ranks[suffixes] << 32) | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(sort_keys)
        suffix_array[tied] = suffixes = suffixes[order]
        starts = run_starts(sort_keys[order])
        group_sizes = np.diff(starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[starts], group_sizes)
        tied = tied.compress(np.repeat(group_sizes > 1, group_sizes))
        prefix_length = 2 * prefix_length
    return suffix_array
