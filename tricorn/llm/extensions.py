"""Longest common extension (LCE) queries over a sequence of word ids, using sampled suffixes.

A *difference cover* is a set of residues whose pairwise differences include every residue. Any two
positions can therefore be advanced by the same small offset to reach two sampled positions
(Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003). A query
compares words directly up to that offset, then gets the remaining length from a range minimum query
over the sorted sample's longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np

from tricorn.llm.batches import run_starts

# A perfect difference cover: each non-zero residue is the difference of exactly one pair of entries.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)


class RangeMinimumTable:
    """A sparse table: row ``k`` holds the minimum of each window of ``2 ** k`` values."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (max(len(values), 1).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range ``[start, end)``."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )


class CommonExtensionIndex:
    """An index for finding the common prefix length of the suffixes at two distinct positions.

    ``words`` must contain non-negative ids and end with a unique sentinel.
    """

    def __init__(self, words: np.ndarray):
        self._words = np.concatenate([words, np.zeros(2 * MODULUS, dtype=words.dtype)])
        self._slots, self._meeting = np.zeros((2, MODULUS), dtype=np.int64)
        self._slots[list(DIFFERENCE_COVER)] = range(len(DIFFERENCE_COVER))
        self._meeting[
            np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % MODULUS
        ] = DIFFERENCE_COVER
        sample = (np.arange(0, len(words), MODULUS)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(words)]
        levels = self._rank_levels(sample)
        self._ranks = levels[-1]
        self._minima = RangeMinimumTable(self._shared_with_next(sample, levels))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offsets = (self._meeting[(right - left) % MODULUS] - left) % MODULUS
        match_lengths = self._compare(left, right, offsets)
        reached_sample = np.flatnonzero(match_lengths == offsets)
        ranks = [
            self._ranks[
                self._sampled(positions[reached_sample] + offsets[reached_sample])
            ]
            for positions in (left, right)
        ]
        match_lengths[reached_sample] += self._minima(
            np.minimum(*ranks), np.maximum(*ranks)
        )
        return match_lengths

    def _sampled(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // MODULUS * len(DIFFERENCE_COVER)
            + self._slots[positions % MODULUS]
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching words by direct comparison, up to ``max_lengths``."""
        match_lengths = np.zeros(len(left), dtype=np.int64)
        active = np.arange(len(left))
        for offset in range(MODULUS):
            is_match = (
                self._words[left[active] + offset]
                == self._words[right[active] + offset]
            )
            if not (active := active[is_match & (max_lengths[active] > offset)]).size:
                break
            match_lengths[active] = offset + 1
        return match_lengths

    def _rank_levels(self, sample: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling.

        Level ``k`` ranks them by their first ``MODULUS * 2 ** k`` words. The last level has no ties.
        """
        ranks = np.zeros(len(sample), dtype=np.int32)
        tied = np.arange(len(sample))
        for offset in range(MODULUS):
            tied = _refine_ranks(ranks, tied, self._words[sample[tied] + offset])
        levels = [ranks.copy()]
        while tied.size:
            # A sampled position plus a multiple of MODULUS is also a sampled position.
            tied = _refine_ranks(
                ranks, tied, ranks[tied + (len(DIFFERENCE_COVER) << len(levels) - 1)]
            )
            levels.append(ranks.copy())
        return levels

    def _shared_with_next(
        self, sample: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        """Return the LCP length, in words, of each sampled suffix and the next in sorted order."""
        order = np.empty_like(sample)
        order[levels[-1]] = np.arange(len(sample))
        left, right = order[:-1], order[1:]
        for level in reversed(range(len(levels) - 1)):
            jump = (levels[level][left] == levels[level][right]) * (
                len(DIFFERENCE_COVER) << level
            )
            left, right = left + jump, right + jump
        tail_lengths = self._compare(
            sample[left], sample[right], np.full(len(left), MODULUS)
        )
        return (sample[left] - sample[order[:-1]] + tail_lengths).astype(np.int32)


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` in place using ``keys``, and return the indices that are still tied.

    A suffix's rank is the number of smaller suffixes.
    """
    sort_keys = ranks[tied].astype(np.int64) << 32 | keys
    order = np.argsort(sort_keys)
    tied, sort_keys = tied[order], sort_keys[order]
    old_starts = run_starts(sort_keys >> 32)
    new_starts = run_starts(sort_keys)
    group_sizes = np.diff(new_starts, append=len(tied))
    ranks[tied] += np.repeat(new_starts, group_sizes) - np.repeat(
        old_starts, np.diff(old_starts, append=len(tied))
    )
    return tied[np.repeat(group_sizes > 1, group_sizes)]
