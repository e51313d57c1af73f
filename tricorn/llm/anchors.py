"""Split texts into overlapping ranges by minimizer, so that identical byte windows share a key.

A window's minimizer (``anchor``) is the minimum hash among its substrings of a third of its length
(Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). Adjacent
windows usually share a minimizer, and each such run forms a *window range*. Hashes only determine
which windows are compared, so a collision adds work but never changes a result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tricorn.llm.batches import concat_ranges, run_starts
from tricorn.llm.suffix_array import extract_substrings

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows scanned per chunk, sized to keep their hashes in the CPU cache.
_WINDOWS = 1 << 15


@dataclass(frozen=True)
class WindowRanges:
    """Ranges of ``count`` consecutive windows sharing a minimizer, from byte offset ``first``."""

    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray, width: int) -> WindowRanges:
        """Build ranges that cover every ``width``-byte window within a single text exactly once."""
        chunks = [np.zeros((3, 0), dtype=np.int64)]
        is_valid_start = np.ones(len(data), dtype=bool)
        tail_lengths = np.minimum(np.diff(text_offsets), width - 1)
        is_valid_start[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        for offset in range(0, len(data) - width + 1, _WINDOWS):
            minimizer_pos, hashes = _find_minimizers(
                data[offset : offset + _WINDOWS + width - 1], width
            )
            minimizer_pos[~is_valid_start[offset : offset + len(minimizer_pos)]] = -1
            starts = run_starts(minimizer_pos)
            counts = np.diff(starts, append=len(minimizer_pos))
            minimizer_pos = minimizer_pos[starts]
            chunks.append(
                np.stack([hashes[minimizer_pos], offset + starts, counts])[
                    :, minimizer_pos >= 0
                ]
            )
        return cls(*np.hstack(chunks))

    def __getitem__(self, index: np.ndarray | slice) -> WindowRanges:
        return WindowRanges(self.anchor[index], self.first[index], self.count[index])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and range index of each window."""
        return concat_ranges(self.first, self.count), np.repeat(
            np.arange(len(self.count)), self.count
        )

    def ends(self, width: int) -> np.ndarray:
        return self.first + self.count + width - 1

    def telling_windows(
        self, data: np.ndarray, width: int, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``windows`` whose suffixes must be sorted to find all repeats in these ranges.

        A duplicate range is fully covered by its first suffix. The other suffixes are needed only
        for the earliest copy by ``places``, and only if a distinct range has the same minimizer.
        """
        encoded = extract_substrings(
            data, self.first, self.ends(width)
        ).dictionary_encode()
        sort_keys = np.stack([places, encoded.indices.to_numpy(), self.anchor])
        order = np.lexsort(sort_keys)
        unique_indices = order[np.diff(sort_keys[1:, order], prepend=-1).any(axis=0)]
        group_sizes = np.diff(
            run_starts(self.anchor[unique_indices]), append=len(unique_indices)
        )
        expand_indices = unique_indices[np.repeat(group_sizes > 1, group_sizes)]
        counts = np.ones_like(self.count)
        counts[expand_indices] = self.count[expand_indices]
        return WindowRanges(self.anchor, self.first, counts).windows()


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``width``-byte sliding window using prefix doubling."""
    hashes, span = data.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return (hashes * _HASH_MULTIPLIER).view(np.int64)


def _find_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each window's leftmost minimizer, and the hashes of all n-grams."""
    ngram_size = max(1, (width - 1) // 3)
    hashes = hash_windows(data, ngram_size)
    ngrams_per_window = width - ngram_size + 1
    position_mask = (1 << (_WINDOWS + width).bit_length()) - 1
    min_keys = hashes & ~position_mask | np.arange(len(hashes))
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return min_keys & position_mask, hashes
