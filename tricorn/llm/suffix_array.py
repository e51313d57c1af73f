"""Suffix arrays and longest previous factors over text chunks, computed within a single task.

The *longest previous factor* of a position is the longest string that starts there and also at an
earlier position. Of all earlier suffixes, the best match is one of the two that are nearest in
suffix order: the previous and the next smaller position (Crochemore and Ilie, "Computing Longest
Previous Factor in Linear Time and Applications", 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tricorn.llm.batches import sizes_to_offsets

# Gather byte windows in batches small enough to fit in the CPU cache.
_BATCH_ROWS = 1 << 12


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy short, possibly overlapping ranges of ``data`` into a binary array."""
    lengths = ends - starts
    windows = _sliding_byte_windows(data, lengths)
    offsets = sizes_to_offsets(lengths)
    width = windows.shape[1]
    values = np.empty(offsets[-1], dtype=np.uint8)
    prefix_masks = sliding_window_view(np.arange(2 * width) < width, width)[::-1]
    for batch_start in range(0, len(starts), _BATCH_ROWS):
        batch = slice(batch_start, min(batch_start + _BATCH_ROWS, len(starts)))
        values[offsets[batch.start] : offsets[batch.stop]] = windows[starts[batch]][
            prefix_masks[lengths[batch]]
        ]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of suffixes ``data[start:end]``."""
    order = (
        pc.sort_indices(extract_substrings(data, starts, ends))
        .to_numpy()
        .astype(np.int64)
    )
    starts, lengths = starts[order], (ends - starts)[order]
    windows = _sliding_byte_windows(data, lengths + 1)
    lcp = np.zeros(len(order), dtype=np.int64)
    for batch_start in range(1, len(order), _BATCH_ROWS):
        neighbours = windows[starts[batch_start - 1 : batch_start + _BATCH_ROWS]]
        mismatches = neighbours[1:] != neighbours[:-1]
        mismatches[:, -1] = True
        lcp[batch_start : batch_start + _BATCH_ROWS] = mismatches.argmax(axis=1)
    return order, np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    positions: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's longest match length at an earlier position, or 0 if below ``min_length``."""
    order, lcp = build_suffix_array(data, starts, ends)
    left_lengths = _match_with_previous_smaller(positions[order], lcp, min_length)
    right_lengths = _match_with_previous_smaller(
        positions[order[::-1]], np.roll(lcp, -1)[::-1], min_length
    )
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lengths, right_lengths[::-1])
    return factors


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix at a smaller position.

    The search is vectorized with pointer jumping: a suffix that points to a larger position adopts
    that suffix's pointer. It stops early, giving 0, once the match is shorter than ``min_length``.
    """
    previous = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while (active := active[positions[previous[active]] >= positions[active]]).size:
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def _sliding_byte_windows(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a zero-padded view whose row ``i`` holds ``max(lengths)`` bytes from offset ``i``."""
    width = int(lengths.max(initial=1))
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, dtype=np.uint8)]), width
    )
