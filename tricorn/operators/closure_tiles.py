"""Executor-side functions that count the common neighbours of pairs, per tile (pair of colours).

A *list* is either the adjacency list of a non-hub vertex or the two endpoints of an existing edge
or new link. A tile receives a list's vertices of its first colour as the left side of each pair,
and those of its second colour, the *partners*, as the right side.
"""

from __future__ import annotations

import sys
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tricorn.plans.packing import packed, unpacked

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marks for the first vertex of a list or of its partners. All other vertices are marked 0.
_AROUND, JOINED, LINKED, _PARTNERS = 1, 2, 3, 4

_ARRAY_COLUMNS = ("marks", "codes", "hub_counts", "hubs")
LISTS_SCHEMA = "tile int, size bigint, " + ", ".join(
    f"{name} binary" for name in _ARRAY_COLUMNS
)
DELTAS_SCHEMA = "common_neighbors bigint, pairs bigint, linked bigint"

_LISTS_ARROW_SCHEMA = pa.schema(
    {"tile": pa.int32(), "size": pa.int64()}
    | dict.fromkeys(_ARRAY_COLUMNS, pa.binary())
)


def cut_up(ends: pa.Table, colours: int) -> pa.Table:
    """Split a block's lists into one packed row per tile, omitting lists with no pair in the tile.

    Each vertex is serialized as a *code*, unique within its colour, along with its hubs. If a
    centre has hubs, they must appear in at least one of its input rows.
    """
    spokes = ends.filter(ends["spoke"])
    marked_edges = ends.filter(pc.greater(ends["mark"], 0))
    centre_idx, centres = pd.factorize(spokes["centre"].to_numpy())
    list_ids = np.concatenate(
        [centre_idx, np.tile(len(centres) + np.arange(len(marked_edges)), 2)]
    )
    marks = np.concatenate(
        [np.full(len(centres), _AROUND), marked_edges["mark"].to_numpy()]
    )
    vertex_ids = _concat_columns(
        spokes["member"], marked_edges["member"], marked_edges["centre"]
    ).to_numpy()
    hub_lookup = ends.filter(pc.greater(pc.list_value_length(ends["centre_hubs"]), 0))
    centre_hubs = hub_lookup["centre_hubs"].take(
        pc.index_in(marked_edges["centre"], hub_lookup["centre"])
    )
    hub_lists = _concat_columns(spokes["hubs"], marked_edges["hubs"], centre_hubs)
    hubs = hub_lists.flatten().to_numpy()
    hub_counts = hub_lists.value_lengths().fill_null(0).to_numpy()
    hub_offsets = hub_counts.cumsum() - hub_counts

    codes = vertex_ids // colours
    # Hash to keep the colours balanced regardless of gaps in the vertex ids.
    colour = (vertex_ids + (codes * 2_654_435_761 >> 16)) % colours
    order = np.lexsort((codes, list_ids, colour))
    idx_by_colour = np.split(order, np.searchsorted(colour[order], range(1, colours)))
    list_ids_by_colour = [list_ids[idx] for idx in idx_by_colour]
    has_colour = np.zeros((colours, len(marks)), dtype=bool)
    has_colour[colour, list_ids] = True

    rows = []
    for tile, (low, high) in enumerate(
        combinations_with_replacement(range(colours), 2)
    ):
        if low == high:
            same_list = np.diff(list_ids_by_colour[low], prepend=-1, append=-1) == 0
            left_idx = idx_by_colour[low][same_list[:-1] | same_list[1:]]
            right_idx = order[:0]
        else:
            left_idx = idx_by_colour[low][has_colour[high][list_ids_by_colour[low]]]
            right_idx = idx_by_colour[high][has_colour[low][list_ids_by_colour[high]]]
        if (selected := np.concatenate([left_idx, right_idx])).size:
            start_marks = marks[list_ids[left_idx]] * _run_start_mask(
                list_ids[left_idx]
            ), _PARTNERS * _run_start_mask(list_ids[right_idx])
            tile_hubs = hubs[_ranges(hub_offsets[selected], hub_counts[selected])]
            arrays = (
                np.concatenate(start_marks),
                codes[selected],
                hub_counts[selected],
                tile_hubs,
            )
            rows.append(
                dict(
                    zip(
                        _LISTS_ARROW_SCHEMA.names,
                        (tile, len(selected), *map(packed, arrays)),
                    )
                )
            )
    return pa.Table.from_pylist(rows, _LISTS_ARROW_SCHEMA)


def count_pairs(lists: pa.Table, at_once: int) -> pa.Table:
    """Return the histogram deltas for one tile.

    Every pair is subtracted from the bin for its common hub count, and open pairs are added to the
    bin for their full common neighbour count. Vertices are unpacked in batches of about
    ``at_once``, because a pair can appear in any number of lists.
    """
    batch_ids = lists["size"].to_numpy().cumsum() // at_once
    pairs = reduce(
        _merge_pair_counts,
        (
            _aggregate_pairs(lists.filter(batch_ids == batch_id))
            for batch_id in np.unique(batch_ids)
        ),
    )
    common_neighbors = (pairs.shared + pairs.wedges).to_numpy()
    is_open = pairs.joined.to_numpy() == 0
    removed, added, linked = (
        np.bincount(values, minlength=common_neighbors.max() + 1)
        for values in (
            pairs.shared,
            common_neighbors[is_open],
            common_neighbors[is_open & (pairs.linked > 0)],
        )
    )
    bins = np.flatnonzero(removed + added)
    deltas = (added - removed)[bins]
    return pa.table({"common_neighbors": bins, "pairs": deltas, "linked": linked[bins]})


def _aggregate_pairs(lists: pa.Table) -> pd.DataFrame:
    """Return one row per distinct pair, with its common hub count and occurrences by list type."""
    marks, codes, hub_counts, hubs = (
        np.concatenate([unpacked(data) for data in lists[name].to_pylist()])
        for name in _ARRAY_COLUMNS
    )
    starts = np.flatnonzero(marks)
    sizes = np.diff(starts, append=len(marks))
    is_right_run = marks[starts] == _PARTNERS
    is_right = np.repeat(is_right_run, sizes)
    local_ids, vertex_keys = pd.factorize(2 * codes + is_right)
    left_idx = np.flatnonzero(~is_right)
    if is_right_run.any():
        right_starts, right_counts = (
            np.repeat(values[is_right_run], sizes[~is_right_run])
            for values in (starts, sizes)
        )
    else:
        right_starts = left_idx + 1
        right_counts = np.repeat(starts + sizes, sizes) - left_idx - 1

    keys = np.repeat(
        local_ids[left_idx] << 32 | np.repeat(marks[starts], sizes)[left_idx],
        right_counts,
    )
    keys |= (local_ids << 2)[_ranges(right_starts, right_counts)]
    keys.sort()
    list_types = (keys & 3).astype(np.int8)
    pair_starts = np.flatnonzero(_run_start_mask(keys >> 2))
    keys = keys[pair_starts]
    u = (keys >> 32).astype(np.int32)
    v = (keys >> 2 & 2**30 - 1).astype(np.int32)

    positions = np.empty(len(vertex_keys), dtype=np.int64)
    positions[local_ids] = np.arange(len(local_ids))
    counts = hub_counts[positions]
    vertex_hubs = hubs[_ranges(hub_counts.cumsum()[positions] - counts, counts)]
    columns = {
        "pair": vertex_keys[u] << 32 | vertex_keys[v],
        "shared": _count_common_hubs(u, v, counts, vertex_hubs),
    }
    for name, list_type in {
        "wedges": _AROUND,
        "joined": JOINED,
        "linked": LINKED,
    }.items():
        dtype = np.int64 if list_type == _AROUND else np.int8
        columns[name] = np.add.reduceat(
            list_types == list_type, pair_starts, dtype=dtype
        )
    return pd.DataFrame(columns, copy=False)


def _merge_pair_counts(some: pd.DataFrame, more: pd.DataFrame) -> pd.DataFrame:
    return (
        pd.concat([some, more])
        .groupby(["pair", "shared"], as_index=False, sort=False)
        .sum()
    )


def _count_common_hubs(
    u: np.ndarray, v: np.ndarray, counts: np.ndarray, hubs: np.ndarray
) -> np.ndarray:
    """Count common hubs per pair. ``hubs`` concatenates per-vertex lists of lengths ``counts``."""
    offsets = counts.cumsum() - counts
    common_counts = np.zeros(len(u), dtype=np.int32)
    hub_index = pd.Index(hubs * len(counts) + np.repeat(np.arange(len(counts)), counts))
    pending = np.flatnonzero((counts > 0)[u] & (counts > 0)[v])
    position = 0
    u, v = u[pending], v[pending]
    small_side, large_side = np.where(counts[u] <= counts[v], (u, v), (v, u))
    while pending.size:
        common_counts[pending] += (
            hub_index.get_indexer(
                hubs[offsets[small_side] + position] * len(counts) + large_side
            )
            >= 0
        )
        position += 1
        has_more = counts[small_side] > position
        pending = pending[has_more]
        small_side = small_side[has_more]
        large_side = large_side[has_more]
    return common_counts


def _concat_columns(*columns: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([chunk for column in columns for chunk in column.chunks])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    positions = np.repeat(starts - sizes.cumsum() + sizes, sizes)
    positions += np.arange(len(positions))
    return positions
