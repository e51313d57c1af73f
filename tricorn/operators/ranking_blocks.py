"""Per-task functions for propagating scores between edge blocks and vertex partitions.

A vertex's partition is its ``home``. Each block orders its vertices by partition, and each partition
knows that order for every block. A message between the two therefore needs no vertex ids: it is a
plain numeric array, with the sender's index in ``part``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tricorn.plans.packing import by_part, packed

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRAYS_SCHEMA = "key int, part int, data binary"

_ARRAYS_ARROW_SCHEMA = pa.schema(
    {"key": pa.int32(), "part": pa.int32(), "data": pa.binary()}
)

# Part ids of a block's or partition's static arrays: vertex indices, weights and message lengths.
_PLACES, _WEIGHTS, _SIZES = -1, -2, -3


def lay_out_block(ties: pa.Table, keys: Sequence[int]) -> pa.Table:
    """Build a block's static arrays, plus a message of vertex ids and local weights per partition."""
    block_id = ties["block"][0].as_py()
    support = ties["support"].to_numpy()
    endpoints = pa.concat_arrays(
        ties["u"].chunks + ties["v"].chunks
    ).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    partition_ids = np.empty(len(endpoints.dictionary), dtype=np.int32)
    partition_ids[indices] = np.concatenate(
        [ties["home_u"].to_numpy(), ties["home_v"].to_numpy()]
    )
    order = np.argsort(partition_ids, kind="stable")
    sizes = np.bincount(partition_ids, minlength=len(keys))
    indices = np.argsort(order)[indices]

    weights = np.bincount(indices, np.tile(support, 2))
    offsets = np.concatenate([[0], sizes[sizes > 0].cumsum()]).astype(np.int32)
    ids = pa.ListArray.from_arrays(offsets, endpoints.dictionary.take(order))
    messages = _pack_messages(weights, sizes, keys, keys[block_id]).append_column(
        "ids", ids
    )
    static_arrays = _pack_static_arrays(
        keys[block_id], indices, support, sizes
    ).append_column("ids", pa.nulls(3, ids.type))
    rows = pa.concat_tables([static_arrays, messages]).combine_chunks()
    return rows.append_column(
        "stored_at", pa.array([keys[block_id]] * len(rows), pa.int32())
    )


def lay_out_home(messages: pa.Table, keys: Sequence[int]) -> pa.Table:
    """Build a vertex partition's static arrays, with its vertex ids in the first row."""
    messages = messages.sort_by("part")
    id_lists = messages["ids"].combine_chunks()
    vertices = id_lists.flatten().dictionary_encode()
    indices = vertices.indices.to_numpy()
    sizes = np.zeros(len(keys), dtype=np.int64)
    sizes[messages["part"].to_numpy()] = id_lists.value_lengths().to_numpy()
    static_arrays = _pack_static_arrays(
        messages["key"][0].as_py(),
        indices,
        np.bincount(indices, _unpack_messages(messages)),
        sizes,
    )
    offsets = pa.array(
        [0, *[len(vertices.dictionary)] * len(static_arrays)], pa.int32()
    )
    return static_arrays.append_column(
        "ids", pa.ListArray.from_arrays(offsets, vertices.dictionary)
    )


def offer(
    home: pa.Table,
    gifts: pa.Table,
    keys: Sequence[int],
    even_share: float,
    damping: float,
) -> pa.Table:
    """Build a message per block with the score per unit weight of its vertices in this partition."""
    static_arrays = by_part(home)
    rates = (
        _compute_scores(static_arrays, gifts, even_share, damping)
        / static_arrays[_WEIGHTS]
    )
    return _pack_messages(
        rates[static_arrays[_PLACES]],
        static_arrays[_SIZES],
        keys,
        home["key"][0].as_py(),
    )


def spread(block: pa.Table, offers: pa.Table, keys: Sequence[int]) -> pa.Table:
    """Build a message per partition with its vertices' score contributions from this block."""
    static_arrays = by_part(block)
    sources = static_arrays[_PLACES].reshape(2, -1)[::-1]
    contributions = np.bincount(
        static_arrays[_PLACES],
        (_unpack_messages(offers)[sources] * static_arrays[_WEIGHTS]).ravel(),
    )
    return _pack_messages(
        contributions, static_arrays[_SIZES], keys, block["key"][0].as_py()
    )


def scores(
    home: pa.Table, gifts: pa.Table, even_share: float, damping: float
) -> pa.Table:
    """Return ``(vertex, score)`` for each vertex in a partition."""
    vertex_scores = _compute_scores(by_part(home), gifts, even_share, damping)
    return pa.table(
        {"vertex": home["ids"].combine_chunks().flatten(), "score": vertex_scores}
    )


def _compute_scores(
    static_arrays: dict[int, np.ndarray],
    gifts: pa.Table,
    even_share: float,
    damping: float,
) -> np.ndarray:
    """Compute scores from the contributions in ``gifts``, which is empty only at initialisation."""
    if not len(gifts):
        return np.full(len(static_arrays[_WEIGHTS]), even_share)
    return (1 - damping) * even_share + damping * np.bincount(
        static_arrays[_PLACES], _unpack_messages(gifts)
    )


def _pack_static_arrays(
    key: int, indices: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    data = [packed(array) for array in (indices, weights, sizes)]
    return pa.table(
        [[key] * 3, [_PLACES, _WEIGHTS, _SIZES], data], schema=_ARRAYS_ARROW_SCHEMA
    )


def _pack_messages(
    values: np.ndarray, sizes: np.ndarray, keys: Sequence[int], sender_key: int
) -> pa.Table:
    """Split the float ``values`` by ``sizes`` and losslessly pack each key's non-empty slice."""
    parts = zip(keys, np.split(values.view(np.int64), sizes.cumsum()[:-1]))
    recipient_keys, data = zip(
        *[(key, packed(part)) for key, part in parts if part.size]
    )
    return pa.table(
        [
            list(recipient_keys),
            [keys.index(sender_key)] * len(recipient_keys),
            list(data),
        ],
        schema=_ARRAYS_ARROW_SCHEMA,
    )


def _unpack_messages(messages: pa.Table) -> np.ndarray:
    """Concatenate the values of all messages in sender order."""
    parts = by_part(messages)
    return np.concatenate([parts[sender] for sender in sorted(parts)]).view(np.float64)
