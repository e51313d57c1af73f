"""Executor-side functions for ``tricorn.llm.repeats``, run per document block or shard of pieces.

A block has the columns ``doc_id``, ``digest``, ``copies``, ``text`` and ``block``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tricorn.llm.anchors import WindowRanges, hash_windows
from tricorn.llm.batches import (
    sizes_to_offsets,
    chunks,
    merge_ranges,
    pack_binary_array,
    run_starts,
    iter_run_slices,
    uncovered_mask,
    unpack_binary_array,
)
from tricorn.llm.suffix_array import longest_previous_factors, extract_substrings

# A document span: a candidate if ``piece`` is set, or a confirmed repeat if it is null.
SPAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "digest", "block", "anchor"), pa.int64()),
        **dict.fromkeys(("start", "end", "part", "parts"), pa.int32()),
        "piece": pa.binary(),
    }
)


def counted_once(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows and count their ``copies``, so heavy duplication does not skew a block."""
    _, first_idx, copies = np.unique(
        _rank_documents(texts), return_index=True, return_counts=True
    )
    return texts.take(first_idx).set_column(2, "copies", pa.array(copies, pa.int32()))


def list_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor of every piece of every text."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield pa.record_batch(
                {"anchor": _split_into_pieces(batch["text"][chunk], width)[0].anchor}
            )


def count_anchors(block: pa.Table, width: int) -> pa.Table:
    """Count a block's pieces by anchor."""
    pieces = _split_into_pieces(
        _sort_and_deduplicate(block)["text"].combine_chunks(), width
    )[0]
    anchors, counts = np.unique(pieces.anchor, return_counts=True)
    block_ids = pa.repeat(block["block"][0], len(anchors))
    return pa.table({"block": block_ids, "anchor": anchors, "count": counts})


def find_block_repeats(
    block: pa.Table, recurring_anchors: pa.Table, width: int, max_suffixes: int
) -> pa.Table:
    """Return the repeats within a block, plus candidate pieces for windows first seen in it."""
    block = _sort_and_deduplicate(block)
    pieces, data, offsets = _split_into_pieces(block["text"].combine_chunks(), width)
    anchor_idx = pc.index_in(pieces.anchor, recurring_anchors["anchor"])
    pieces = pieces[np.asarray(anchor_idx.is_valid())]
    num_parts = np.asarray(recurring_anchors["parts"].take(anchor_idx.drop_null()))
    factor_starts, factor_ends = _find_local_factors(data, pieces, width, max_suffixes)
    max_ends = np.append(0, np.maximum.accumulate(factor_ends))

    def is_repeated(starts: np.ndarray, num_windows: np.ndarray | int) -> np.ndarray:
        return (
            max_ends[np.searchsorted(factor_starts, starts, side="right")]
            >= starts + num_windows + width - 1
        )

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        doc_idx = np.searchsorted(offsets, starts, side="right") - 1
        return _build_span_table(
            block,
            doc_idx,
            starts - offsets[doc_idx],
            ends - offsets[doc_idx],
            **columns,
        )

    def build_candidates(
        piece_idx: np.ndarray,
        part_ids: np.ndarray,
        starts: np.ndarray,
        last: np.ndarray,
    ) -> pa.Table:
        routing = {
            "anchor": pieces.anchor[piece_idx],
            "part": part_ids,
            "parts": num_parts[piece_idx],
        }
        return build_spans(
            starts,
            last + width,
            piece=extract_substrings(data, starts, last + width),
            **routing,
        )

    unresolved = np.flatnonzero(~is_repeated(pieces.first, pieces.count))
    single_part = unresolved[num_parts[unresolved] == 1]
    multi_part = unresolved[num_parts[unresolved] > 1]
    starts, piece_idx = pieces[multi_part].windows()
    starts, piece_idx = np.stack([starts, multi_part[piece_idx]])[
        :, ~is_repeated(starts, 1)
    ]
    part_ids = _assign_window_partitions(data, starts, num_parts[piece_idx], width)
    order = np.argsort(group_keys := piece_idx << 32 | part_ids, kind="stable")
    group_starts = run_starts(group_keys[order])
    first_idx = order[group_starts]
    last_idx = order[np.roll(group_starts, -1) - 1]
    return pa.concat_tables(
        [
            build_spans(*merge_ranges(factor_starts, factor_ends, offsets)),
            build_candidates(
                single_part,
                0 * single_part,
                pieces.first[single_part],
                (pieces.first + pieces.count - 1)[single_part],
            ),
            build_candidates(
                piece_idx[first_idx],
                part_ids[first_idx],
                starts[first_idx],
                starts[last_idx],
            ),
        ]
    )


def judge_shard(rows: pa.Table, width: int, last: bool) -> pa.Table:
    """Return a shard's repeated spans, plus the unresolved pieces to compare at the next level."""
    rows = rows.select(SPAN_SCHEMA.names).cast(SPAN_SCHEMA)
    confirmed, rows = rows.filter(rows["piece"].is_null()), rows.filter(
        rows["piece"].is_valid()
    )
    buffer, offsets = unpack_binary_array(rows["piece"].combine_chunks())
    data = np.frombuffer(buffer, np.uint8)
    anchor, start, part_ids, num_parts = (
        np.asarray(rows[n]) for n in ("anchor", "start", "part", "parts")
    )
    pieces = WindowRanges(anchor + part_ids, offsets[:-1], np.diff(offsets) - width + 1)
    positions = (_rank_documents(rows) << 32) + start
    shift = start - pieces.first
    starts, piece_idx = pieces.telling_windows(data, width, positions)
    in_partition = (
        _assign_window_partitions(data, starts, num_parts[piece_idx], width)
        == part_ids[piece_idx]
    )
    starts, piece_idx = np.stack([starts, piece_idx])[
        :, in_partition | (starts == offsets[piece_idx])
    ]

    positions = (positions - pieces.first)[piece_idx] + starts
    factors = longest_previous_factors(
        data, starts, offsets[piece_idx + 1], positions, width
    )
    span_starts, span_ends = merge_ranges(
        starts[factors > 0], (starts + factors)[factors > 0], offsets
    )
    row_idx = np.searchsorted(offsets, span_starts, side="right") - 1
    new_repeats = _build_span_table(
        rows, row_idx, span_starts + shift[row_idx], span_ends + shift[row_idx]
    )
    unresolved = factors[starts == offsets[piece_idx]] < np.diff(offsets)
    return pa.concat_tables(
        [confirmed, new_repeats, rows.filter(unresolved & (num_parts > 1) & (not last))]
    )


def cut_block(block: pa.Table, factors: pa.Table) -> pa.Table:
    """Return each row of a block with the ranges its ``factors`` cover and the remaining bytes."""
    key_cols = ["doc_id", "digest"]
    all_keys = pa.concat_tables(
        [block.select(key_cols), factors.select(key_cols)], promote_options="default"
    )
    row_doc_idx, factor_doc_idx = np.split(_rank_documents(all_keys), [len(block)])
    buffer, offsets = unpack_binary_array(
        _sort_and_deduplicate(block)["text"].combine_chunks()
    )
    starts, ends = (
        offsets[factor_doc_idx] + np.asarray(factors[name]) for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts, ends = merge_ranges(starts[order], ends[order], offsets)

    list_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    ranges = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    results = {
        "n_bytes": np.diff(offsets),
        "repeats": pa.ListArray.from_arrays(list_offsets, ranges),
    }
    results["kept"] = _remove_ranges(
        np.frombuffer(buffer, np.uint8), offsets, starts, ends
    )
    passthrough = {name: block[name] for name in (*key_cols, "copies")}
    return pa.table(
        passthrough
        | {name: values.take(row_doc_idx) for name, values in results.items()}
    )


def cut_characters(texts: pa.Array, repeats: pa.Array) -> pa.RecordBatch:
    """Remove from each text the UTF-8 characters that lie entirely within its repeated ranges."""
    buffer, offsets = unpack_binary_array(texts)
    data = np.frombuffer(buffer + b"\0", np.uint8)
    doc_starts = np.repeat(offsets[:-1], pc.list_value_length(repeats).fill_null(0))
    starts, ends = (
        doc_starts + np.asarray(repeats.flatten().field(name))
        for name in ("start", "end")
    )
    for _ in range(3):
        starts = starts + (data[starts] >> 6 == 2)
        ends = ends - (data[ends] >> 6 == 2)
    remaining = _remove_ranges(
        data, offsets, starts[starts < ends], ends[starts < ends]
    )
    return pa.record_batch({"kept": remaining})


def _sort_and_deduplicate(texts: pa.Table) -> pa.Table:
    """Return the distinct documents in corpus order."""
    return texts.take(np.unique(_rank_documents(texts), return_index=True)[1])


def _rank_documents(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return each row's zero-based dense rank by ``doc_id`` (nulls last), then ``digest``."""
    columns = rows["digest"], rows["doc_id"].fill_null(0), rows["doc_id"].is_null()
    keys = np.array([np.asarray(column) for column in columns], dtype=np.int64)
    order = np.lexsort(keys)
    ranks = np.zeros(len(rows), dtype=np.int64)
    ranks[order[1:]] = np.diff(keys[:, order]).any(axis=0).cumsum()
    return ranks


def _split_into_pieces(
    texts: pa.Array, width: int
) -> tuple[WindowRanges, np.ndarray, np.ndarray]:
    buffer, offsets = unpack_binary_array(texts)
    data = np.frombuffer(buffer, np.uint8)
    return WindowRanges.of(data, offsets, width), data, offsets


def _find_local_factors(
    data: np.ndarray, pieces: WindowRanges, width: int, max_suffixes: int
) -> np.ndarray:
    """Return a block's factor starts and ends, sorting in batches of about ``max_suffixes``."""
    pieces = pieces[np.argsort(pieces.anchor, kind="stable")]
    sizes = np.diff(run_starts(pieces.anchor), append=len(pieces.anchor))
    pieces = pieces[np.repeat(sizes > 1, sizes)]
    ranges = [np.zeros((2, 0), dtype=np.int64)]
    for batch_slice in iter_run_slices(pieces.count.cumsum() // max_suffixes):
        batch = pieces[batch_slice]
        starts, piece_idx = batch.telling_windows(data, width, places=batch.first)
        ends = batch.ends(width)[piece_idx]
        factors = longest_previous_factors(data, starts, ends, starts, width)
        ranges.append(np.stack([starts, starts + factors])[:, factors > 0])
    factors = np.hstack(ranges)
    return factors[:, np.argsort(factors[0])]


def _assign_window_partitions(
    data: np.ndarray, starts: np.ndarray, num_parts: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window to one of its anchor's partitions. ``starts`` must be sorted."""
    part_ids = np.zeros(len(starts), dtype=np.int64)
    is_multi_part = num_parts > 1
    if is_multi_part.any():
        starts = starts[is_multi_part]
        hashes = hash_windows(
            data[~uncovered_mask(starts, starts + width, len(data))], width
        )
        packed_starts = sizes_to_offsets(np.minimum(np.diff(starts), width))
        part_ids[is_multi_part] = (hashes[packed_starts] >> 16) % num_parts[
            is_multi_part
        ]
    return part_ids


def _build_span_table(
    rows: pa.Table,
    row_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    **extra_cols: np.ndarray,
) -> pa.Table:
    columns = {name: rows[name].take(row_idx) for name in ("doc_id", "digest", "block")}
    columns |= {"start": start, "end": end, **extra_cols}
    arrays = [columns.get(name, pa.nulls(len(row_idx))) for name in SPAN_SCHEMA.names]
    return pa.table(arrays, SPAN_SCHEMA.names).cast(SPAN_SCHEMA)


def _remove_ranges(
    data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from the texts delimited by ``offsets``."""
    removed_before = sizes_to_offsets(last - first)[np.searchsorted(first, offsets)]
    return pack_binary_array(
        data[uncovered_mask(first, last, len(data))], offsets - removed_before
    )
