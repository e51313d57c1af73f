"""Helpers for chunking Arrow text batches within a task and tokenizing them into flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The bytes that separate words: tab, LF, vertical tab, form feed, CR and space.
WHITESPACE = b"\t\n\x0b\x0c\r "

CHUNK_BYTES = 4 << 20


def apply_text_kernel(
    kernel: Callable[..., pa.RecordBatch],
    schema: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of ``columns`` in an Arrow UDF, returning one struct per row.

    The first column holds the texts. Chunks are about ``chunk_bytes`` each and never split a text.
    """

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        slices = chunks(arrays[0], chunk_bytes)
        results = [kernel(*(array[chunk] for array in arrays)) for chunk in slices]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter on its result.
    return F.arrow_udf(run_kernel, f"struct<{schema}>").asNondeterministic()(*columns)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each covering at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return iter_run_slices((sizes.cumsum() - sizes) // chunk_bytes)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each segment. Input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    segment_ids = np.searchsorted(offsets, starts, side="right")
    is_new_range = np.ones(len(starts), dtype=bool)
    is_new_range[1:] = (starts[1:] > max_ends[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions not covered by any range."""
    order = np.argsort(starts, kind="stable")
    edges = np.column_stack(
        merge_ranges(starts[order], ends[order], starts[:0])
    ).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=size)
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` in double precision. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def unpack_binary_array(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that contains no nulls."""
    if not len(strings):
        return b"", np.zeros(1, dtype=np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and the byte ``offsets`` of its values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def add_affixes(strings: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Cast to binary and add the prefix ``before`` and suffix ``after``, treating null as empty."""
    values = strings.cast(pa.binary()).fill_null(b"")
    return pc.binary_join_element_wise(before, values, after, b"")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a chunk of texts. Text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    data: np.ndarray
    """The bytes of all texts, each followed by a separator. The offsets below index this buffer."""
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = True
    ) -> TokenizedTexts:
        """Split on ASCII ``separators``. ``lower`` lowercases only A-Z. Nulls produce no words."""
        data, text_offsets = unpack_binary_array(
            add_affixes(texts, after=separators[:1])
        )
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        edges = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
        starts, ends = edges[0::2].copy(), edges[1::2]
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        words = pack_binary_array(word_bytes, sizes_to_offsets(ends - starts))
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            words,
            offsets,
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            text_offsets[:-1],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)
