"""Detect periodic runs: spans of text in which a word sequence repeats consecutively.

These indicate looping generated text or page boilerplate. In a run of period ``q``, at least ``q``
consecutive words equal the word ``q`` positions later, so probing every ``q``-th word is guaranteed
to hit it. Covering all periods takes ``n log n`` probes, and each matching probe is extended in
both directions in constant time. Texts are processed within their partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    apply_text_kernel,
    concat_ranges,
    run_starts,
    uncovered_mask,
)
from tricorn.llm.columns import text_or_empty, with_struct_fields
from tricorn.llm.extensions import CommonExtensionIndex

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_CHUNK_BYTES = 1 << 20


def find_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each document's ``runs`` of ``(start, length, period)`` and its ``collapsed`` text.

    A run is a maximal periodic span of at least ``min_words`` words and two periods, reported with
    its smallest period. Words are indexed from 0 and compared exactly. Runs may overlap or nest,
    and are sorted by start, then period. ``collapsed`` omits every word after the first period of
    any run and joins the remaining words with single spaces.

    Each row is processed independently and in full, so IDs may be null or duplicated. Null and
    empty texts have no runs and collapse to an empty string. Existing ``runs`` and ``collapsed``
    columns are overwritten, and all others pass through. Empty input produces no rows.
    """
    result = apply_text_kernel(
        lambda texts: _search(texts, min_words),
        _RESULT_SCHEMA,
        text_or_empty(),
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(docs, result)


def drop_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Remove the words that ``find_periodic_runs`` collapses from ``text``, preserving its layout.

    Each word is removed with its preceding whitespace, so all other line breaks and indentation
    are preserved. Texts without runs, null texts and other columns are unchanged. No rows are
    dropped.
    """
    result = apply_text_kernel(
        lambda texts: _collapse_runs(texts, min_words),
        "kept binary",
        text_or_empty(),
        chunk_bytes=_CHUNK_BYTES,
    )
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), result["kept"].cast("string"))
    )


def build_periodic_run_report(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Return one flat row per document with its run count, longest run and result digests.

    Ties for the longest run go to the first. Its four columns are null if there are no runs.
    ``exponent_milli`` is the run's length divided by its period, in thousandths.
    """

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"), min_words)
    return docs_with_runs.withColumn("longest", F.expr(longest_run_sql)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period AS exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _search(texts: pa.Array, min_words: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(texts, lower=False)
    word_ids = pc.dictionary_encode(words.values).indices.to_numpy()
    start, length, period = _find_runs(word_ids, words.bounds, min_words)

    run_offsets = np.searchsorted(start, words.bounds)
    relative_start = start - words.bounds[offsets_to_segment_ids(run_offsets)]
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    keep_mask = uncovered_mask(start + period, start + length, len(word_ids))
    remaining_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[words.bounds], words.values.filter(keep_mask)
    )
    collapsed = pc.binary_join(remaining_words, b" ").view(pa.string())
    return pa.record_batch(
        {"runs": pa.ListArray.from_arrays(run_offsets, runs), "collapsed": collapsed}
    )


def _collapse_runs(texts: pa.Array, min_words: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(texts, lower=False)
    word_ids = pc.dictionary_encode(words.values).indices.to_numpy()
    start, length, period = _find_runs(word_ids, words.bounds, min_words)
    byte_offsets = np.append(words.text_starts, len(words.data))
    keep_mask = uncovered_mask(
        words.ends[start + period - 1], words.ends[start + length - 1], byte_offsets[-1]
    )
    # Drop the separator after each text, since it is not part of the input.
    keep_mask[byte_offsets[1:] - 1] = False
    return pa.record_batch(
        {
            "kept": pack_binary_array(
                words.data[keep_mask], sizes_to_offsets(keep_mask)[byte_offsets]
            )
        }
    )


def _find_runs(word_ids: np.ndarray, offsets: np.ndarray, min_words: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, in order. ``offsets`` delimits the texts."""
    # Unique sentinels around each text stop extensions from crossing text boundaries.
    padded_ids = np.insert(word_ids + len(offsets), offsets, np.arange(len(offsets)))
    forward_lce = CommonExtensionIndex(padded_ids)
    backward_lce = CommonExtensionIndex(padded_ids[::-1])
    sentinel_positions = offsets + np.arange(len(offsets))
    run_batches = [np.zeros((3, 0), dtype=np.int64)]
    for position, period in _iter_matching_probes(
        padded_ids, sentinel_positions, min_words
    ):
        left_extension = backward_lce(
            len(padded_ids) - position, len(padded_ids) - position - period
        )
        # Keep only the first probe in each run to avoid duplicates.
        is_first = left_extension < _probe_spacing(period, min_words)
        position = position[is_first]
        period = period[is_first]
        left_extension = left_extension[is_first]
        length = left_extension + period + forward_lce(position, position + period)
        is_long_enough = length >= np.maximum(min_words, 2 * period)
        run_batches.append(
            np.stack([position - left_extension, length, period])[:, is_long_enough]
        )

    runs = np.hstack(run_batches)
    runs[0] -= np.searchsorted(sentinel_positions, runs[0])
    # Deduplicate by span, since a run is also detected at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0] << 32 | runs[1])]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _iter_matching_probes(
    padded_ids: np.ndarray, sentinel_positions: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and periods of probes whose word repeats one period later.

    Periods are batched in power-of-two ranges, so each batch has roughly one probe per word.
    """
    word_counts = np.diff(sentinel_positions) - 1
    for exponent in range(int(word_counts.max(initial=0) // 2).bit_length()):
        min_period = 1 << exponent
        period_counts = np.clip(word_counts // 2 - min_period + 1, 0, min_period)
        text_ids = offsets_to_segment_ids(sizes_to_offsets(period_counts))
        period = concat_ranges(np.full_like(period_counts, min_period), period_counts)
        spacing = _probe_spacing(period, min_words)
        probe_counts = (word_counts[text_ids] - period) // spacing
        grid_ids = offsets_to_segment_ids(sizes_to_offsets(probe_counts))
        position = (
            sentinel_positions[text_ids][grid_ids]
            + concat_ranges(np.ones_like(probe_counts), probe_counts)
            * spacing[grid_ids]
        )
        is_match = padded_ids[position] == padded_ids[position + period[grid_ids]]
        yield position[is_match], period[grid_ids[is_match]]


def _probe_spacing(period: np.ndarray, min_words: int) -> np.ndarray:
    """Return the number of consecutive words in a run guaranteed to repeat one period later."""
    return np.maximum(period, min_words - period)
