"""Detect benchmark contamination in training documents using a per-shard FM-index.

Each task indexes every word in a few megabytes of complete documents, searches the index for all
benchmark n-grams, and merges the matches into spans. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    apply_text_kernel,
)
from tricorn.llm.columns import (
    replace_spans,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tricorn.llm.fm_index import FMIndex
from tricorn.llm.sharing import broadcast_with_code
from tricorn.plans.scratch import store
from tricorn.session import Setting

# Characters of benchmark text per broadcast block. Each block requires one pass over the corpus.
BENCHMARK_BLOCK_SIZE = Setting("spark.tricorn.llm.benchmarkBlock", 8 << 20)

# Replaces a removed span. It counts as a word, so the text on either side cannot form a new n-gram.
REDACTION_MARKER = "[…]"

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2

_SPAN_FIELDS = ["start", "end", "first_word", "words"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name} int' for name in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` columns to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    Every n-gram of ``window`` words in the benchmark's ``(item_id, text)`` rows is searched for,
    and shorter items are matched in full. ``n_hit`` is the number of words covered by a match,
    ``spans`` holds the contiguous runs of those words, and ``items`` holds the matching item ids
    as sorted strings.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows are
    processed independently, so ids may be null or duplicated. Duplicate items are listed once; an
    item with a null id still matches but is not listed. An empty benchmark matches nothing. Input
    columns with the same names as the four outputs are overwritten, and all others pass through.
    """
    result_col = unique_column_name(docs, "_found")
    return with_struct_fields(
        _with_contamination(docs, benchmark, window, result_col), F.col(result_col)
    ).drop(result_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with ``REDACTION_MARKER``.

    Fully contaminated documents are dropped, and documents with no matches are unchanged. Only the
    ``text`` column is modified.
    """
    result_col = unique_column_name(docs, "_found")
    matches = F.col(result_col)
    return (
        _with_contamination(docs, benchmark, window, result_col)
        .filter((matches["n_hit"] == 0) | (matches["n_hit"] < matches["n_words"]))
        .withColumn(
            "text",
            replace_spans(
                F.col("text"), matches["spans"], lambda _: F.lit(REDACTION_MARKER)
            ),
        )
        .drop(result_col)
    )


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges into a flat array of word ids."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: list[str], window: int
    ) -> _BenchmarkNgrams:
        words = TokenizedTexts.of(pa.array(texts, pa.string()), _SEPARATORS)
        encoded = words.values.dictionary_encode()
        item_idx = offsets_to_segment_ids(words.bounds)
        lengths = np.minimum(words.counts, window)[item_idx]
        starts = np.flatnonzero(
            np.arange(len(item_idx)) + lengths <= words.bounds[item_idx + 1]
        )
        word_ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            word_ids,
            starts,
            lengths[starts],
            item_idx[starts],
            item_ids,
        )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, result_col: str
) -> DataFrame:
    """Add the struct column ``result_col``, accumulating matches across benchmark blocks."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")

    def with_block_matches(df: DataFrame, ngrams: _BenchmarkNgrams) -> DataFrame:
        ngrams_bc = broadcast_with_code(docs.sparkSession, ngrams)
        inputs = text_or_empty(), f"{result_col}.items", f"{result_col}.spans"
        matches = apply_text_kernel(
            lambda *shard: _search_shard(ngrams_bc.value, *shard),
            _CONTAMINATION_SCHEMA,
            *inputs,
        )
        return df.withColumn(result_col, matches)

    empty_result = F.expr(
        f"cast((0, 0, array(), array()) AS struct<{_CONTAMINATION_SCHEMA}>)"
    )
    blocks = _iter_benchmark_blocks(benchmark, window)
    df, prev_table = (
        with_block_matches(docs.withColumn(result_col, empty_result), next(blocks)),
        None,
    )
    for ngrams in blocks:
        current_table = store(df)
        if prev_table:
            prev_table.release()
        df, prev_table = with_block_matches(current_table.rows, ngrams), current_table
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int
) -> Iterator[_BenchmarkNgrams]:
    """Yield the benchmark's n-grams in blocks, always producing at least one block.

    A block exceeds ``BENCHMARK_BLOCK_SIZE`` only if it consists of a single oversized item.
    """
    max_chars = BENCHMARK_BLOCK_SIZE.get(benchmark.sparkSession)
    items_df = benchmark.select(F.col("item_id").cast("string"), text_or_empty())
    item_ids, texts, num_chars = [], [], 0
    for item_id, text in items_df.toLocalIterator():
        if texts and num_chars + len(text) > max_chars:
            yield _BenchmarkNgrams.of(item_ids, texts, window)
            item_ids, texts, num_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        num_chars += len(text) + 1
    yield _BenchmarkNgrams.of(item_ids, texts, window)


def _search_shard(
    ngrams: _BenchmarkNgrams,
    texts: pa.Array,
    prev_items: pa.Array,
    prev_spans: pa.Array,
) -> pa.RecordBatch:
    words = TokenizedTexts.of(texts, _SEPARATORS)
    encoded = words.values.dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT
    )
    index = FMIndex(np.append(symbols, np.int32(_END_OF_SHARD)))

    vocab_symbols = pc.add(
        pc.index_in(ngrams.vocabulary, encoded.dictionary), _FIRST_WORD
    ).fill_null(-1)
    low, high = index.search(
        vocab_symbols.to_numpy()[ngrams.words], ngrams.starts, ngrams.lengths
    )
    # Deduplicate n-grams within and across items so that each is located only once.
    matched = np.flatnonzero(low < high)
    ranges = np.column_stack([low, high, ngrams.lengths])[matched]
    unique_ranges, ngram_to_phrase = np.unique(ranges, axis=0, return_inverse=True)
    low, high, lengths = unique_ranges.T
    offsets = sizes_to_offsets(high - low)
    phrase_ids = offsets_to_segment_ids(offsets)
    positions = index.locate(
        np.arange(len(phrase_ids)) + (low - offsets[:-1])[phrase_ids]
    )
    doc_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    items_by_phrase = defaultdict(set)
    for phrase_id, item_idx in zip(
        ngram_to_phrase.ravel().tolist(), ngrams.items[matched].tolist()
    ):
        items_by_phrase[phrase_id].add(ngrams.item_ids[item_idx])
    items_by_doc = [set(prev_ids) for prev_ids in prev_items.to_pylist()]
    for row, phrase_id in set(zip(doc_idx.tolist(), phrase_ids.tolist())):
        items_by_doc[row] |= items_by_phrase[phrase_id]

    flat_prev_spans = prev_spans.flatten()
    prev_doc_idx = offsets_to_segment_ids(sizes_to_offsets(prev_spans.value_lengths()))
    prev_starts = (
        words.bounds[prev_doc_idx] + flat_prev_spans.field("first_word").to_numpy()
    )
    span_starts = np.concatenate([positions - doc_idx, prev_starts])
    span_lengths = np.concatenate(
        [lengths[phrase_ids], flat_prev_spans.field("words").to_numpy()]
    )
    spans, hit_counts = _merge_spans(words, span_starts, span_starts + span_lengths)
    item_lists = pa.array(
        [sorted(ids - {None}) for ids in items_by_doc], pa.list_(pa.string())
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "n_hit": hit_counts,
            "items": item_lists,
            "spans": spans,
        }
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge adjacent or overlapping word ranges into spans.

    Return the spans and the number of words they cover for each document.
    """
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_idx = doc_idx[is_span_start]

    utf8_continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [words.text_starts[doc_idx], words.starts[starts], words.ends[ends - 1]]
    )
    doc_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        utf8_continuations, byte_offsets
    )
    fields = np.stack(
        [
            char_starts - doc_starts,
            char_ends - doc_starts,
            starts - words.bounds[doc_idx],
            ends - starts,
        ]
    )
    spans = pa.StructArray.from_arrays(list(fields.astype(np.int32)), _SPAN_FIELDS)
    span_offsets = np.searchsorted(doc_idx, np.arange(len(words.bounds)))
    hit_counts = segment_sums(ends - starts, span_offsets).astype(np.int64)
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans), hit_counts
