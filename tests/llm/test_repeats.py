"""Test repeated passage detection against a brute-force set of all windows. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_df,
    generate_text,
    records,
    collect_sorted_rows,
)
from tricorn.llm import queries, repeats
from tricorn.llm.anchors import WindowRanges
from tricorn.llm.batches import sizes_to_offsets
from tricorn.llm.repeats import SHARD_SUFFIXES, drop_repeats, find_repeats
from tricorn.llm.suffix_array import longest_previous_factors


def reference_removals(rows, width):
    """Return the removed byte ranges and remaining bytes for each distinct ``(doc_id, text)``."""

    def sort_key(row):
        digest = xxhash.xxh64((row[1] or "").encode(), 42).digest()
        return row[0] is None, row[0] or 0, int.from_bytes(digest, "big", signed=True)

    seen, removals = set(), {}
    for row in sorted(set(rows), key=sort_key):
        data = (row[1] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                repeat_mask[start : start + width] = b"x" * width
            seen.add(window)
        remaining = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        removals[row] = [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining
    return removals


def assert_matches_reference(session, rows, width):
    docs = support.with_conflicting_columns(create_df(session, rows), "repeats", "kept")
    actual_df = find_repeats(docs, width).selectExpr(
        "doc_id", "repeats.start", "repeats.end", "kept"
    )
    removals = reference_removals(rows, width)
    assert collect_sorted_rows(actual_df) == sort_rows(
        (row[0], [start for start, _ in spans], [end for _, end in spans], remaining)
        for row in rows
        for spans, remaining in [removals[row]]
    )


@pytest.fixture
def small_shards(cramped):
    cramped.conf.set(SHARD_SUFFIXES.key, "600")
    yield cramped
    cramped.conf.unset(SHARD_SUFFIXES.key)


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = support.read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(remaining),
            len(spans),
            sha.hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in reference_removals(rows, 100).items()
        for sha in [hashlib.sha256(remaining)]
    ]
    result = queries.repeated_passages(spark, str(data_dir))
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert (
        support.get_executed_plan(result).partition("Initial Plan")[0].count("FileScan")
        == 1
    )
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 2


def test_handles_edge_case_rows_and_match_boundaries(spark):
    passage = generate_text(1, 60)[:100]
    other = generate_text(2, 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"<{passage}>"),
        (21, f"[{passage}]"),
        (22, passage[:99]),
    ]
    rows += [
        (23, other[:60]),
        (24, other[60:120]),
        (25, other),
        (25, other),
        (25, f"{other}!"),
    ]
    rows += [
        (None, other),
        (None, passage * 3),
        (-(2**63), other[500:]),
        (2**63 - 1, other),
    ]
    rows += [(30, f"{generate_text(3, 250_000)} {passage} {generate_text(3, 50)}")]
    assert_matches_reference(spark, rows, 100)
    assert not records(find_repeats(create_df(spark, [])))


@pytest.mark.parametrize("width", [1, 9, 40])
def test_detects_frequent_passages_and_templates_across_levels(small_shards, width):
    rng = random.Random(width)
    passage = generate_text(4, 20)
    texts = ["".join(rng.choices("abé\0", k=rng.randrange(120))) for _ in range(60)]
    texts += [
        f"{generate_text(n, 5)} {passage} {generate_text(n % 7, 9)}" for n in range(150)
    ] + [passage] * 100
    texts += [f"{n} the same few words again {n * n} and again" for n in range(150)]
    rng.shuffle(texts)
    assert_matches_reference(small_shards, list(enumerate(texts)), width)


def test_shard_size_is_bounded_for_heavily_duplicated_passages(
    small_shards, monkeypatch
):
    original_judge_shard = repeats.judge_shard

    def judge_shard_with_size_check(rows, width, last):
        assert len(rows) - rows["piece"].null_count < 400
        return original_judge_shard(rows, width, last)

    monkeypatch.setattr(repeats, "judge_shard", judge_shard_with_size_check)
    rows = [(n, f"{n:04} one line in all of the documents") for n in range(2000)]
    assert_matches_reference(small_shards, rows, 30)


def test_result_is_unchanged_after_shuffle_output_loss(unreliable):
    unreliable.conf.set(SHARD_SUFFIXES.key, "2000")
    assert_matches_reference(
        unreliable, [(n, generate_text(n % 50, 30 + n % 9)) for n in range(200)], 30
    )


def test_drop_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first.
    rows = [(1, "é0123456789é"), (2, "©0123456789è"), (3, None), (4, "é0123456789é")]
    docs = support.with_conflicting_columns(create_df(spark, rows), "kept")
    deduplicated_df = drop_repeats(docs, 10)
    assert (
        deduplicated_df.columns == docs.columns
        and support.preserves_conflicting_columns(records(deduplicated_df), "kept")
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "©è"),
        (3, None),
        (4, ""),
    ]


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), st.integers(1, 4)
)
def test_longest_previous_factors_match_brute_force(text, min_length):
    starts = np.arange(len(text))
    ends = np.full(len(text), len(text))
    data = np.frombuffer(text, np.uint8)
    expected = [
        max(
            (len(os.path.commonprefix([text[j:], text[i:]])) for j in range(i)),
            default=0,
        )
        for i in starts
    ]
    actual = longest_previous_factors(data, starts, ends, starts, min_length)
    assert actual.tolist() == [length * (length >= min_length) for length in expected]


def test_ranges_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(0, 20_000, 3).encode(),
        b"",
        b"short",
        b"z" * 300,
        generate_text(1, 9000, 3).encode(),
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    ranges = WindowRanges.of(np.frombuffer(data, np.uint8), offsets, 20)
    starts, range_indices = ranges.windows()
    assert starts.tolist() == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 19)
    ]
    window_anchors = {
        (data[pos : pos + 20], anchor)
        for pos, anchor in zip(starts, ranges.anchor[range_indices])
    }
    assert len(window_anchors) == len(dict(window_anchors)) < len(starts)
