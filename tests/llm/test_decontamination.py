"""Test the FM-index and benchmark decontamination against brute force. All texts are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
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
from tricorn.llm import queries
from tricorn.llm.decontamination import (
    BENCHMARK_BLOCK_SIZE,
    decontaminate,
    find_contamination,
)
from tricorn.llm.fm_index import FMIndex, build_suffix_array

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(1, 3)

LONG = generate_text(1, 25)
OTHER = generate_text(2, 14)
BENCHMARK = [
    *[
        (2, LONG),
        (10, LONG),
        (10, LONG),
        (3, OTHER),
        (3, "Twin id"),
        (None, "nameless item"),
    ],
    *[(4, "Short, École!"), (5, None), (6, "?!"), (7, "again " * 12)],
]
DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"😀 é before {LONG.upper().replace(' ', ', ')} after"),
    (21, " ".join(LONG.split()[:9])),
    (22, " ".join(LONG.split()[9:18])),
    (23, f"{LONG}\n{OTHER}"),
    (24, "short école, SHORT École, twin-id and a nameless item"),
    (25, f"{generate_text(3, 60_000)} {OTHER}"),
    (26, " ".join([*OTHER.split()[:7], LONG, *OTHER.split()[7:]])),
    (None, f"{OTHER} end"),
    *[(27, f"start {OTHER}")] * 2,
]


def reference_contamination(documents, benchmark):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = support.tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in documents:
        words = support.tokenize(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        word_spans = [
            match.span()
            for match in re.finditer(WORD_PATTERN, support.lowercase_ascii(text))
        ]
        groups = itertools.groupby(range(len(words)), hit_positions.__contains__)
        runs = [list(run) for is_hit, run in groups if is_hit]
        starts = [word_spans[run[0]][0] for run in runs]
        ends = [word_spans[run[-1]][1] for run in runs]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), starts, ends


@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_fm_index_matches_linear_scan(symbols, phrase):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text))
    encoded = np.array([symbol if symbol in text else -1 for symbol in phrase])
    [low], [high] = index.search(encoded, np.array([0]), np.array([len(phrase)]))
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_query_matches_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.01"
    documents = support.read_table_rows(sf_dir, "documents", "doc_id", "text")
    findings = reference_contamination(
        documents, support.read_table_rows(sf_dir, "benchmark", "item_id", "text")
    )
    expected = sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _, _ in findings
    )
    result = queries.benchmark_contamination(spark, str(sf_dir))
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(result.drop("spans")) == expected
    assert "Exchange" not in support.get_executed_plan(result)


@pytest.mark.parametrize("block", [BENCHMARK_BLOCK_SIZE.default, 150])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block):
    session = spark.newSession()
    session.conf.set(BENCHMARK_BLOCK_SIZE.key, str(block))
    result = find_contamination(
        create_df(session, DOCUMENTS), create_df(session, BENCHMARK, BENCHMARK_SCHEMA)
    )
    actual_df = result.select(
        "doc_id", "n_words", "n_hit", "items", "spans.start", "spans.end"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        reference_contamination(DOCUMENTS, BENCHMARK)
    )


def test_decontaminate_removes_all_matches_and_preserves_other_data(spark):
    docs = support.with_conflicting_columns(
        create_df(spark, DOCUMENTS), "items", "spans"
    )
    result = decontaminate(docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
    clean_rows = records(result)
    texts = {row["doc_id"]: row["text"] for row in clean_rows}
    assert result.columns == docs.columns and support.preserves_conflicting_columns(
        clean_rows, "items", "spans"
    )
    assert not any(
        finding[2] for finding in reference_contamination(texts.items(), BENCHMARK)
    )
    assert texts[20] == "😀 é before […] after" and 23 not in texts
    for (doc_id, text), finding in zip(
        DOCUMENTS, reference_contamination(DOCUMENTS, BENCHMARK)
    ):
        assert finding[2] or texts[doc_id] == text
    assert support.get_executed_plan(result).count("ArrowEvalPython") == 1


def test_handles_empty_tables_and_null_text(spark):
    assert not records(
        find_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        )
    )
    unchanged_df = decontaminate(
        create_df(spark, DOCUMENTS), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(unchanged_df) == sort_rows(DOCUMENTS)
    docs = create_df(
        spark, [(1, None, "mine")], "doc_id bigint, text string, n_words string"
    )
    null_text_df = find_contamination(
        docs, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(null_text_df) == [(1, None, 0, 0, [], [])]
