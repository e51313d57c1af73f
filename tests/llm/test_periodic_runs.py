"""Test periodic run detection against a brute-force scan of all periods, using synthetic texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_df,
    generate_text,
    records,
    collect_sorted_rows,
)
from tricorn.llm.extensions import DIFFERENCE_COVER, MODULUS, CommonExtensionIndex
from tricorn.llm.periodic_runs import (
    drop_periodic_runs,
    find_periodic_runs,
    build_periodic_run_report,
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=12):
    """Return the runs sorted by start and period, and the text with their repetitions removed."""
    vocabulary, periods = {}, {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    for period in range(1, len(words) // 2 + 1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        for match in (
            re.finditer(b"\x01+", match_mask) if b"\x01" * period in match_mask else ()
        ):
            if (length := len(match[0]) + period) >= max(min_words, 2 * period):
                periods.setdefault((match.start(), length), period)
    runs = sorted(
        ((*span, run_period) for span, run_period in periods.items()),
        key=lambda run: run[::2],
    )
    dropped_positions = {
        pos
        for start, length, run_period in runs
        for pos in range(start + run_period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_report(doc_id, words):
    runs, collapsed = reference_runs(words)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialised_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialised_runs, collapsed)
    ]
    return doc_id, len(runs), *longest_run_stats, *digests


def generate_repetitive_texts():
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    sequences = [fibonacci[-1], ["ab"[n.bit_count() % 2] for n in range(700)]]
    sequences += ["a" * n for n in (11, 12, 13)] + [
        "abcdef" * 2,
        "abcdefg" * 2,
        "abcdefgabcdef",
    ]
    sequences += ["a" * 12 + "b" * 12, ("ab" * 7 + "c") * 3, "aA" * 5 + "aa"]
    for _ in range(200):
        units = (
            rng.choices("abc", k=rng.randrange(1, 50)) for _ in range(rng.randrange(5))
        )
        segments = [(unit * 9)[: rng.randrange(150)] for unit in units]
        sequences.append(sum(segments, []) * rng.choice([1, 1, 2]))
    return [rng.choice([" ", "\n", " \t"]).join(sequence) for sequence in sequences]


@pytest.mark.parametrize("min_words", [1, 12])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_repetitive_texts()]),
        (None, "é ü " * 9),
        (7, EDGE_CASE_TEXTS[7]),
    ]
    docs_df = support.with_conflicting_columns(
        create_df(spark, rows), "runs", "collapsed"
    )
    actual = records(find_periodic_runs(docs_df, min_words))
    assert len(actual) == len(rows) and support.preserves_conflicting_columns(actual)
    for row in actual:
        runs = [tuple(run.values()) for run in row["runs"]]
        assert (runs, row["collapsed"]) == reference_runs(
            split_on_whitespace(row["text"]), min_words
        )


def test_report_describes_first_longest_run_without_shuffle(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *generate_repetitive_texts()]))
    report_df = build_periodic_run_report(create_df(spark, rows))
    assert collect_sorted_rows(report_df) == sort_rows(
        reference_report(doc_id, split_on_whitespace(text)) for doc_id, text in rows
    )
    assert "Exchange" not in support.get_executed_plan(report_df)
    assert not records(build_periodic_run_report(create_df(spark, [])))
    assert collect_sorted_rows(
        build_periodic_run_report(create_df(spark, [(1, None)]))
    ) == [reference_report(1, [])]


def test_drop_periodic_runs_preserves_whitespace_and_clean_texts(spark):
    repetitive_text = "Title\n\n  é ü" + "\té ü" * 8 + "\n  The end.\n"
    texts = [*EDGE_CASE_TEXTS, *generate_repetitive_texts(), repetitive_text]
    docs_df = support.with_conflicting_columns(
        create_df(spark, enumerate(texts)), "runs", "kept"
    )
    actual = records(drop_periodic_runs(docs_df))
    assert len(actual) == len(texts) and support.preserves_conflicting_columns(
        actual, "runs", "kept"
    )
    cleaned_texts = {texts[row["doc_id"]]: row["text"] for row in actual}
    assert cleaned_texts[repetitive_text] == "Title\n\n  é ü\n  The end.\n"
    for text in texts:
        runs, collapsed = reference_runs(split_on_whitespace(text))
        assert " ".join(split_on_whitespace(cleaned_texts[text])) == collapsed and (
            runs or cleaned_texts[text] == text
        )
    assert not records(drop_periodic_runs(create_df(spark, [])))


def test_very_long_runs_avoid_quadratic_runtime(spark):
    unit = generate_text(0, 100_000)
    rows = [(1, "la " * 300_000), (2, f"START {unit} {unit} {unit} END")]
    result_df = find_periodic_runs(create_df(spark, rows)).selectExpr(
        "inline(runs)", "collapsed"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 300_000, 1, "la"),
        (1, 300_000, 100_000, f"START {unit} END"),
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@pytest.mark.parametrize("size", [2, 30, 31, 32, 63, 700])
def test_common_extensions_match_naive_comparison(size):
    rng = np.random.default_rng(size)
    word_ids = np.append(
        np.where(rng.random(size) < 0.004, 4, 1 + np.arange(size) % 3), 0
    )
    left = rng.integers(0, size, 3000)
    right = (left + rng.integers(1, size + 1, 3000)) % (size + 1)
    word_id_list = word_ids.tolist()
    expected = [
        len(os.path.commonprefix([word_id_list[i:], word_id_list[j:]]))
        for i, j in zip(left, right)
    ]
    assert CommonExtensionIndex(word_ids)(left, right).tolist() == expected
