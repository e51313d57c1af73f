"""Tests for line parsing. All malformed lines are synthetic test data."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import LARGEST_ID, SMALLEST_ID, create_df, collect_sorted_rows
from tricorn.operators.edges import deduplicate_edges
from tricorn.operators.parsing import (
    classify_edge_lines,
    classify_keyed_lines,
    parse_edges,
    parse_keyed_values,
)


def create_lines_df(spark, *lines):
    return create_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize(
    ("line", "edge"),
    [
        ("1 2", (1, 2)),
        ("\t2\t 3  \r", (2, 3)),
        ("+3\f001", (3, 1)),
        ("-5 7", (-5, 7)),
        (f"{LARGEST_ID} {SMALLEST_ID}", (LARGEST_ID, SMALLEST_ID)),
    ],
)
def test_parses_two_integers_as_edge(spark, line, edge):
    assert collect_sorted_rows(parse_edges(create_lines_df(spark, line))) == [edge]


@pytest.mark.parametrize(
    "line", [None, "", " \t", "7", "8,9", "1\xa02", "4 5 6", "1 2 3 4", "# a b"]
)
def test_strict_mode_skips_lines_without_exactly_two_tokens(spark, line):
    assert collect_sorted_rows(parse_edges(create_lines_df(spark, line))) == []


@pytest.mark.parametrize(
    "line",
    ["src dst", "# comment", "1.0 2", "\v1 2", "1 2\x85", "١ 2", f"{LARGEST_ID + 1} 1"],
)
def test_invalid_edge_line_raises_error_with_line_text(spark, line):
    lines_df = create_lines_df(spark, "1 2", line)
    with pytest.raises(PySparkException, match=re.escape(line)):
        parse_edges(lines_df).collect()
    assert collect_sorted_rows(parse_edges(lines_df, strict=False)) == [(1, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_is_not_optimised_away(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    edges_df = parse_edges(create_lines_df(session, "1 2", "x y"))
    for query_df in (
        edges_df.select(),
        edges_df.filter("src > 0"),
        deduplicate_edges(edges_df),
    ):
        with pytest.raises(PySparkException, match="x y"):
            query_df.count()


def test_keyed_lines_parse_key_as_string_and_ignore_extra_tokens(spark):
    lines_df = create_lines_df(spark, "2,3\t1", "00 +4 extra", "", " ")
    assert collect_sorted_rows(parse_keyed_values(lines_df)) == [("00", 4), ("2,3", 1)]


@pytest.mark.parametrize("line", ["2,3", "2,3 x"])
def test_invalid_keyed_line_raises_error_with_line_text(spark, line):
    with pytest.raises(PySparkException, match=f"'{line}'"):
        parse_keyed_values(create_lines_df(spark, line)).collect()


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0019+-  \t\r\f\v\xa0.x", max_size=7), min_size=100, max_size=200)
)
def test_line_classification_matches_reference(spark, lines):
    def get_expected_kinds(line: str) -> tuple[str, str]:
        tokens = re.findall("[^ \t\r\f]+", line)
        is_integer = [bool(re.fullmatch("[+-]?[0-9]+", token)) for token in tokens]
        if not tokens:
            return "blank", "blank"
        edge_kind = (
            "skipped" if len(tokens) != 2 else "record" if all(is_integer) else "bad"
        )
        return edge_kind, "record" if is_integer[1:2] == [True] else "bad"

    for index, classify in enumerate([classify_edge_lines, classify_keyed_lines]):
        classified_df = classify(create_lines_df(spark, *lines)).select("line", "kind")
        assert collect_sorted_rows(classified_df) == sorted(
            (line, get_expected_kinds(line)[index]) for line in lines
        )
