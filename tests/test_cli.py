"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    format_edge_list,
    collect_sorted_rows,
    read_output_lines,
    write_text,
)
from tricorn.cli import main


@pytest.fixture
def run(spark, capsys):
    def invoke(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return json.loads(capsys.readouterr().out or "null")

    return invoke


def test_chained_stages_produce_triangle_count(run, tmp_path):
    source = write_text(tmp_path / "edges.txt", "src dst\n1 2\n2 3\n3 1\n1 1\n")
    counters = run(
        "pairs", source, tmp_path / "p", "--drop-loops", "--quarantine", tmp_path / "q"
    )
    assert counters == {"edges": 3, "wedges": 1, "bad_lines": 1}
    run("subtotals", tmp_path / "p", tmp_path / "s", "--buckets", 4)
    run("totals", tmp_path / "s", tmp_path / "t")
    assert read_output_lines(tmp_path / "t") == ["1\n"]


def test_existing_output_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["count", "edges.txt", str(tmp_path)], spark) == 1
    assert "already exists" in capsys.readouterr().err


def test_invalid_line_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    source = write_text(tmp_path / "edges.txt", "src dst\n")
    assert main(["clean", source, str(tmp_path / "out")], spark) == 1
    assert "bad line in edges.txt: 'src dst'" in capsys.readouterr().err


def test_resume_reports_reused_stages(run, tmp_path):
    args = ("resume", write_text(tmp_path / "e.txt", "1 2\n"), tmp_path / "out")
    assert run(*args, "--stop-after", "edges") == {"reused": []}
    assert run(*args, "--stop-after", "edges") == {"reused": ["edges"]}


def test_validate_reports_first_invalid_line_per_file(run, spark, tmp_path):
    # The invalid lines are synthetic test data.
    write_text(tmp_path / "in/bad.txt", "1 2\nz z\n7\na a\n")
    write_text(tmp_path / "in/good.txt", "1 1\n\n")
    assert run("validate", tmp_path / "in", tmp_path / "out") == {
        "files": 2,
        "failing": 1,
    }
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("bad.txt", 4, 1, 0, 0, 1, 2, "z z", False),
        ("good.txt", 2, 1, 1, 1, 0, 0, None, True),
    ]


def test_wedge_count_after_relabel_matches_forecast(run, tmp_path):
    star_path = write_text(
        tmp_path / "star.txt",
        format_edge_list([(1, 2), *[(0, v) for v in range(1, 11)]]),
    )
    forecast = {row["ordering"]: row["wedges"] for row in run("forecast", star_path)}
    assert forecast == {"id": 45, "degree": 1}
    assert run("relabel", star_path, tmp_path / "new") == {"vertices": 11, "edges": 11}
    assert run("pairs", tmp_path / "new/edges", tmp_path / "pairs")["wedges"] == 1


def test_count_table_supports_custom_input_format(run, tmp_path):
    rows = [{"a": 1, "b": 2}, {"a": 2, "b": 3}, {"a": 1, "b": 3}, {"a": 2, "b": 2}]
    path = write_text(tmp_path / "edges.json", "\n".join(map(json.dumps, rows)))
    counters = run(
        "count-table", path, "--format=json", "--src=a", "--dst=b", "--keep-loops"
    )
    assert counters == {"vertices": 3, "edges": 3, "triangles": 2}


def test_update_reports_cumulative_totals(run, tmp_path):
    write_text(tmp_path / "in/a.txt", "1 2\n2 3\n3 1\n")
    totals = run("update", tmp_path / "in", tmp_path / "state")
    assert totals == {"files": 1, "edges": 3, "triangles": 1}


def test_query_writes_result_to_output_path(run, spark, data_root, tmp_path):
    run(
        "query", "pair_profile", data_root / "sf0.001", "--output", tmp_path / "profile"
    )
    assert spark.read.parquet(f"{tmp_path}/profile").first().records > 0
