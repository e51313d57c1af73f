"""Run all three counting jobs on a small sample graph with four triangles."""

from __future__ import annotations

from tests.support import (
    format_edge_list,
    collect_sorted_rows,
    read_output_lines,
    write_text,
)
from tricorn.jobs import counts
from tricorn.operators.audits import pair_profile
from tricorn.sources.lines import read_lines

# The 17 edge records of the sample graph, in input order.
SAMPLE_EDGES = [
    (1, 2),
    (1, 3),
    (1, 4),
    (1, 5),
    (1, 8),
    (1, 9),
    (2, 3),
    (2, 1),
    (3, 2),
    (4, 5),
    (4, 6),
    (5, 4),
    (9, 8),
    (8, 9),
    (10, 11),
    (11, 12),
    (12, 10),
]


def test_all_counting_jobs_find_four_triangles(spark, tmp_path):
    source = write_text(tmp_path / "sample.txt", format_edge_list(SAMPLE_EDGES) + "\n")
    for job in (
        counts.count_exact,
        counts.count_through_pairs,
        counts.count_consecutive,
    ):
        job(spark, source, str(tmp_path / job.__name__))
        assert read_output_lines(tmp_path / job.__name__ / "result") == ["4\n"]

    output_dir = tmp_path / "count_through_pairs"
    assert read_output_lines(output_dir / "subtotals") == ["0\t4\n"]
    profile_df = pair_profile(read_lines(spark, f"{output_dir}/pairs"))
    assert collect_sorted_rows(
        profile_df.select("records", "pairs", "edge_records")
    ) == [(30, 26, 13)]
