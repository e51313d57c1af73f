"""Integration tests for the text file jobs. All malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import random
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import (
    format_edge_list,
    snapshot_files,
    create_df,
    collect_sorted_rows,
    read_output_lines,
    write_text,
)
from tricorn.jobs import counts, stages
from tricorn.jobs.resumable import STAGES, run_stages, build_stage_report
from tricorn.operators.audits import reconcile_pairs, stage_counters
from tricorn.plans.scratch import new_scratch_path
from tricorn.sources.formats import (
    read_edge_list,
    read_keyed_values,
    write_keyed_values,
)
from tricorn.sources.lines import export_lines, read_lines, restore_files

# Two triangles that share the edge 9-10, a self-loop, and lines that are skipped.
EDGES = "2 10\n10\t9\r\n+9 002\r9 2\n\n-1 9\n10 -1\n2 2\n4 5 6\n"

JOBS = [
    counts.count_exact,
    counts.count_through_pairs,
    counts.count_consecutive,
    counts.count_stored_pairs,
    stages.load_edge_table,
    stages.clean_edges,
    stages.store_pairs,
    stages.store_consecutive_pairs,
    stages.store_subtotals,
    stages.store_totals,
]


@pytest.fixture
def source(tmp_path):
    return write_text(tmp_path / "in" / "edges.txt", EDGES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_count_exact_writes_cleaned_edges_and_triangle_count(spark, source, output):
    counters = counts.count_exact(spark, source, str(output))
    assert counters == {
        "stored_edges": 6,
        "self_loops": 1,
        "triangles": 2,
        "bad_lines": 0,
    }
    assert (
        "".join(read_output_lines(output / "edges"))
        == "-1\t10\n-1\t9\n2\t10\n2\t2\n2\t9\n9\t10\n"
    )
    assert read_output_lines(output / "result") == ["2\n"]


def test_count_through_pairs_writes_all_stages_and_supports_recount(
    spark, source, output
):
    counters = counts.count_through_pairs(spark, source, str(output))
    assert counters == {"edges": 6, "wedges": 4, "triangles": 4, "bad_lines": 0}
    pair_lines = read_output_lines(output / "pairs")
    assert [line for line in pair_lines if line.endswith("\t1\n")] == [
        "2,10\t1\n",
        "2,9\t1\n",
        "9,10\t1\n",
        "9,10\t1\n",
    ]
    assert read_output_lines(output / "subtotals") == ["0\t4\n"]
    assert read_output_lines(output / "result") == ["4\n"]
    assert (
        collect_sorted_rows(
            reconcile_pairs(read_keyed_values(spark, f"{output}/pairs"))
        )
        == []
    )
    forecast_df = stage_counters(read_lines(spark, source)).select(
        "stage", "output_bytes"
    )
    assert collect_sorted_rows(forecast_df) == [
        (1, len("".join(pair_lines))),
        (2, 4),
        (3, 2),
    ]

    files_before = snapshot_files(output / "pairs")
    counters = counts.count_stored_pairs(spark, f"{output}/pairs", f"{output}/again")
    assert counters == {"triangles": 4, "closed_pairs": 3, "bad_lines": 0}
    assert read_output_lines(output / "again/closed_pairs/subtotals") == ["0\t3\n"]
    assert read_output_lines(output / "again/triangles/result") == ["4\n"]
    assert snapshot_files(output / "pairs") == files_before


@pytest.mark.parametrize("job", JOBS[:3])
def test_zero_count_writes_empty_result(spark, tmp_path, output, job):
    job(spark, write_text(tmp_path / "path.txt", "1 2\n1 3\n"), str(output))
    assert (output / "result/_SUCCESS").exists()
    assert (
        read_output_lines(output / "result")
        == read_output_lines(output / "subtotals")
        == []
    )


@pytest.mark.parametrize("job", JOBS)
def test_invalid_line_fails_job_before_output_is_committed(
    spark, tmp_path, output, job
):
    source = write_text(tmp_path / "broken.txt", "1 2\nsrc dst\n")
    with pytest.raises(Exception, match="bad line in broken.txt: 'src dst'"):
        job(spark, source, str(output))
    assert not list(output.rglob("_SUCCESS"))
    assert not list(output.rglob("result"))


@pytest.mark.parametrize("job", JOBS)
def test_rejects_existing_output_directory(spark, source, output, job):
    write_text(output / "precious.txt", "keep me")
    files_before = snapshot_files(output)
    with pytest.raises(FileExistsError):
        job(spark, source, str(output))
    assert snapshot_files(output) == files_before


def test_replace_backs_up_previous_output(spark, source, output):
    write_text(output / "part-0", "old")
    stages.clean_edges(spark, source, str(output), replace=True)
    assert len(read_output_lines(output)) == 6
    assert [
        read_output_lines(backup) for backup in output.parent.glob("_replaced-out-*")
    ] == [["old"]]


def test_replace_rejects_directory_containing_input(spark, source, tmp_path):
    with pytest.raises(ValueError, match="holds the input"):
        stages.clean_edges(spark, source, str(tmp_path / "in"), replace=True)
    assert (tmp_path / "in/edges.txt").exists()


def test_quarantine_records_file_name_and_text_of_invalid_lines(
    spark, tmp_path, output
):
    write_text(tmp_path / "in/a b+c%41.txt", "1 2\n # note\n")
    (tmp_path / "in/z.txt.gz").write_bytes(gzip.compress(b"1.0 2\n2 1\n"))
    quarantine_path = f"{tmp_path}/bad"
    result = stages.load_edge_table(
        spark, f"{tmp_path}/in", str(output), quarantine=quarantine_path
    )
    assert result.counters == {"bad_lines": 2}
    assert collect_sorted_rows(result.rows) == [
        ("a b+c%41.txt", 1, 2),
        ("z.txt.gz", 2, 1),
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        ("a b+c%41.txt", " # note"),
        ("z.txt.gz", "1.0 2"),
    ]


def test_clean_edges_is_idempotent(spark, source, tmp_path):
    stages.clean_edges(spark, source, f"{tmp_path}/once")
    stages.clean_edges(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert read_output_lines(tmp_path / "twice") == read_output_lines(tmp_path / "once")


def test_subtotals_use_non_negative_buckets_and_omit_zero_counts(
    spark, tmp_path, output
):
    source = write_text(
        tmp_path / "pairs.txt", "-1,5 0\n-1,5 1\n7,8 0\n7,8 1\n2,9 1\n4 0\n4 1\n"
    )
    stages.store_subtotals(spark, source, str(output), buckets=4)
    assert read_output_lines(output) == ["0\t1\n", "3\t2\n"]


def test_totals_output_omits_keys_and_overflowed_sums(spark, tmp_path, output):
    source = write_text(
        tmp_path / "sums.txt", f"a 2\na 3\nb 1\nb -1\nc {2**63 - 1}\nc 1\n"
    )
    totals_df = stages.store_totals(spark, source, str(output)).rows
    assert collect_sorted_rows(totals_df) == [("a", 5), ("b", 0), ("c", None)]
    assert read_output_lines(output) == ["0\n", "5\n"]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    neighbors = random.Random(0).choices(range(1, 40), k=120)
    write_text(tmp_path / "in/a.txt", format_edge_list((0, v) for v in neighbors[30:]))
    write_text(tmp_path / "in/B.txt", format_edge_list((v, 0) for v in neighbors[:30]))
    stages.store_consecutive_pairs(session, f"{tmp_path}/in", str(output))
    expected = [f"{min(p)},{max(p)}\t1\n" for p in pairwise(neighbors) if p[0] != p[1]]
    assert read_output_lines(output) == sorted(
        expected + [f"0,{v}\t0\n" for v in neighbors]
    )


@pytest.mark.parametrize(
    "names",
    [("é %.txt", "_b"), ("007", "1e3"), ("", "null"), ("ж" * 100, "ж" * 99 + "я.txt")],
)
def test_restore_files_preserves_file_names_and_line_order(spark, output, names):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (name, offset, f"0 {offset}") for name in sorted(names) for offset in range(200)
    ]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    schema = "file_name string, byte_offset bigint, line string"
    restore_files(create_df(session, shuffled_rows, schema), str(output))
    assert len(list(output.rglob("part-*"))) > len(names)
    restored_rows = (
        read_edge_list(session, str(output)).orderBy("file_name", "position").collect()
    )
    assert [(row.file_name, row.dst) for row in restored_rows] == [
        row[:2] for row in rows
    ]


def test_restart_reuses_completed_stages_and_reruns_incomplete_stage(
    spark, source, output
):
    assert run_stages(spark, source, str(output), stop_after="pairs") == ()
    partial_snapshot = snapshot_files(output)
    write_text(output / "subtotals/part-00000", "0\t999\n")

    reused_stages = run_stages(spark, source, str(output))
    assert collect_sorted_rows(
        build_stage_report(spark, str(output), reused_stages)
    ) == [
        ("edges", 6, True),
        ("pairs", 7, True),
        ("result", 2, False),
        ("subtotals", 2, False),
    ]
    final_snapshot = snapshot_files(output)
    assert partial_snapshot.items() <= final_snapshot.items()
    assert run_stages(spark, source, str(output)) == STAGES
    assert snapshot_files(output) == final_snapshot


def test_incomplete_stage_invalidates_downstream_stages(spark, source, output):
    write_text(output / "pairs/part-00000", "1,2\t0\n1,2\t1\n")
    write_text(output / "pairs/_SUCCESS", "")
    run_stages(spark, source, str(output), stop_after="edges")
    assert run_stages(spark, source, str(output)) == ("edges",)
    assert read_output_lines(output / "result") == ["2\n"]


@pytest.mark.parametrize("parts", [1, 2, 5])
@pytest.mark.parametrize("unpack", [export_lines, restore_files])
def test_byte_order_mark_is_preserved_regardless_of_line_position(
    spark, tmp_path, unpack, parts
):
    lines = ["\ufeff1 2", "2 3", "\ufeff3 1", "\ufeff3 4", "4 2"]
    schema = "file_name string, byte_offset bigint, line string"
    lines_df = create_df(
        spark, [("f", offset, line) for offset, line in enumerate(lines)], schema
    )
    source = f"{tmp_path}/in"
    quarantine_path = f"{tmp_path}/bad"
    unpack(lines_df.repartitionByRange(parts, "byte_offset"), source)
    edges_df = stages.load_edge_table(
        spark, source, f"{tmp_path}/out", quarantine=quarantine_path
    ).rows
    assert collect_sorted_rows(edges_df.drop("file_name")) == [(2, 3), (4, 2)]
    assert [
        row[1] for row in collect_sorted_rows(spark.read.parquet(quarantine_path))
    ] == [lines[0], *lines[2:4]]


def test_key_with_leading_byte_order_mark_round_trips(spark, output):
    write_keyed_values(
        create_df(spark, [("\ufeffa", 1)], "key string, value bigint"), str(output)
    )
    assert collect_sorted_rows(read_keyed_values(spark, str(output))) == [
        ("\ufeffa", 1)
    ]


@pytest.mark.parametrize("job", JOBS[:-1])
def test_job_scans_source_once_and_leaves_no_intermediate_tables(
    spark, tmp_path, output, job
):
    def get_bytes_read():
        storage_stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return storage_stats.get("file").getLong("bytesRead")

    padding_bytes = 4_000_000
    blank_lines = (" " * 999 + "\n") * (padding_bytes // 1000)
    source = write_text(tmp_path / "edges.txt", f"1 2\nx y\n{blank_lines}")
    scratch_dir = Path(new_scratch_path(spark, "unused")).parent
    tables_before = set(scratch_dir.iterdir())
    bytes_before = get_bytes_read()
    job(spark, source, str(output), quarantine=f"{tmp_path}/bad")
    assert padding_bytes < get_bytes_read() - bytes_before < 1.5 * padding_bytes
    assert set(scratch_dir.iterdir()) == tables_before
