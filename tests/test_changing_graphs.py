"""Tests for incremental and streaming jobs with late events, duplicates, restarts and crashes."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timedelta
from itertools import combinations, count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    format_edge_list,
    snapshot_files,
    create_df,
    collect_sorted_rows,
    write_text,
)
from tricorn.jobs import follow_tables
from tricorn.jobs.follow_tables import FollowTable, VertexTriangleTable
from tricorn.operators.changes import daily_counts, is_small_change, touching
from tricorn.sources.batches import BatchTable
from tricorn.sources.tables import SCHEMAS
from tricorn.streaming import bounded, bursts, growing
from tricorn.streaming.bounded import BoundedTriangleEstimator
from tricorn.streaming.bursts import BurstAlerts
from tricorn.streaming.growing import (
    CountByFile,
    DailyFollowTriangles,
    RunningTriangleCount,
)
from tricorn.streaming.lines import ClosedPairStream, EdgeIngest
from tricorn.streaming.live import LiveVertexTriangles

BASE_TIME = datetime(2025, 1, 1, 12)
MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_event(event_id, src, dst, minute, op="follow", delay=0):
    return event_id, src, dst, op, timestamp_at(minute), timestamp_at(minute + delay)


def create_events_df(spark, *events):
    return create_df(spark, events, SCHEMAS["follow_events"])


def create_follows_df(spark, *pairs):
    return create_df(spark, [(*pair, None) for pair in pairs], SCHEMAS["follow_edges"])


def create_lines_df(spark, *lines):
    return create_df(
        spark, [("f", line) for line in lines], "file_name string, line string"
    )


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a function that processes a batch with a new job instance, simulating a restart.

    With ``inject_crashes``, the job fails after each table write and restarts until it completes.
    """
    original_append = BatchTable.append

    def append_then_crash(table, batch, rows):
        if not table.has(batch):
            original_append(table, batch, rows)
            raise RuntimeError("simulated crash")

    def process_batch(make_job, batch_df, *, inject_crashes=False):
        spark = batch_df.sparkSession
        landing_path = str(tmp_path / "landing")
        batch_df.write.mode("append").parquet(landing_path)
        with monkeypatch.context() as patch:
            if inject_crashes:
                patch.setattr(BatchTable, "append", append_then_crash)
            for crash_count in count():
                job = make_job(spark, str(tmp_path / "job"))
                try:
                    job.catch_up(
                        spark.readStream.schema(batch_df.schema).parquet(landing_path)
                    )
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error) and crash_count < 8
                else:
                    assert bool(crash_count) == inject_crashes
                    return job

    return process_batch


def test_late_follow_does_not_override_newer_unfollow(spark, tmp_path):
    table = FollowTable(spark, str(tmp_path))
    table.load(
        create_df(
            spark,
            [(1, 2, timestamp_at(999)), (2, 1, timestamp_at(-5))],
            SCHEMAS["follow_edges"],
        )
    )
    newer_df = create_events_df(
        spark, make_event(5, 1, 2, 10, "unfollow"), make_event(6, 1, 3, 10)
    )
    for batch_df in (
        newer_df,
        create_events_df(
            spark, make_event(9, 1, 2, 9), make_event(4, 1, 3, 10, "unfollow")
        ),
        newer_df,
    ):
        table.merge(batch_df)
        assert collect_sorted_rows(table.live()) == [
            (1, 3, timestamp_at(10)),
            (2, 1, timestamp_at(-5)),
        ]


def test_applying_changes_is_idempotent(spark, tmp_path):
    table = VertexTriangleTable(spark, str(tmp_path))
    table.load(
        create_follows_df(
            spark, (1, 2), (2, 3), (3, 2), (3, 1), (3, 4), (7, 8), (8, 9), (9, 7)
        )
    )
    changes_df = create_events_df(
        spark,
        make_event(1, 1, 2, 0, "unfollow"),
        make_event(2, 2, 3, 0, "unfollow"),
        make_event(3, 4, 2, 0),
    )
    expected_report = [
        (1, 1, 0, 1, 0),
        (2, 1, 1, 1, 1),
        (3, 1, 1, 1, 1),
        (4, 0, 1, 0, 1),
    ]
    assert collect_sorted_rows(table.apply(changes_df)) == expected_report
    counts = collect_sorted_rows(table.in_triangles())
    assert counts == [(2, 2, 1), (3, 3, 1), (4, 2, 1), (7, 2, 1), (8, 2, 1), (9, 2, 1)]
    assert collect_sorted_rows(table.apply(changes_df)) == []
    assert collect_sorted_rows(table.in_triangles()) == counts


def test_daily_counts_track_added_and_removed_triangles(spark):
    events_df = create_events_df(
        spark,
        make_event(1, 1, 2, 0, "unfollow"),
        make_event(2, 2, 1, MINUTES_PER_DAY),
        make_event(3, 2, 1, 3 * MINUTES_PER_DAY, "unfollow"),
        make_event(4, 1, 2, 3 * MINUTES_PER_DAY + 1),
        make_event(5, 3, 1, 4 * MINUTES_PER_DAY, "unfollow"),
    )
    counts = collect_sorted_rows(
        daily_counts(create_follows_df(spark, (1, 2), (2, 3), (3, 1)), events_df)
    )
    counts_by_day = {day.day: (edges, triangles) for day, edges, triangles in counts}
    assert (
        counts_by_day == {1: (2, 0), 2: (3, 1), 4: (3, 1), 5: (2, 0)}
        and len(counts) == 4
    )


def test_count_by_file_processes_only_new_files(spark, tmp_path):
    def run_update():
        job = CountByFile(spark, f"{tmp_path}/state")
        job.update(f"{tmp_path}/in")
        return collect_sorted_rows(job.result())

    write_text(tmp_path / "in/a", format_edge_list([(1, 2), (2, 3)]))
    write_text(tmp_path / "in/b", format_edge_list([(3, 1), (2, 1)]))
    assert run_update() == [("a", 2, 0, 0), ("b", 1, 1, 1)]

    # Corrupt an already processed file so the job fails if it reads the file again.
    write_text(tmp_path / "in/a", "not numbers\n")
    write_text(tmp_path / "in/c", format_edge_list([(4, 1), (4, 2), (4, 3)]))
    os.utime(tmp_path / "in/c", (0, 0))
    write_text(tmp_path / "in/d", "5 5\n")
    expected = [("a", 2, 0, 0), ("b", 1, 1, 1), ("c", 3, 3, 4), ("d", 0, 0, 4)]
    assert run_update() == expected
    state_snapshot = snapshot_files(tmp_path / "state")
    assert run_update() == expected
    assert snapshot_files(tmp_path / "state") == state_snapshot

    write_text(tmp_path / "in/e", "not numbers\n")
    with pytest.raises(StreamingQueryException, match="bad line in e: 'not numbers'"):
        run_update()


def test_edge_ingest_recovers_from_crashes_and_quarantines_exactly_once(spark, deliver):
    deliver(EdgeIngest, create_lines_df(spark, "1 2", "3 3", "x y"))
    job = deliver(
        EdgeIngest,
        create_lines_df(spark, "2 1", "+1 2", "4 3", "1 z"),
        inject_crashes=True,
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 3), (3, 3, 1), (3, 4, 1)]
    job = deliver(EdgeIngest, create_lines_df(spark, "1 2"))
    assert collect_sorted_rows(job.result()) == [(1, 2, 4), (3, 3, 1), (3, 4, 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{job.folder}/quarantine")) == [
        ("f", "1 z"),
        ("f", "x y"),
    ]


def test_closed_pair_stream_matches_wedges_and_edges_in_any_order(spark, deliver):
    job = deliver(
        ClosedPairStream, create_lines_df(spark, "1,2 1", "1,2 1", "3,4 0", "5,6 1")
    )
    assert collect_sorted_rows(job.result()) == []
    job = deliver(
        ClosedPairStream,
        create_lines_df(spark, "1,2 0", "3,4 1", "3,4 0"),
        inject_crashes=True,
    )
    assert collect_sorted_rows(job.result()) == [("1,2", 2), ("3,4", 1)]


def test_running_count_recovers_from_crashes(spark, deliver):
    deliver(RunningTriangleCount, create_df(spark, [(1, 2), (2, 3), (3, 1)]))
    job = deliver(
        RunningTriangleCount,
        create_df(spark, [(2, 1), (4, 1), (4, 2), (4, 3)]),
        inject_crashes=True,
    )
    assert collect_sorted_rows(job.history()) == [(0, 3, 1), (1, 6, 4)]
    assert collect_sorted_rows(job.result()) == [(6, 4)]


def test_live_counts_recover_from_crashes_and_drop_vertices_without_triangles(
    spark, deliver
):
    def make_job(spark, folder):
        return LiveVertexTriangles(
            spark, folder, create_follows_df(spark, (1, 2), (2, 3), (3, 1))
        )

    deliver(
        make_job,
        create_events_df(spark, make_event(1, 4, 2, 0), make_event(2, 4, 3, 5)),
    )
    batch_df = create_events_df(
        spark, make_event(3, 1, 2, 1, "unfollow"), make_event(4, 4, 3, 2, "unfollow")
    )
    job = deliver(make_job, batch_df, inject_crashes=True)
    assert collect_sorted_rows(job.result()) == [(2, 2, 1), (3, 3, 1), (4, 2, 1)]


def test_daily_windows_recover_from_crashes_and_store_late_events_separately(
    spark, deliver
):
    late_event = make_event(3, 3, 4, 0, delay=MINUTES_PER_DAY + 0.001)
    deliver(
        DailyFollowTriangles,
        create_events_df(
            spark, make_event(1, 1, 2, 0), make_event(2, 2, 3, 1), late_event
        ),
    )
    batch_df = create_events_df(
        spark,
        late_event,
        make_event(4, 3, 1, 2, delay=MINUTES_PER_DAY),
        make_event(5, 1, 3, MINUTES_PER_DAY),
    )
    job = deliver(DailyFollowTriangles, batch_df, inject_crashes=True)
    assert collect_sorted_rows(job.result()) == [
        (date(2025, 1, 1), 3, 1, 1),
        (date(2025, 1, 2), 1, 0, 0),
    ]
    assert collect_sorted_rows(job.late_events()) == [late_event]


def test_late_event_moves_alert_timestamp_earlier(spark, deliver):
    within_window = [
        make_event(1, 1, 2, 30),
        make_event(2, 2, 3, 50),
        make_event(3, 3, 1, 90),
    ]
    exceeding_window = [
        make_event(4, 7, 8, 30),
        make_event(5, 8, 9, 50),
        make_event(6, 9, 7, 90.001),
    ]
    job = deliver(
        BurstAlerts, create_events_df(spark, *within_window, *exceeding_window)
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 3, timestamp_at(90))]
    job = deliver(
        BurstAlerts,
        create_events_df(spark, make_event(7, 1, 3, -10)),
        inject_crashes=True,
    )
    assert collect_sorted_rows(job.result()) == [(1, 2, 3, timestamp_at(50))]


def test_bounded_estimator_respects_budget_and_is_order_independent(
    spark, deliver, tmp_path
):
    def make_job(spark, folder):
        return BoundedTriangleEstimator(spark, folder, budgets=[1500, 3000])

    def samples_are_near_capacity(job):
        sample_sizes = dict(
            collect_sorted_rows(job.samples().groupBy("edge_budget").count())
        )
        return all(
            0.9 * budget < sample_sizes[budget] <= budget for budget in (1500, 3000)
        )

    edges = list(combinations(range(120), 2))
    assert samples_are_near_capacity(deliver(make_job, create_df(spark, edges[:5000])))
    job = deliver(
        make_job,
        create_df(spark, [(v, u) for u, v in edges[2000:]]),
        inject_crashes=True,
    )
    assert samples_are_near_capacity(job)
    expected_count = pytest.approx(280_840, rel=0.25)
    assert collect_sorted_rows(job.result()) == [
        (1500, expected_count),
        (3000, expected_count),
    ]

    single_batch_job = make_job(spark, f"{tmp_path}/at-once")
    single_batch_job.apply(single_batch_job.prepare(create_df(spark, edges)), 0)
    assert collect_sorted_rows(single_batch_job.result()) == collect_sorted_rows(
        job.result()
    )


def test_stored_edges_stay_within_budget_across_restarts(spark, deliver, monkeypatch):
    def run_batch(batch_id):
        edges_df = create_df(
            spark, combinations(range(30 * batch_id, 30 * batch_id + 30), 2)
        )
        job = deliver(
            lambda spark, folder: BoundedTriangleEstimator(
                spark, folder, budgets=[100]
            ),
            edges_df,
        )
        return (
            job,
            spark.read.parquet(f"{job.folder}/samples/*").dropna(subset="u").count(),
        )

    for batch_id in range(5):
        job, stored_count = run_batch(batch_id)
        assert 80 < stored_count <= 100 and not job.leftovers()

    # A new process must not delete the previous process's last sample; it reports the path instead.
    monkeypatch.setattr(bounded, "_written", set())
    run_batch(5)
    job, stored_count = run_batch(6)
    [orphaned_path] = job.leftovers()
    assert (
        stored_count - spark.read.parquet(orphaned_path).dropna(subset="u").count()
        <= 100
    )


def test_count_by_file_returns_one_row_per_empty_or_multipart_file(spark, tmp_path):
    def run_update(name):
        job = CountByFile(spark, f"{tmp_path}/{name}-state")
        job.update(f"{tmp_path}/{name}")
        return collect_sorted_rows(job.result())

    write_text(tmp_path / "plain/a", format_edge_list(combinations(range(3), 2)))
    for name in ("b", "_SUCCESS"):
        write_text(tmp_path / "plain" / name, "")
    assert (
        run_update("plain") == run_update("plain") == [("a", 3, 1, 1), ("b", 0, 0, 1)]
    )

    write_text(tmp_path / "parts/file_name=a/part-0", "1 2\n2 3\n")
    run_update("parts")
    write_text(tmp_path / "parts/file_name=a/part-1", "1 3\n")
    assert run_update("parts") == [("a", 3, 1, 1)]


def test_new_hub_follower_selects_only_relevant_edges(spark):
    schema = "u bigint, v bigint"
    star_df = spark.range(1, 100_001).selectExpr("0L AS u", "id AS v")
    stored_df = star_df.union(create_df(spark, [(-1, 7), (-2, -1), (7, 8)], schema))
    assert collect_sorted_rows(
        touching(stored_df, create_df(spark, [(-1, 0)], schema))
    ) == [(-2, -1), (-1, 7), (0, 7)]


@pytest.mark.parametrize(
    ("module", "job"), [(growing, DailyFollowTriangles), (bursts, BurstAlerts)]
)
def test_batch_prunes_partitions_by_event_time(
    spark, deliver, monkeypatch, module, job
):
    deliver(
        job,
        create_events_df(
            spark, make_event(1, 1, 2, 0), make_event(2, 5, 6, 30 * MINUTES_PER_DAY)
        ),
    )
    monkeypatch.setattr(module, "touching", spy := Mock(wraps=touching))
    deliver(job, create_events_df(spark, make_event(3, 6, 7, 30 * MINUTES_PER_DAY)))
    stored_df = spy.call_args.args[0]
    assert re.search(
        r"PartitionFilters: \[[^]]", stored_df._jdf.queryExecution().toString()
    )
    assert (
        5 in (lower_endpoints := {row.u for row in stored_df.collect()})
        and 1 not in lower_endpoints
    )


@pytest.mark.parametrize("module", [growing, follow_tables])
def test_small_batch_prunes_partitions_by_vertex_bucket(
    spark, deliver, monkeypatch, module
):
    path_events = [make_event(n, n, n + 1, 0) for n in range(800)]

    def make_job(spark, folder):
        if module is growing:
            return RunningTriangleCount(spark, folder)
        return LiveVertexTriangles(spark, folder, create_follows_df(spark))

    deliver(make_job, create_events_df(spark, *path_events))
    monkeypatch.setattr(module, "touching", spy := Mock(wraps=touching))
    result = collect_sorted_rows(
        deliver(make_job, create_events_df(spark, make_event(800, 5, 7, 0))).result()
    )
    assert result in ([(801, 1)], [(5, 3, 1), (6, 2, 1), (7, 3, 1)])
    stored_df = spy.call_args.args[0]
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket", stored_df._jdf.queryExecution().toString()
    )
    assert stored_df.count() < len(path_events) / 3


def test_search_strategy_selection_counts_pairs_in_one_bucket(
    spark, tmp_path, monkeypatch
):
    table = VertexTriangleTable(spark, str(tmp_path))
    table.load(create_follows_df(spark, *[(n, n + 1) for n in range(800)]))
    monkeypatch.setattr(
        follow_tables, "is_small_change", spy := Mock(wraps=is_small_change)
    )
    report_df = table.apply(
        create_events_df(spark, *[make_event(n, n, n + 2, 0) for n in range(0, 600, 3)])
    )
    assert collect_sorted_rows(report_df) == [(n, 0, 1, 0, 1) for n in range(600)]
    stored_df, changed_df = spy.call_args.args
    assert 0 < stored_df.count() < 800 / 4 and not is_small_change(
        stored_df, changed_df
    )


def test_live_counts_handle_nulls_duplicates_and_empty_batches(cramped, tmp_path):
    invalid_edges = [(None, 1), (2, None), (3, 3)]
    initial_df = create_follows_df(
        cramped, (1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (8, 9), *invalid_edges
    )
    job = LiveVertexTriangles(cramped, str(tmp_path), initial_df)
    invalid_events = [make_event(n, *pair, 0) for n, pair in enumerate(invalid_edges)]
    invalid_events += [
        make_event(3, 1, 4, 0, None),
        (4, 1, 4, "follow", None, BASE_TIME),
    ]
    valid_events = [
        make_event(5, 4, 2, 0),
        make_event(6, 1, 2, 0, "unfollow"),
        make_event(7, 8, 9, 0, "unfollow"),
    ]
    for batch_id, batch in enumerate(
        [[], invalid_events, [*invalid_events, *valid_events, *valid_events]]
    ):
        job.apply(create_events_df(cramped, *batch), batch_id)
    assert collect_sorted_rows(job.result()) == [
        (1, 2, 1),
        (2, 3, 2),
        (3, 3, 2),
        (4, 2, 1),
    ]
