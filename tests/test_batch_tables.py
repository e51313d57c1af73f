"""Test the state tables used by incremental and streaming jobs."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest

from tests.support import snapshot_files, create_df, collect_sorted_rows
from tricorn.sources.batches import BatchTable, EdgeTable, get_latest_records

SCHEMA = "key string, value bigint"
EDGES = "u bigint, v bigint"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA)


def test_new_table_is_empty(table):
    assert table.last_batch == -1
    assert table.read().dtypes == [
        ("batch", "bigint"),
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(table.of(0)) == []


def test_batches_form_parquet_table_and_resolve_to_latest_record_per_key(
    spark, table, tmp_path
):
    table.append(2, create_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    table.append(10, create_df(spark, [("a", None), ("d", 4)], SCHEMA))
    assert collect_sorted_rows(get_latest_records(table.read(), ["key"])) == [
        ("a", None),
        ("b", 2),
        ("d", 4),
    ]
    assert collect_sorted_rows(table.read(before=10)) == [(2, "a", 1), (2, "b", 2)]
    assert collect_sorted_rows(table.of(table.last_batch)) == [("a", None), ("d", 4)]
    duckdb_result = duckdb.sql(
        f"SELECT batch, key, value FROM '{tmp_path}/*/*.parquet' ORDER BY ALL"
    )
    assert duckdb_result.fetchall() == collect_sorted_rows(table.read())


def test_append_is_idempotent_per_batch_id(spark, table, tmp_path):
    table.append(0, create_df(spark, [("a", 1)], SCHEMA))
    snapshot = snapshot_files(tmp_path)
    table.append(0, create_df(spark, [("a", 2)], SCHEMA))
    assert snapshot_files(tmp_path) == snapshot


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, table, tmp_path):
    table.append(0, create_df(spark, [("a", 1)], SCHEMA))
    table.append(1, create_df(spark, [("a", 2), ("lost", 9)], SCHEMA))
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert (table.last_batch, collect_sorted_rows(table.read())) == (0, [(0, "a", 1)])
    table.append(1, create_df(spark, [("a", 3)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(0, "a", 1), (1, "a", 3)]


def test_incident_edges_are_read_once_with_bucket_pruning(spark, tmp_path):
    table = EdgeTable(spark, str(tmp_path), EDGES)
    edges = list(combinations(range(100), 2))
    for batch_id, rows in enumerate([edges[::2], [], edges[1::2]]):
        table.append(batch_id, create_df(spark, rows, EDGES))
    assert (
        collect_sorted_rows(table.read().drop("batch")) == edges
        and collect_sorted_rows(table.of(0)) == edges[::2]
    )
    pruned_df = table.around(create_df(spark, [(3, 70)], "u int, v int"))
    actual = collect_sorted_rows(pruned_df.drop("batch"))
    assert [edge for edge in actual if {3, 70} & {*edge}] == [
        e for e in edges if {3, 70} & {*e}
    ]
    files = collect_sorted_rows(pruned_df.selectExpr("input_file_name()").distinct())
    assert len({file.split("/")[-2] for (file,) in files}) <= 2
