"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tricorn import Graph
from tricorn.sources.tables import SCHEMAS

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "src bigint, dst bigint",
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_graph(spark: SparkSession, edges: Iterable[Sequence]) -> Graph:
    return Graph.from_rows(create_df(spark, edges))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, ignoring float values so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def format_edge_list(edges: Iterable[Sequence]) -> str:
    return "".join(f"{u} {v}\n" for u, v in edges)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Return the sorted lines of all part files in ``output_dir``, preserving line endings."""
    parts = Path(output_dir).glob("part-*")
    return sorted(
        line for part in parts for line in part.read_bytes().decode().splitlines(True)
    )


def snapshot_files(directory: Path) -> dict[Path, tuple[int, bytes]]:
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}
