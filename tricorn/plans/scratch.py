"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the planner an accurate size for choosing a join strategy. All tables live in one directory that
the application creates under ``spark.checkpoint.dir`` and deletes on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.plans.counters import observe_metrics
from tricorn.sources.folders import SUCCESS_MARKER_OPTION, locate

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_OWN_NAME = f"tricorn-{uuid.uuid4().hex}"
_owned_folders: set[str] = set()
_cleanup_callbacks: ContextVar[list[Callable[[], None]] | None] = ContextVar(
    "releases", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path that is cleaned up when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{_OWN_NAME}"
    if scratch_dir not in _owned_folders:
        file_system, location = locate(spark, scratch_dir)
        file_system.mkdirs(location)
        file_system.deleteOnExit(location)
        _owned_folders.add(scratch_dir)
    return f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    release: Callable[[], None]
    """Deletes the table's files early. ``rows`` must not be read afterwards."""

    @property
    def count(self) -> int:
        return self.metrics["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame backed by the written files."""
    return _write(rows)[0]


def store(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``rows``, collecting the row count and aggregate ``metrics`` during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    table, cleanup = _write(observed_df)
    return MaterializedTable(table, observation.get, cleanup)


def materialize_bucketed(
    rows: DataFrame, key: str, buckets: int, *, ordered: bool = False
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so joining or grouping on it avoids a shuffle.

    Each task writes one file per bucket it has rows for. Spark only buckets named tables, so the
    table is registered in the catalog just long enough to load it. With ``ordered``, each file is
    sorted by the key, which reduces its size when keys repeat.
    """
    spark = rows.sparkSession
    name = f"tricorn_{uuid.uuid4().hex}"
    file_system, location = locate(spark, _allocate_table_path(spark)[0])
    writer = rows.write.option(SUCCESS_MARKER_OPTION, False).bucketBy(buckets, key)
    if ordered:
        writer = writer.sortBy(key)
    try:
        writer.saveAsTable(
            name, "parquet", path=file_system.makeQualified(location).toString()
        )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bucket_keys(spark: SparkSession, buckets: int) -> list[int]:
    """Return one ``int`` key per ``materialize_bucketed`` bucket, so no two keys share a task."""
    candidates = spark.range(0, 64 * buckets, numPartitions=1).selectExpr(
        "int(id) AS key"
    )
    min_keys = candidates.groupBy(F.pmod(F.hash("key"), buckets)).min("key")
    return [key for _, key in sorted(min_keys.collect())]


@contextmanager
def temporary_tables() -> Iterator[Callable[[MaterializedTable], MaterializedTable]]:
    """Delete all tables materialized in this context on exit. Intended for long-running jobs.

    This includes the tables of any ``Graph`` first used inside the context. Yields a function that
    retains a table past the exit, passing its cleanup to the enclosing context if there is one.
    """
    parent_callbacks = _cleanup_callbacks.get()
    callbacks = []

    def retain_table(table: MaterializedTable) -> MaterializedTable:
        callbacks.remove(table.release)
        if parent_callbacks is not None:
            parent_callbacks.append(table.release)
        return table

    token = _cleanup_callbacks.set(callbacks)
    try:
        yield retain_table
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as the query finishes.

    Otherwise they stay on executor disks until garbage collection, even though a step that ends in
    a materialized table never reads them again. The previous setting is restored on exit.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def _write(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``rows`` to a new directory and return the table and a callback that deletes it."""
    spark = rows.sparkSession
    path, cleanup = _allocate_table_path(spark)
    rows.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path), cleanup


def _allocate_table_path(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    """Return a new table path and a callback that deletes it recursively."""
    path = new_scratch_path(spark, "table")

    def cleanup() -> None:
        file_system, location = locate(spark, path)
        file_system.delete(location, True)

    if (callbacks := _cleanup_callbacks.get()) is not None:
        callbacks.append(cleanup)
    return path, cleanup
