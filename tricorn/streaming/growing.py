"""Exact incremental triangle counts for append-only graphs.

A small batch is combined with only the stored edges that could form a triangle with it, and a large
batch with all of them. Only triangles containing a new edge are added, so each is counted once, in
the batch that completes it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.operators.changes import (
    build_period_filter,
    is_small_change,
    select_follow_events,
    touching,
)
from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.parsing import bad_lines, classify_edge_lines, parse_edges
from tricorn.operators.triangles import triangles
from tricorn.plans.ordering import with_running_total
from tricorn.plans.scratch import materialize
from tricorn.plans.summaries import union_by_name
from tricorn.sources.batches import BatchTable, EdgeTable
from tricorn.sources.folders import list_empty_files
from tricorn.sources.lines import stream_lines
from tricorn.sources.tables import SCHEMAS
from tricorn.streaming.job import StreamJob


def add_edges(
    table: EdgeTable | BatchTable,
    batch_id: int,
    incoming: DataFrame,
    period_col: str | None = None,
) -> DataFrame:
    """Append the new edges among ``([period,] u, v, origin)`` rows with ``u < v``.

    Returns the counts added per origin as ``([period,] origin, edges, triangles)``. An edge is
    attributed to the first origin that lists it, and a triangle to the last origin of its new
    edges. A table partitioned by ``period_col`` holds one graph per period. Reads are pruned to
    the periods in ``incoming`` or, for an ``EdgeTable``, to its buckets.
    """
    scope = [period_col] if period_col else []
    edges = incoming.select(*scope, "u", "v", "origin")
    if batch_id > 0:
        if period_col:
            existing = table.read(before=batch_id).filter(
                build_period_filter(incoming, period_col)
            )
        else:
            existing = table.around(incoming, before=batch_id)
        # Total sizes mislead with periods: a batch may dominate one and barely affect the others.
        if period_col or is_small_change(existing, incoming):
            existing = touching(existing, incoming, scope=scope)
        edges = union_by_name(edges, existing)
    label = F.expr("if(count(origin) = count(*), min(origin), NULL) AS label")
    graph = Graph(edges.groupBy(*scope, "u", "v").agg(label), scope)
    table.append(batch_id, graph.edges.filter("label IS NOT NULL"))
    additions = union_by_name(
        graph.edges.selectExpr(*scope, "label AS origin", "1 AS edge"),
        triangles(graph).selectExpr(
            *scope, "greatest(ab, ac, bc) AS origin", "1 AS triangle"
        ),
    )
    return (
        additions.filter("origin IS NOT NULL")
        .groupBy(*scope, "origin")
        .agg(F.count("edge").alias("edges"), F.count("triangle").alias("triangles"))
    )


class RunningTriangleCount(StreamJob):
    """Maintains running ``(edges, triangles)`` for a ``(src, dst)`` stream, one row per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = EdgeTable(spark, f"{folder}/edges", "u bigint, v bigint")
        self._counts = BatchTable(
            spark, f"{folder}/counts", "edges bigint, triangles bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_ascending_edges(
            canonicalize_edges(stream, keep=[F.lit(True).alias("origin")])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        subtotals = union_by_name(
            self._counts.of(batch_id - 1), add_edges(self._edges, batch_id, batch_df)
        )
        self._counts.append(batch_id, self._totals(subtotals))

    def result(self) -> DataFrame:
        return self._totals(self._counts.of(self._counts.last_batch))

    def history(self) -> DataFrame:
        """Return the running counts after each batch as ``(batch, edges, triangles)``."""
        return self._counts.read()

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return df.agg(
            total("edges").alias("edges"), total("triangles").alias("triangles")
        )


class CountByFile(StreamJob):
    """Counts the edges and triangles added by each edge file in a landing folder.

    Spark checkpoints the files it has read, so ``update`` processes only new files and is a no-op
    if there are none. Files within a batch are counted in name order. A malformed line fails the
    batch unless ``quarantine`` is set.
    """

    def __init__(self, spark: SparkSession, folder: str, *, quarantine: bool = False):
        super().__init__(spark, folder)
        self._quarantine = quarantine
        self._edges = EdgeTable(spark, f"{folder}/edges", "u bigint, v bigint")
        self._files = BatchTable(
            spark,
            f"{folder}/files",
            "file_name string, new_edges bigint, new_triangles bigint",
        )
        self._empty = BatchTable(
            spark, f"{folder}/empty", "file_name string, seen_after bigint"
        )

    def update(self, source: str) -> None:
        """Process new files in ``source``, also recording zero-byte files, which yield no rows."""
        self.catch_up(stream_lines(self.spark, source))
        if file_names := list_empty_files(self.spark, source):
            empty_files = self.spark.createDataFrame(
                pa.table({"file_name": file_names})
            )
            new_files = empty_files.join(self._empty.read(), "file_name", "left_anti")
            if not new_files.isEmpty():
                records = new_files.withColumn(
                    "seen_after", F.lit(self._files.last_batch)
                )
                self._empty.append(self._empty.last_batch + 1, records)

    def rejects(self, stream: DataFrame) -> DataFrame | None:
        if not self._quarantine:
            return None
        return bad_lines(classify_edge_lines(stream)).select(*stream.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.withColumn("origin", F.col("file_name"))
        raw_edges = parse_edges(lines, strict=not self._quarantine)
        edges = materialize(
            filter_ascending_edges(canonicalize_edges(raw_edges, keep=["origin"]))
        )
        file_counts = (
            union_by_name(
                lines.select("origin"), add_edges(self._edges, batch_id, edges)
            )
            .groupBy(F.col("origin").alias("file_name"))
            .agg(
                total("edges").alias("new_edges"),
                total("triangles").alias("new_triangles"),
            )
        )
        self._files.append(batch_id, file_counts)

    def result(self) -> DataFrame:
        """Return one row per file, even if its part files arrived in different batches."""
        sums = [total(name).alias(name) for name in ("new_edges", "new_triangles")]
        empty_files = self._empty.read().selectExpr("file_name", "seen_after AS batch")
        subtotals = union_by_name(self._files.read(), empty_files)
        file_counts = subtotals.groupBy("file_name").agg(
            *sums, F.max("batch").alias("batch")
        )
        sort_cols = ["batch", "file_name"]
        return with_running_total(
            file_counts, F.col("new_triangles"), sort_cols, "total_triangles"
        ).drop("batch")


class DailyFollowTriangles(StreamJob):
    """Maintains ``(day, edges, triangles, late_events)`` for each day's follows in an event log.

    A follow received more than ``late_after_hours`` after its event time is routed to a side table
    instead. Unlike a watermark, this rule does not depend on arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 24):
        super().__init__(spark, folder)
        self._is_late = f"received_at - event_at > INTERVAL {late_after_hours:d} HOURS"
        self._edges = BatchTable(
            spark, f"{folder}/edges", "day date, u bigint, v bigint", ["day"]
        )
        self._late = BatchTable(spark, f"{folder}/late", SCHEMAS["follow_events"])
        self._days = BatchTable(
            spark,
            f"{folder}/days",
            "day date, edges bigint, triangles bigint, late_events bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_follow_events(stream).selectExpr(
            "*",
            "date(event_at) AS day",
            f"{self._is_late} AS is_late",
            "true AS origin",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_events = batch_df.filter("is_late").distinct()
        existing = self._late.read(before=batch_id).join(
            late_events, "event_id", "left_semi"
        )
        self._late.append(batch_id, late_events.join(existing, "event_id", "left_anti"))
        subtotals = union_by_name(
            self._days.of(batch_id - 1),
            add_edges(self._edges, batch_id, batch_df.filter("NOT is_late"), "day"),
            self._late.of(batch_id).selectExpr(
                "date(event_at) AS day", "1 AS late_events"
            ),
        )
        sums = [
            total(name).alias(name) for name in ("edges", "triangles", "late_events")
        ]
        self._days.append(batch_id, subtotals.groupBy("day").agg(*sums))

    def result(self) -> DataFrame:
        return self._days.of(self._days.last_batch)

    def late_events(self) -> DataFrame:
        """Return the deduplicated late-arriving follow events."""
        return self._late.read().drop("batch")
