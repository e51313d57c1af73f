"""Tables maintained incrementally from a log of follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.operators.changes import (
    is_small_change,
    get_latest_events,
    touching,
    compute_vertex_changes,
)
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import vertex_triangles
from tricorn.plans.scratch import materialize, store, temporary_tables
from tricorn.session import get_num_edge_blocks
from tricorn.sources.batches import BatchTable, EdgeTable, get_latest_records

_PAIR = ["src", "dst"]


class FollowTable:
    """The current state of each directed pair, as set by its latest event.

    An unfollow leaves a tombstone (``live = false``), so a late-arriving older follow cannot
    restore the pair. Merges are therefore idempotent and independent of event order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "src bigint, dst bigint, live boolean, updated_at timestamp_ntz, event_id bigint"
        self.pairs = EdgeTable(spark, folder, schema, _PAIR)

    @property
    def last_batch(self) -> int:
        return self.pairs.table.last_batch

    def load(self, follows: DataFrame) -> None:
        """Load the initial ``(src, dst, followed_at)`` snapshot. No-op if already initialized."""
        if self.pairs.table.has(0):
            return
        pairs_df = (
            follows.filter("src <> dst")
            .repartition(
                get_num_edge_blocks(follows.sparkSession, follows.count()), *_PAIR
            )
            .groupBy(*_PAIR)
            .agg(F.min("followed_at").alias("since"))
        )
        snapshot_df = pairs_df.selectExpr(
            *_PAIR, "true AS live", "since AS updated_at", "NULL AS event_id"
        )
        self.pairs.append(0, snapshot_df)

    def merge(self, events: DataFrame) -> None:
        """Upsert the events that are newer than the stored state, if any, as one new batch."""
        incoming_df = get_latest_events(events)
        existing_df = self.pairs.around(events).join(incoming_df, _PAIR, "left_semi")
        latest_df = get_latest_records(
            existing_df.filter("event_id IS NOT NULL"), _PAIR
        )
        stored_versions_df = latest_df.selectExpr(
            *_PAIR, "(updated_at, event_id) AS stored"
        )
        updates = store(
            incoming_df.join(stored_versions_df, _PAIR, "left")
            .filter("stored IS NULL OR (updated_at, event_id) > stored")
            .drop("stored")
        )
        if updates.count:
            self.pairs.append(self.last_batch + 1, updates.rows)
        updates.release()

    def live(self) -> DataFrame:
        """Return ``(src, dst, updated_at)`` for every active follow."""
        return (
            get_latest_records(self.pairs.read(), _PAIR)
            .filter("live")
            .select(*_PAIR, "updated_at")
        )


class VertexTriangleTable:
    """Per-vertex degree and triangle counts, updated incrementally for affected vertices.

    Events are merged into a ``FollowTable`` first, and its changes are then applied to the counts
    batch by batch. An interrupted update is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "vertex bigint, degree bigint, triangles bigint, gained bigint, lost bigint"
        )
        self._follows = FollowTable(spark, f"{folder}/follows")
        self._vertices = BatchTable(spark, f"{folder}/vertices", schema)

    def load(self, follows: DataFrame) -> None:
        """Compute the counts for the initial graph. No-op if already initialized."""
        if self._vertices.has(0):
            return
        self._follows.load(follows)
        with temporary_tables():
            counts_df = vertex_triangles(Graph.from_rows(self._follows.pairs.of(0)))
            self._vertices.append(
                0, counts_df.selectExpr("*", "0 AS gained", "0 AS lost")
            )

    def apply(self, events: DataFrame) -> DataFrame:
        """Merge ``events`` and return the vertices that gained or lost triangles as a result."""
        self._catch_up()
        batch_id = self._vertices.last_batch + 1
        self._follows.merge(events)
        self._catch_up()
        return (
            self._vertices.of(batch_id)
            .filter("gained + lost > 0")
            .selectExpr(
                "vertex",
                "triangles - gained + lost AS triangles_before",
                "gained",
                "lost",
                "triangles AS triangles_after",
            )
        )

    def in_triangles(self) -> DataFrame:
        """Return ``(vertex, degree, triangles)`` for the vertices in at least one triangle."""
        counts_df = get_latest_records(self._vertices.read(), ["vertex"])
        return counts_df.filter("triangles > 0").drop("gained", "lost")

    def _catch_up(self) -> None:
        for batch_id in range(
            self._vertices.last_batch + 1, self._follows.last_batch + 1
        ):
            with temporary_tables():
                self._vertices.append(batch_id, self._recounted(batch_id))

    def _recounted(self, batch_id: int) -> DataFrame:
        edge_table = self._follows.pairs
        changed_edges_df = edge_table.of(batch_id)
        buckets = edge_table.buckets_of(batch_id)
        prior_edges_df = edge_table.within(buckets, before=batch_id)
        # Both strategies give the same counts, so choose one from a single representative bucket.
        sample_df = edge_table.within(buckets[len(buckets) // 2 :][:1])
        if is_small_change(
            sample_df.filter(f"batch < {batch_id}"),
            sample_df.filter(f"batch = {batch_id}"),
        ):
            prior_edges_df = touching(
                prior_edges_df.select("batch", *_PAIR, "live"), changed_edges_df, _PAIR
            )
        deltas_df = materialize(
            compute_vertex_changes(prior_edges_df, changed_edges_df, version="batch")
        )
        existing_df = self._vertices.read(before=batch_id).join(
            deltas_df, "vertex", "left_semi"
        )
        prior_counts_df = get_latest_records(existing_df, ["vertex"]).drop(
            "gained", "lost"
        )
        return deltas_df.join(prior_counts_df, "vertex", "left").withColumns(
            {
                "degree": F.expr("zeroifnull(degree) + degree_change"),
                "triangles": F.expr("zeroifnull(triangles) + gained - lost"),
            }
        )
