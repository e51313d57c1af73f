"""Per-vertex triangle counts over a stream of follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.follow_tables import VertexTriangleTable
from tricorn.streaming.job import StreamJob


class LiveVertexTriangles(StreamJob):
    """Maintains ``(vertex, degree, triangles)`` for vertices in at least one triangle.

    ``follows`` is the initial graph and is ignored on restart. There is no cutoff for late events.
    """

    def __init__(self, spark: SparkSession, folder: str, follows: DataFrame):
        super().__init__(spark, folder)
        self._table = VertexTriangleTable(spark, folder)
        self._table.load(follows)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The table skips already processed events, so replayed batches need no extra check.
        self._table.apply(batch_df)

    def result(self) -> DataFrame:
        return self._table.in_triangles()
