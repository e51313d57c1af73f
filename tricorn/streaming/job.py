"""Base class for streaming jobs: startup, recovery and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tricorn.plans.scratch import temporary_tables


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and result tables under one ``folder``.

    Restarting a job on the same folder resumes from its checkpoint. Spark replays an uncommitted
    batch with the same batch ID, which ``apply`` uses to key its writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs as a streaming plan, in update mode."""
        return stream

    def rejects(self, stream: DataFrame) -> DataFrame | None:
        """Return rows to append to the ``<folder>/quarantine`` Parquet table, or None if unused."""
        return None

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger, such as ``processingTime="1 minute"``."""
        writers = {
            "batches": self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run)
        }
        if (rejected := self.rejects(stream)) is not None:
            writer = rejected.writeStream.format("parquet")
            writers["quarantine"] = writer.option("path", f"{self.folder}/quarantine")
        return [
            (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in writers.items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _run(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.apply(batch_df, batch_id)
