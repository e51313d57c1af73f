"""Append-only Parquet tables for incremental and streaming jobs, with one partition per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tricorn.sources.folders import (
    SUCCESS_MARKER_OPTION,
    list_completed_subfolders,
    is_write_complete,
    archive_folder,
)

# Number of vertex hash buckets used to partition stored edges. Existing tables depend on it.
BUCKETS = 16


class BatchTable:
    """A Parquet table partitioned by ``batch``, then by any additional ``partition`` columns.

    The table is append-only, supports a single writer, and works with any Parquet reader. A batch
    is committed once Spark writes its success marker, so a crash leaves earlier batches readable.

    Unless ``rebalance`` is false, each batch is shuffled to reduce the file count per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Sequence[str] = (),
        *,
        rebalance: bool = True,
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._partition = list(partition)
        self._rebalance = rebalance

    @property
    def batches(self) -> list[int]:
        """The committed batch IDs, in ascending order."""
        partitions = (
            name.partition("=")
            for name in list_completed_subfolders(self._spark, self.path)
        )
        return sorted(
            int(batch_id) for column, _, batch_id in partitions if column == "batch"
        )

    @property
    def last_batch(self) -> int:
        """The latest committed batch ID, or -1 if there is none."""
        return max(self.batches, default=-1)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return is_write_complete(self._spark, self.folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as ``batch_id`` unless already committed, so replays are idempotent."""
        if self.has(batch_id):
            return
        archive_folder(self._spark, self.folder(batch_id))
        df = df.to(self._schema)
        if self._partition and self._rebalance:
            df = df.hint("rebalance", *self._partition)
        writer = df.write.partitionBy(self._partition).option(
            SUCCESS_MARKER_OPTION, True
        )
        writer.parquet(self.folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``, with ``batch`` as first column."""
        return self._read(
            [batch for batch in self.batches if before is None or batch < before]
        )

    def of(self, batch_id: int) -> DataFrame:
        """Read a single batch, returning an empty DataFrame if it is not committed."""
        return self._read([batch_id] if self.has(batch_id) else []).drop("batch")

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType([*StructType().add("batch", "long"), *self._schema])
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*map(self.folder, batch_ids))
            if batch_ids
            else self._spark.range(0)
        )
        return df.to(schema)


class EdgeTable:
    """A ``BatchTable`` that stores each edge in the hash buckets of both its endpoints.

    All edges incident to a vertex share a bucket, so a small batch can prune unrelated buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, ends: Sequence[str] = "uv"
    ):
        # With so few buckets, one file per task and bucket is cheaper than shuffling both copies.
        self.table = BatchTable(
            spark, path, f"{schema}, bucket int", ["bucket"], rebalance=False
        )
        self._ends = list(ends)

    def append(self, batch_id: int, edges: DataFrame) -> None:
        self.table.append(batch_id, edges.withColumn("bucket", self._each_bucket()))

    def read(self) -> DataFrame:
        """Read all rows, deduplicated across buckets."""
        return self._once(self.table.read(), range(BUCKETS))

    def of(self, batch_id: int) -> DataFrame:
        """Read a single batch, deduplicated across buckets."""
        return self._once(self.table.of(batch_id), range(BUCKETS))

    def around(self, edges: DataFrame, before: int | None = None) -> DataFrame:
        """Read every bucket that holds an endpoint of ``edges``, deduplicated across buckets."""
        buckets = [
            bucket
            for (bucket,) in edges.select(self._each_bucket()).distinct().collect()
        ]
        return self._once(self.table.read(before), buckets)

    def within(self, buckets: Sequence[int], before: int | None = None) -> DataFrame:
        """Read the rows with an endpoint in any of ``buckets``, deduplicated across buckets."""
        return self._once(self.table.read(before), buckets)

    def buckets_of(self, batch_id: int) -> list[int]:
        """Return the buckets a batch wrote to, in ascending order of rows added."""
        counts = self.table.of(batch_id).groupBy("bucket").count().collect()
        return [bucket for bucket, _ in sorted(counts, key=lambda row: row[::-1])]

    def _once(self, df: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Keep one copy of each row in ``buckets``, preferring its first endpoint's bucket."""
        bucket = F.col("bucket")
        first_bucket = _vertex_bucket(self._ends[0])
        selected = list(buckets)
        return df.filter(
            bucket.isin(selected)
            & ((bucket == first_bucket) | ~first_bucket.isin(selected))
        ).drop("bucket")

    def _each_bucket(self) -> Column:
        return F.explode(F.array_distinct(F.array(*map(_vertex_bucket, self._ends))))


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``batch`` for each key."""
    value_cols = [name for name in df.columns if name not in (*keys, "batch")]
    return df.groupBy(*keys).agg(
        *[F.max_by(name, "batch").alias(name) for name in value_cols]
    )


def _vertex_bucket(vertex: str) -> Column:
    return F.pmod(F.hash(F.col(vertex).cast("bigint")), BUCKETS)
