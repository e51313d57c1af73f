"""Streams of ``(file_name, line)`` rows, aggregated in Spark's state store.

Each micro-batch contains only the updated keys and their new totals. There is no watermark, since a
duplicate must update its key however late it arrives. Malformed lines go to the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.operators.edges import canonicalize_edges
from tricorn.operators.pairs import closed_pairs, pair_support
from tricorn.operators.parsing import (
    bad_lines,
    classify_edge_lines,
    classify_keyed_lines,
    parse_edges,
    parse_keyed_values,
)
from tricorn.sources.batches import BatchTable, get_latest_records
from tricorn.streaming.job import StreamJob


class _UpsertJob(StreamJob):
    """Upserts streaming aggregation output into a table, resolving to the latest row per key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str]):
        super().__init__(spark, folder)
        self._table = BatchTable(spark, f"{folder}/table", schema)
        self._keys = keys

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.has(batch_id):
            self._table.append(batch_id, batch_df)
        else:
            # Spark commits its state store only if the batch is evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return get_latest_records(self._table.read(), self._keys)


class EdgeIngest(_UpsertJob):
    """Aggregates edge lines into ``(u, v, occurrences)``, one row per undirected edge."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, "u bigint, v bigint, occurrences bigint", ["u", "v"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        edges = canonicalize_edges(parse_edges(stream, strict=False))
        return edges.groupBy("u", "v").agg(F.count("*").alias("occurrences"))

    def rejects(self, stream: DataFrame) -> DataFrame:
        return bad_lines(classify_edge_lines(stream)).select(*stream.columns)


class ClosedPairStream(_UpsertJob):
    """Aggregates tagged pairs into ``(pair, wedges)``. Edges and wedges may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "pair string, wedges bigint", ["pair"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        support = pair_support(parse_keyed_values(stream, strict=False))
        return closed_pairs(support).withColumnRenamed("key", "pair")

    def rejects(self, stream: DataFrame) -> DataFrame:
        return bad_lines(classify_keyed_lines(stream)).select(*stream.columns)
