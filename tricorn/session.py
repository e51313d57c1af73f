"""Recommended Spark session configuration and library-specific tuning settings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Edge rows are small but expensive to process, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state holds a row per distinct edge, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column slows the planning of iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, ``spark-submit`` determines it. Results are the same on any session.
    """
    builder = SparkSession.builder.appName("tricorn")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@dataclass(frozen=True)
class Setting:
    """An integer session setting that affects how work is partitioned, but never the results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Skew threshold: keys with more rows than this are split across tasks in joins and windows.
HOT_KEY_ROWS = Setting("spark.tricorn.hotKeyRows", 50_000)

# For groups with more members than this, pairs are generated in tiles of about this width.
TILE_WIDTH = Setting("spark.tricorn.tileWidth", 256)

# Approximate number of rows an Arrow task holds in memory at once.
BLOCK_ROWS = Setting("spark.tricorn.blockRows", 2_000_000)

# Indexing an edge's endpoints uses a few hundred bytes of task memory, many times the row size.
_MAX_EDGES_PER_BLOCK = 500_000


def get_edges_per_block(spark: SparkSession) -> int:
    """Return the target number of edges (or other id rows) per in-memory graph in an Arrow task."""
    return min(BLOCK_ROWS.get(spark), _MAX_EDGES_PER_BLOCK)


def get_num_edge_blocks(spark: SparkSession, num_edges: int) -> int:
    """Return the block count for ``num_edges``, increased by up to 4x to avoid idle cores."""
    full_blocks = num_edges / get_edges_per_block(spark)
    return max(
        1,
        math.ceil(full_blocks),
        min(spark.sparkContext.defaultParallelism, int(4 * full_blocks)),
    )


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count for tasks holding ``num_rows`` in total, even if their input is small."""
    return max(SHUFFLE_PARTITIONS.get(spark), get_num_edge_blocks(spark, num_rows))
