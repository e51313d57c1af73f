"""Skew-aware hash bucketing for joins in which one row carries many join keys.

A regular join shuffles a row once per key. Here it is shuffled once per bucket that contains any
of its keys, and is exploded only after the shuffle. A bucket may span several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Buckets:
    """Hashes keys into ``count`` buckets and allocates tasks in proportion to bucket load.

    ``key_loads`` has the key columns followed by each key's load. A bucket with a hot key spans
    many tasks, and there are at most twice as many tasks as buckets. Only one row per bucket is
    collected and broadcast.
    """

    def __init__(self, key_loads: DataFrame, count: int):
        spark = key_loads.sparkSession
        self._count = count
        *keys, load_col = key_loads.columns
        bucket_totals = (
            key_loads.groupBy(self.of(*keys).alias("bucket")).sum(load_col).toArrow()
        )
        loads = bucket_totals[1].to_numpy()
        num_tasks = np.maximum(loads / max(loads.sum(), 1) * self._count, 1).astype(
            np.int32
        )
        offsets = num_tasks.cumsum(dtype=np.int32) - num_tasks
        self._tasks = max(int(num_tasks.sum()), 1)
        self._ranges = spark.createDataFrame(
            pa.table(
                {
                    "bucket": bucket_totals["bucket"],
                    "_first": offsets,
                    "_shares": num_tasks,
                }
            )
        )

    def of(self, *keys: Column | str) -> Column:
        """Return the bucket id for the given key columns."""
        return F.pmod(F.xxhash64(*keys), self._count).cast("int")

    def deal(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Shuffle each row to one ``task`` of its ``bucket``, chosen by hashing ``hash_cols``."""
        return self._send(df, F.col("_first") + F.pmod(F.hash(*hash_cols), "_shares"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``task`` of its ``bucket``.

        The result is co-partitioned with the output of ``deal``, so joining them on ``task`` and
        any additional keys needs no further shuffle.
        """
        return self._send(df, F.expr("explode(sequence(_first, _first + _shares - 1))"))

    def _send(self, df: DataFrame, task: Column) -> DataFrame:
        joined = df.join(F.broadcast(self._ranges), "bucket")
        return joined.select(*df.columns, task.alias("task")).repartitionById(
            self._tasks, "task"
        )
