"""Replay a stored table through an incremental or streaming job, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.plans.scratch import new_scratch_path
from tricorn.streaming.job import StreamJob


def split_by_hash(df: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches by row hash, for tables with no arrival order."""
    batch_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.filter(batch_col == batch_id) for batch_id in range(num_batches)]


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized batches, ordered by ``timestamp_col``."""
    epoch_seconds = F.zeroifnull(F.unix_seconds(F.col(timestamp_col).cast("timestamp")))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(epoch_seconds.alias("time")).approxQuantile(
        "time", probabilities, 0.01
    )
    batch_col = sum(
        ((epoch_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.filter(batch_col == batch_id) for batch_id in range(num_batches)]


def replay(
    job_factory: Callable[[SparkSession, str], StreamJob], batches: Sequence[DataFrame]
) -> DataFrame:
    """Land each batch, restart the job on the same state to process it, and return the result."""
    spark = batches[0].sparkSession
    landing_path = new_scratch_path(spark, "landing")
    state_path = new_scratch_path(spark, "state")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_path)
        job_factory(spark, state_path).catch_up(
            spark.readStream.schema(batch_df.schema).parquet(landing_path)
        )
    return job_factory(spark, state_path).result()
