"""Skew-tolerant window computations over groups of any size.

A window function processes each group in a single task. Here a hot group, or a whole table, is
range-partitioned first. Each partition is processed independently and then adjusted using a
summary of the preceding partitions. There is at most one summary row per shuffle partition plus one
per hot key, so the summaries are safe to broadcast. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tricorn.plans.scratch import materialize
from tricorn.plans.skew import HotKeys

Order = Sequence[Column | str]


def top_n(
    df: DataFrame, order_by: Order, limit: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a leading 1-based row number column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(output_col), "*")


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: Order,
    output_col: str,
    keys: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row."""

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def sum_by_range(skewed_df: DataFrame) -> DataFrame:
        partitioned_df = _with_range_partition_id(skewed_df, keys, order_by)
        preceding_window = _range_partition_window(keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = (
            partitioned_df.groupBy(*keys, "_slice")
            .agg(F.sum(value).alias("_offset"))
            .withColumn(
                "_offset", F.zeroifnull(F.sum("_offset").over(preceding_window))
            )
        )
        return partitioned_df.join(F.broadcast(offsets), [*keys, "_slice"]).select(
            *df.columns,
            (F.col("_offset") + running_sum(*keys, "_slice")).alias(output_col),
        )

    if not keys:
        return sum_by_range(df)
    if hot_keys is None:
        hot_keys = HotKeys.of(df, keys)
    if not hot_keys:
        return df.withColumn(output_col, running_sum(*keys))
    regular_df, hot_df = hot_keys.split(df, keys)
    return regular_df.withColumn(output_col, running_sum(*keys)).unionByName(
        sum_by_range(hot_df)
    )


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    keys: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, as a ``bigint``."""
    return with_running_total(df, F.lit(1), order_by, output_col, keys, hot_keys)


def find_transitions(
    df: DataFrame, column: str, order_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return ``(*keys, previous, column)`` wherever ``column`` differs from the previous row.

    ``column`` must be non-null. Each group is sorted by ``order_by``, nulls first, and then by
    ``column``.
    """
    order_by = [*order_by, column]
    df = df.select(*keys, *order_by)

    def lag_over(*partition_cols: str) -> Column:
        return F.lag(column).over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    def filter_changes(part: DataFrame, previous: Column) -> DataFrame:
        return part.select(*keys, previous.alias("previous"), column).filter(
            f"previous <> {column}"
        )

    hot_keys = HotKeys.of(df, keys)
    if not hot_keys:
        return filter_changes(df, lag_over(*keys))
    regular_df, hot_df = hot_keys.split(df, keys)
    # Deduplicate first: identical rows add no transitions and cannot be split across ranges.
    partitioned_df = _with_range_partition_id(hot_df.distinct(), keys, order_by)
    boundary_values = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.max_by(column, F.struct(*order_by)).alias("_carried"))
        .withColumn("_carried", F.lag("_carried").over(_range_partition_window(keys)))
    )
    joined = partitioned_df.join(F.broadcast(boundary_values), [*keys, "_slice"])
    return filter_changes(regular_df, lag_over(*keys)).unionByName(
        filter_changes(joined, F.coalesce(lag_over(*keys, "_slice"), "_carried"))
    )


def _with_range_partition_id(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``_slice``, a range partition id that increases with the sort order.

    Range bounds are sampled, so the result is materialized to keep the ids stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _range_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")
