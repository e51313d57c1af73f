"""Helpers for single-row reports and fixed-size count summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_counts_row(spark: SparkSession, **counts: int) -> DataFrame:
    """Create a single-row DataFrame with one ``bigint`` column per count."""
    columns = [f"bigint({count:d}) AS {name}" for name, count in counts.items()]
    return spark.range(0, 1, numPartitions=1).selectExpr(*columns)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces several outer joins with one pre-aggregated shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with different columns into a single row."""
    combined = union_by_name(*dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def count_by_class(
    df: DataFrame, class_col: str, classes: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows for each of ``classes`` as ``(class_col, count_col)``, with 0 for absent ones."""
    counts = df.agg(
        *[F.count_if(F.col(class_col) == label).alias(label) for label in classes]
    )
    return counts.unpivot([], list(classes), class_col, count_col)
