"""Build and aggregate tagged pairs, which hold edges and wedges in a single table.

Pairs are stored as ``(key, value)`` records, and keys are compared as exact strings. Value 0 marks
the key as an edge; any other value represents one wedge with those endpoints. All grouping here
uses map-side aggregation, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.functions.text import parse_pair_key

# Record type tags in the pair format.
EDGE_TAG = 0
WEDGE_TAG = 1


def build_tagged_pairs(edges: DataFrame, wedges: DataFrame) -> DataFrame:
    """Union ``edges`` and ``wedges`` as ``(u, v, tag)``, preserving duplicates."""
    return edges.selectExpr("u", "v", f"bigint({EDGE_TAG}) AS tag").unionByName(
        wedges.selectExpr("u", "v", f"bigint({WEDGE_TAG}) AS tag")
    )


def pair_support(
    records: DataFrame, keys: Sequence[str] = ("key",), tag_col: str = "value"
) -> DataFrame:
    """Return an edge flag and wedge count for each pair as ``(keys..., has_edge, wedges)``."""
    return records.groupBy(*keys).agg(
        F.bool_or(F.col(tag_col) == EDGE_TAG).alias("has_edge"),
        F.count_if(F.col(tag_col) != EDGE_TAG).alias("wedges"),
    )


def closed_pairs(support: DataFrame) -> DataFrame:
    """Filter ``pair_support`` output to edges that close at least one wedge."""
    return support.filter("has_edge AND wedges > 0").drop("has_edge")


def aggregate_closed_pairs(closed_pairs: DataFrame) -> DataFrame:
    """Return the closed wedge and pair counts as a single ``(triangles, closed_pairs)`` row."""
    return closed_pairs.agg(
        total("wedges").alias("triangles"), F.count("*").alias("closed_pairs")
    )


def partial_counts(closed_pairs: DataFrame, buckets: int = 1) -> DataFrame:
    """Compute ``aggregate_closed_pairs`` totals per bucket as ``(key, triangles, closed_pairs)``.

    A pair's bucket is the first id in its string key modulo ``buckets``, or 0 if the key has no
    such id. Buckets without closed pairs are omitted.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be at least 1, not {buckets}")
    first_id, _ = parse_pair_key("key")
    bucket = (
        F.lit(0) if buckets == 1 else F.zeroifnull(F.pmod(first_id, F.lit(buckets)))
    )
    return closed_pairs.groupBy(bucket.cast("string").alias("key")).agg(
        F.sum("wedges").alias("triangles"), F.count("*").alias("closed_pairs")
    )


def sum_by_key(records: DataFrame) -> DataFrame:
    """Return ``(key, total)``. Sums are exact in any row order, and null on 64-bit overflow."""
    decimal_sum = F.sum(F.col("value").cast("decimal(38, 0)"))
    return records.groupBy("key").agg(decimal_sum.try_cast("bigint").alias("total"))
