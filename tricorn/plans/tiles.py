"""Tiled pair generation for outputs that require every pair within a group.

Stored wedges and co-purchase edges are inherently quadratic in group size. This module is not used
to count or list triangles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import HotKeys, lookup_join
from tricorn.session import SHUFFLE_PARTITIONS, TILE_WIDTH


def replicate_to_tiles(
    df: DataFrame, group_cols: Sequence[str], member_col: str, width: int
) -> DataFrame:
    """Replicate rows to ``(low, high)`` tiles so that every pair of group members shares a tile.

    ``df`` is scanned twice. A group with more than ``width`` rows is hashed into blocks of roughly
    that size, identified by the ``block`` column. Each block and each pair of blocks forms a tile
    that can be processed independently, so no task has to hold an entire large group.
    """
    return assign_tiles(df, find_large_groups(df, group_cols, width), member_col, width)


def find_large_groups(
    df: DataFrame, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Materialize ``(*group_cols, count)`` for groups with more than ``width`` rows."""
    return materialize(df.groupBy(*group_cols).count().filter(F.col("count") > width))


def assign_tiles(
    df: DataFrame, large_groups: DataFrame, member_col: str, width: int
) -> DataFrame:
    """Replicate rows to tiles using a precomputed ``find_large_groups`` result.

    Use this instead of ``replicate_to_tiles`` when several tables must be tiled the same way.
    """
    return (
        lookup_join(df, large_groups, large_groups.columns[:-1], HotKeys(large_groups))
        .selectExpr(*df.columns, f"coalesce(ceil(count / {width}), 1) AS blocks")
        .selectExpr(
            *df.columns,
            f"pmod(xxhash64({member_col}), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("other")
    )


def generate_tiled_pairs(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Generate ``(group_col, u, v)`` with ``u < v`` for every pair of members in each group.

    ``df`` must be deduplicated.
    """
    spark = df.sparkSession
    tiles = (
        replicate_to_tiles(
            df.select(group_col, member_col),
            [group_col],
            member_col,
            TILE_WIDTH.get(spark),
        )
        # A fixed partition count stops Spark coalescing small inputs that produce large outputs.
        .repartition(SHUFFLE_PARTITIONS.get(spark), group_col, "low", "high")
        .groupBy(group_col, "low", "high")
        .agg(
            F.expr(f"collect_list({member_col}) FILTER (WHERE block = low) AS across"),
            F.expr(f"collect_list({member_col}) FILTER (WHERE block > low) AS down"),
        )
    )
    other_members_expr = "if(low < high, down, slice(across, i + 2, size(across)))"
    return (
        tiles.selectExpr("*", "posexplode(across) AS (i, x)")
        .selectExpr(group_col, "x", f"explode({other_members_expr}) AS y")
        .select(group_col, *ordered_pair("x", "y"))
    )
