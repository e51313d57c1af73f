"""Cleaning edges and building adjacency lists.

A *canonical* edge is ``(u, v)`` with ``u <= v``. The *forward neighbours* of ``u`` are the ``v``
endpoints of its canonical edges, so a self-loop makes a vertex its own forward neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair
from tricorn.plans.ordering import with_row_number

# Aggregates one edge's ``(src, dst)`` rows to the follower, or null if the follow is mutual.
SOLE_FOLLOWER_SQL = "if(min(src) = max(src), min(src), NULL)"


def canonicalize_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``(u, v, *keep)`` for rows with non-null endpoints, keeping duplicates and self-loops."""
    return df.dropna(subset=[src, dst]).select(*ordered_pair(src, dst), *keep)


def filter_ascending_edges(edges: DataFrame) -> DataFrame:
    """Keep the rows with ``u < v``. On canonical edges this removes exactly the self-loops."""
    return edges.filter("u < v")


def deduplicate_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct undirected edges per group as ``(u, v, *group_cols)``, keeping self-loops."""
    return canonicalize_edges(df, src, dst, group_cols).distinct()


def deduplicate_directed_edges(df: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` edges, dropping self-loops and rows with a null endpoint."""
    return df.filter("src <> dst").select("src", "dst").distinct()


def aggregate_follows_by_edge(follows: DataFrame) -> DataFrame:
    """Aggregate ``(src, dst, followed_at)`` rows by undirected edge.

    Each edge has its row count, whether the follow is mutual, and the earliest follow time.
    """
    return (
        canonicalize_edges(follows, keep=["src", "followed_at"])
        .groupBy("u", "v")
        .agg(
            F.count("*").alias("row_count"),
            (F.min("src") < F.max("src")).alias("mutual"),
            F.min("followed_at").alias("first_followed_at"),
        )
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, replacing ``(u, v)`` with ``(vertex, neighbor)``."""
    return edges.selectExpr(
        "stack(2, u, v, v, u) AS (vertex, neighbor)", "* EXCEPT (u, v)"
    )


def forward_adjacency(edges: DataFrame, page_size: int = 4096) -> DataFrame:
    """Return the forward neighbours of distinct canonical ``edges`` as ``(u, page, neighbors)``.

    Each list is sorted and split into pages numbered from 0, so row size is bounded at any degree.
    """
    return (
        with_row_number(edges.select("u", "v"), ["v"], "position", keys=["u"])
        .groupBy("u", F.expr(f"(position - 1) div {page_size} AS page"))
        .agg(F.sort_array(F.collect_list("v")).alias("neighbors"))
    )


def sorted_adjacency(edges: DataFrame, page_size: int = 4096) -> DataFrame:
    """Return ``(u, forward_degree, neighbors)``, with each list as a comma-separated string.

    Pages are sorted and formatted in parallel, then concatenated. The result still holds each full
    list in a single value, which Spark limits to 2 GB; ``forward_adjacency`` has no such limit.
    """
    return (
        forward_adjacency(edges, page_size)
        .selectExpr(
            "u", "page", "size(neighbors) AS size", "array_join(neighbors, ',') AS text"
        )
        .groupBy("u")
        .agg(
            F.sum("size").alias("forward_degree"),
            F.expr(
                "array_join(sort_array(collect_list((page, text))).text, ',') AS neighbors"
            ),
        )
    )
