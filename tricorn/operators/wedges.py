"""Wedges ordered by vertex id, matching the definition used by the stored pair files.

A *wedge* ``(apex, u, v)`` is two forward neighbours ``u < v`` of ``apex``. It is *closed* when
``(u, v)`` is an edge. Without self-loops each triangle is exactly one closed wedge, whose apex is
its smallest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import sorted_triangles
from tricorn.plans.ordering import find_transitions
from tricorn.plans.tiles import generate_tiled_pairs


def wedges(edges: DataFrame) -> DataFrame:
    """Generate all open and closed wedges from materialized, distinct, canonical ``edges``.

    A vertex with ``d`` forward neighbours has ``d(d-1)/2`` wedges. They are generated in parallel,
    but on a skewed graph check ``forecast_wedge_load`` and consider ``relabel_by_degree`` first.
    """
    return generate_tiled_pairs(
        edges.selectExpr("u AS apex", "v AS neighbor"), "apex", "neighbor"
    )


def consecutive_wedges(edges: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Pair each forward neighbour with the previous one, if the two differ.

    ``edges`` must be canonical and may contain duplicates. Each vertex's rows are sorted by
    ``order_by``, nulls first, and then by neighbour. Returns at most one wedge per input row.
    """
    transitions = find_transitions(edges, "v", order_by, keys=["u"])
    return transitions.select(F.col("u").alias("apex"), *ordered_pair("previous", "v"))


def filter_closed_wedges(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``candidates`` whose ``(u, v)`` is an edge. Duplicate edges cause no fan-out."""
    closed_wedges = candidates.join(
        edges.select("u", "v").distinct(), ["u", "v"], "left_semi"
    )
    return closed_wedges.select(*candidates.columns)


def find_closed_wedges(graph: Graph) -> DataFrame:
    """Return all closed wedges of a graph without enumerating the open ones."""
    return sorted_triangles(graph).withColumnsRenamed({"a": "apex", "b": "u", "c": "v"})


def find_closing_edges(graph: Graph) -> DataFrame:
    """Return ``(u, v, wedges)`` per wedge-closing edge. ``wedges`` sums to the triangle count."""
    return find_closed_wedges(graph).groupBy("u", "v").agg(F.count("*").alias("wedges"))
