"""Tie strength, measured by the number of triangles containing each edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, safe_divide
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import edge_support, supported_edges
from tricorn.plans.ordering import with_row_number
from tricorn.plans.scratch import materialize


def tie_strength(graph: Graph) -> DataFrame:
    """Return ``(u, v, support, overlap)``, with the Jaccard overlap of the endpoints' other neighbours."""
    edges = graph.attach(edge_support(graph), graph.degrees, "u", "v")
    union_size = F.expr("degree_u + degree_v - 2 - support")
    return edges.select(
        "u", "v", "support", safe_divide("support", union_size).alias("overlap")
    )


def extract_backbone(graph: Graph) -> DataFrame:
    """Return the edges that rank in either endpoint's top ``ceil(sqrt(degree))`` by support.

    Ties are broken by the smaller id, and edges in no triangle are never selected. Sparsifying per
    vertex preserves small communities that a global threshold would remove.
    """
    edges = symmetrize_edges(materialize(supported_edges(graph)))
    ranked = with_row_number(
        edges, [F.desc("support"), "neighbor"], "place", ["vertex"], graph.hubs
    )
    return (
        graph.attach(ranked, graph.degrees, "vertex")
        .filter("place <= ceil(sqrt(degree_vertex))")
        .groupBy(*ordered_pair("vertex", "neighbor"), "support")
        .agg((F.count("*") == 2).alias("picked_by_both"))
    )
