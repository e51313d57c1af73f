"""Forecast the number of wedges to store, and relabel vertices to reduce it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, pair_count, total
from tricorn.operators.graph import Graph
from tricorn.plans.ordering import with_row_number


def forecast_wedge_load(graph: Graph) -> DataFrame:
    """Return the wedge count and top contributing vertex for the ``id`` and ``degree`` orderings.

    Only degrees are needed, so this is cheap even when there are too many wedges to materialize.
    """

    def forecast(ordering: str, apexes: DataFrame) -> DataFrame:
        wedge_counts = (
            apexes.selectExpr("apex", "1 AS later")
            .unionByName(graph.degrees.selectExpr("vertex AS apex", "0 AS later"))
            .groupBy("apex")
            .agg(F.sum("later").alias("later"))
            .select("apex", pair_count("later").alias("load"))
        )
        summary = wedge_counts.agg(
            total("load").alias("wedges"),
            F.zeroifnull(F.max("load")).alias("heaviest_wedges"),
            F.expr("min_by(apex, (-load, apex)) AS heaviest_vertex"),
        )
        return summary.selectExpr(
            f"'{ordering}' AS ordering",
            "wedges",
            f"wedges + {graph.edge_count} AS pair_records",
            "heaviest_vertex",
            "heaviest_wedges",
        )

    by_id = forecast("id", graph.edges.selectExpr("u AS apex"))
    return by_id.unionByName(
        forecast("degree", graph.oriented().selectExpr("low AS apex"))
    )


def rank_by_degree(graph: Graph) -> DataFrame:
    """Return ``(old_id, new_id)``, numbering vertices from 0 by ascending degree, then old id."""
    ranked = with_row_number(graph.degrees, ["degree", "vertex"], "place")
    return ranked.selectExpr("vertex AS old_id", "place - 1 AS new_id")


def relabel(graph: Graph, id_mapping: DataFrame) -> DataFrame:
    """Apply a materialized ``id_mapping``, returning edges ``(u, v, old_u, old_v)`` with ``u < v``."""
    mapped_edges = graph.attach(
        graph.edges, id_mapping.withColumnRenamed("old_id", "vertex"), "u", "v"
    )
    return mapped_edges.select(
        *ordered_pair("new_id_u", "new_id_v"),
        F.expr("if(new_id_u < new_id_v, u, v) AS old_u"),
        F.expr("if(new_id_u < new_id_v, v, u) AS old_v"),
    )
