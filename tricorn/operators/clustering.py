"""Clustering metrics per vertex, per degree and for the whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import (
    clustering_coefficient,
    pair_count,
    safe_divide,
    total,
)
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import corners, triangles, vertex_triangles
from tricorn.plans.ordering import top_n
from tricorn.plans.scratch import store
from tricorn.plans.summaries import union_by_name


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``(vertex, degree, triangles, clustering)`` for every vertex."""
    return vertex_triangles(graph).withColumn("clustering", clustering_coefficient())


def global_clustering(graph: Graph) -> DataFrame:
    """Return one row with average clustering and transitivity (the fraction of closed wedges)."""
    totals = local_clustering(graph).agg(
        F.count("*").alias("vertices"),
        total("triangles").alias("corners"),
        total(pair_count("degree")).alias("neighbor_pairs"),
        F.zeroifnull(F.avg("clustering")).alias("average_clustering"),
    )
    return totals.select(
        "vertices",
        F.expr("corners div 3 AS triangles"),
        "neighbor_pairs",
        safe_divide("corners", "neighbor_pairs").alias("transitivity"),
        "average_clustering",
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Aggregate vertex counts, triangle counts and average clustering by degree."""
    return (
        local_clustering(graph)
        .groupBy("degree")
        .agg(
            F.count("*").alias("vertices"),
            F.count_if(F.col("triangles") > 0).alias("vertices_in_triangles"),
            F.sum("triangles").alias("triangle_corners"),
            F.avg("clustering").alias("average_clustering"),
        )
    )


def top_triangle_vertices(graph: Graph, limit: int = 100) -> DataFrame:
    """Return the top vertices by triangle count, with their share of all triangles.

    Ties are broken by vertex id.
    """
    counts = store(
        vertex_triangles(graph).filter("triangles > 0"), corners=total("triangles")
    )
    share = safe_divide("triangles", F.lit(counts.metrics["corners"] // 3))
    top_vertices = top_n(counts.rows, [F.desc("triangles"), "vertex"], limit)
    return top_vertices.withColumn("triangle_share", share)


def ego_networks(graph: Graph) -> DataFrame:
    """Return the size, inner and boundary edge counts, and conductance of each ego network.

    Neighbourhoods are never enumerated. The inner edge count is the vertex's degree plus its
    triangle count, and the rest of the members' total degree comes from boundary edges. Low
    conductance indicates a community centre.
    """
    neighbors = graph.oriented().selectExpr(
        "stack(2, low, degree_high, high, degree_low) AS (vertex, neighbor_degree)"
    )
    triangle_corners = corners(triangles(graph)).select("vertex")
    ego_stats = (
        union_by_name(neighbors, triangle_corners)
        .groupBy("vertex")
        .agg(
            F.expr("count(neighbor_degree) + 1 AS members"),
            F.expr("count(*) AS inner_edges"),
            F.expr("count(neighbor_degree) + sum(neighbor_degree) AS volume"),
        )
        .withColumn("boundary_edges", F.expr("volume - 2 * inner_edges"))
    )
    min_volume = F.expr(f"least(volume, {2 * graph.edge_count} - volume)")
    conductance = F.try_divide("boundary_edges", min_volume)
    return ego_stats.withColumn("conductance", conductance).drop("volume")


def density_outliers(graph: Graph) -> DataFrame:
    """Score how far each vertex's ego network deviates from the expected density for its degree.

    Ego network edge counts tend to follow a power law in the degree, fitted here by log-log least
    squares. Near-stars and near-cliques score far above 1 (Akoglu, McGlohon and Faloutsos,
    "OddBall", 2010).
    """
    ego_stats = store(
        vertex_triangles(graph).selectExpr(
            "vertex", "degree", "degree + triangles AS ego_edges"
        ),
        slope=F.expr(
            "if(min(degree) < max(degree), regr_slope(ln(ego_edges), ln(degree)), 0)"
        ),
        mean_x=F.expr("zeroifnull(avg(ln(degree)))"),
        mean_y=F.expr("zeroifnull(avg(ln(ego_edges)))"),
    )
    fit = ego_stats.metrics
    expected_edges = F.exp(
        (F.ln("degree") - fit["mean_x"]) * fit["slope"] + fit["mean_y"]
    )
    return ego_stats.rows.withColumn("expected_edges", expected_edges).selectExpr(
        "*",
        "greatest(ego_edges, expected_edges) / least(ego_edges, expected_edges) AS score",
    )
