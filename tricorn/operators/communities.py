"""Community detection based on path and triangle connectivity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.operators.components import component_groups, connected_components
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import (
    corners,
    edge_support,
    triangles,
    vertex_triangles,
)
from tricorn.plans.scratch import materialize, store
from tricorn.plans.skew import lookup_join
from tricorn.plans.summaries import union_by_name


def component_triangles(graph: Graph) -> DataFrame:
    """Return ``(component, vertices, edges, triangles)`` for each connected component."""
    return (
        vertex_triangles(graph)
        .join(connected_components(graph.edges), "vertex")
        .groupBy("component")
        .agg(
            F.count("*").alias("vertices"),
            F.expr("sum(degree) div 2 AS edges"),
            F.expr("sum(triangles) div 3 AS triangles"),
        )
    )


def find_triangle_communities(graph: Graph) -> DataFrame:
    """Return ``(community_u, community_v, vertex, triangles)`` for triangle-connected communities.

    A community is a set of triangles connected by shared edges, identified by its smallest edge.
    Triangles are never compared pairwise: each links its own three edges, and the connected
    components of those links are the communities.
    """
    graph = graph.with_edge_ids()
    triangle_edges = materialize(triangles(graph).select("ab", "ac", "bc"))
    components = component_groups(
        triangle_edges.selectExpr("ab AS u", "explode(array(ac, bc)) AS v")
    )
    support = (
        triangle_edges.selectExpr("explode(array(ab, ac, bc)) AS label")
        .groupBy("label")
        .count()
    )
    edges = materialize(
        graph.edges.join(components.toDF("label", "community"), "label").join(
            support, "label"
        )
    )
    community_ids = materialize(
        edges.groupBy("community").agg(F.min(F.struct("u", "v")).alias("name"))
    )
    # Halve the sum: each triangle at a vertex counts towards the support of two incident edges.
    members = (
        edges.withColumn("vertex", F.explode(F.array("u", "v")))
        .groupBy("community", "vertex")
        .agg(F.expr("sum(count) div 2 AS triangles"))
    )
    return lookup_join(members, community_ids, ["community"]).selectExpr(
        "name.u AS community_u", "name.v AS community_v", "vertex", "triangles"
    )


def structural_clusters(
    graph: Graph, min_similarity: Fraction = Fraction(1, 2), min_neighbors: int = 3
) -> DataFrame:
    """Return ``(vertex, role, cluster_id)`` from structural clustering (Xu et al., "SCAN", 2007).

    Two adjacent vertices are similar if the cosine similarity of their closed neighbourhoods is at
    least ``min_similarity``. A *core* has at least ``min_neighbors`` similar neighbours, and similar
    cores form a cluster identified by its smallest core. A *border* gets the smallest cluster id
    among its similar cores. Any other vertex is a *bridge* if it is adjacent to multiple clusters,
    and an *outlier* otherwise.
    """

    def build_similarity_predicate(size_u: str, size_v: str) -> str:
        # Square both sides to keep the comparison in integer arithmetic.
        overlap, u, v = (
            f"cast({expr} AS decimal(15))" for expr in ("support + 2", size_u, size_v)
        )
        return f"""{min_similarity.denominator**2} * ({overlap} * {overlap})
                   >= {min_similarity.numerator**2} * ({u} * {v})"""

    # The overlap is a lower bound on v's neighbourhood size, so most edges are pruned using u alone.
    candidate_edges = graph.attach(edge_support(graph), graph.degrees, "u").filter(
        build_similarity_predicate("degree_u + 1", "support + 2")
    )
    similar_edges = materialize(
        graph.attach(candidate_edges, graph.degrees, "v")
        .filter(build_similarity_predicate("degree_u + 1", "degree_v + 1"))
        .select("u", "v")
    )
    cores = materialize(
        symmetrize_edges(similar_edges)
        .groupBy("vertex")
        .count()
        .filter(F.col("count") >= min_neighbors)
    )
    core_edges = graph.attach(similar_edges, cores, "u", "v").dropna().select("u", "v")
    edges_with_loops = materialize(
        core_edges.unionByName(cores.selectExpr("vertex AS u", "vertex AS v"))
    )
    clusters = materialize(
        connected_components(edges_with_loops).toDF("vertex", "cluster")
    )

    def get_neighbor_clusters(edges: DataFrame, members: DataFrame) -> DataFrame:
        neighbors = graph.attach(
            symmetrize_edges(edges), members.select("vertex", "cluster"), "neighbor"
        )
        return neighbors.selectExpr("vertex", "cluster_neighbor AS nearby").dropna()

    members = materialize(
        union_by_name(clusters, get_neighbor_clusters(similar_edges, clusters))
        .groupBy("vertex")
        .agg(
            F.expr("coalesce(min(cluster), min(nearby)) AS cluster"),
            F.expr("count(cluster) > 0 AS is_core"),
        )
    )
    role_sql = """CASE WHEN bool_or(is_core) THEN 'core'
                   WHEN count(cluster) > 0 THEN 'border'
                   WHEN min(nearby) < max(nearby) THEN 'bridge'
                   ELSE 'outlier' END"""
    return (
        union_by_name(
            graph.degrees.select("vertex"),
            members,
            get_neighbor_clusters(graph.edges, members),
        )
        .groupBy("vertex")
        .agg(F.expr(role_sql).alias("role"), F.min("cluster").alias("cluster_id"))
    )


def densest_subgraph(graph: Graph, factor: Fraction = Fraction(33, 10)) -> DataFrame:
    """Return ``(vertex, triangles, density)`` for an approximate densest subgraph.

    Density is triangles per vertex, and the result has at least ``1 / factor`` of the optimum. Each
    peeling iteration keeps the vertices whose triangle count exceeds ``factor`` times the current
    density, at most ``3 / factor`` of them. The densest set across all iterations is returned
    (Tsourakakis, "The K-clique Densest Subgraph Problem", 2015).
    """
    if factor <= 3:
        raise ValueError(f"factor must exceed 3, not {factor}")
    members = graph.degrees
    active_triangles = store(triangles(graph).select("a", "b", "c"))
    best_subgraph = members.selectExpr("vertex", "0L AS triangles").filter("false")
    best_density = Fraction()
    while active_triangles.count:
        counts = store(
            union_by_name(
                members.select("vertex"),
                corners(active_triangles.rows).withColumn("hit", F.lit(1)),
            )
            .groupBy("vertex")
            .agg(total("hit").alias("triangles"))
        )
        density = Fraction(active_triangles.count, counts.count)
        if density > best_density:
            best_subgraph, best_density = counts.rows, density
        members = materialize(
            counts.rows.filter(F.col("triangles") > math.floor(factor * density))
        )
        remaining = active_triangles.rows
        # Join on the lowest corner first: it is most often pruned, so few rows reach later joins.
        for corner in "abc":
            remaining = (
                graph.attach(remaining, members, corner).dropna().select("a", "b", "c")
            )
        previous = active_triangles
        active_triangles = store(remaining)
        previous.release()
    return best_subgraph.withColumn("density", F.lit(float(best_density)))
