"""Motif counting for directed triangles, four-cliques and four-cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import pair_count, total
from tricorn.operators.edges import SOLE_FOLLOWER_SQL
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import (
    intersect_with_neighbors,
    find_closed_fans,
    build_fans,
    triangles,
)
from tricorn.plans.summaries import count_by_class
from tricorn.session import get_num_partitions

# Closed triads in standard MAN notation: counts of mutual, asymmetric and null dyads, with a
# suffix for cyclic (C), transitive (T), down (D) or up (U).
CLOSED_TRIADS = ("030C", "030T", "120C", "120D", "120U", "210", "300")


def directed_triad_census(follows: DataFrame) -> DataFrame:
    """Count each closed triad type in ``(src, dst)`` edges, returning ``(pattern, triangles)``."""
    triads = triangles(
        Graph.from_rows(follows, label=F.expr(SOLE_FOLLOWER_SQL))
    ).selectExpr(
        "array_compact(array(ab, ac, bc)) AS followers",
        "CASE WHEN ab IS NULL THEN c WHEN ac IS NULL THEN b ELSE a END AS outsider",
    )
    patterns = triads.selectExpr("""CASE size(followers)
             WHEN 0 THEN '300'
             WHEN 1 THEN '210'
             WHEN 2 THEN CASE size(array_remove(followers, outsider))
                           WHEN 0 THEN '120D' WHEN 1 THEN '120C' ELSE '120U' END
             ELSE if(size(array_distinct(followers)) = 3, '030C', '030T')
           END AS pattern""")
    return count_by_class(patterns, "pattern", CLOSED_TRIADS, "triangles")


def count_four_cliques(graph: Graph) -> DataFrame:
    """Return a single row of ``(triangles, four_cliques)`` counts.

    The vertices that complete a triangle on an edge are intersected with their own adjacency
    lists, so each four-clique is counted once, at its two lowest-ranked vertices.
    """
    candidates = (
        find_closed_fans(graph)
        .selectExpr("*", "posexplode(thirds) AS (i, c)")
        .selectExpr("a", "b", "c", "slice(thirds, i + 2, size(thirds)) AS rest")
    )
    return graph.attach(candidates, graph.adjacency, "c").agg(
        F.count("*").alias("triangles"),
        total(F.array_size(intersect_with_neighbors("rest", "c"))).alias(
            "four_cliques"
        ),
    )


def count_four_cycles(graph: Graph) -> DataFrame:
    """Return a single row with the number of four-cycles, including those with chords.

    A four-cycle consists of two paths between its highest-ranked vertex and the opposite vertex.
    Only paths ending at their highest-ranked vertex are generated, which gives the same bound as
    the triangle search (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
    Paths are counted per endpoint pair rather than self-joined, and are shuffled by start vertex
    as arrays. Paths starting at a hub are pre-aggregated, since they are numerous but have few
    distinct endpoints.
    """
    down_up_paths = build_fans(graph).selectExpr(
        "b AS start", "rest AS summits", "1L AS paths"
    )
    if graph.hubs:
        non_hub_paths, hub_paths = graph.hubs.split(down_up_paths, ["start"])
        hub_counts = _count_paths_by_endpoints(hub_paths).selectExpr(
            "start", "array(summit) AS summits", "paths"
        )
        down_up_paths = non_hub_paths.unionByName(hub_counts)
    first_hops = graph.adjacency.selectExpr("vertex AS start", "explode(above) AS via")
    up_up_paths = graph.attach(first_hops, graph.adjacency, "via").selectExpr(
        "start", "above_via AS summits", "1L AS paths"
    )
    # An explicit partition count stops AQE from coalescing small inputs that have large outputs.
    [estimated_paths] = graph.adjacency.agg(
        total(F.expr("bigint(size(above)) * size(above)"))
    ).first()
    num_partitions = get_num_partitions(graph.spark, estimated_paths)
    path_counts = _count_paths_by_endpoints(
        down_up_paths.unionByName(up_up_paths).repartition(num_partitions, "start")
    )
    return path_counts.agg(total(pair_count("paths")).alias("four_cycles"))


def _count_paths_by_endpoints(paths: DataFrame) -> DataFrame:
    endpoints = paths.selectExpr("start", "explode(summits) AS summit", "paths")
    return endpoints.groupBy("start", "summit").agg(F.sum("paths").alias("paths"))
