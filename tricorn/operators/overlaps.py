"""Vertex overlap metrics: common neighbors of candidate links and shared groups of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, safe_divide, total
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import vertex_triangles
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import HotKeys, skew_join, lookup_join, lookup_join_each
from tricorn.plans.summaries import union_by_name


def find_shared_items(
    pairs: DataFrame, items: DataFrame, item_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Return ``(u, v, <item_col>)`` for each item shared by both vertices of a pair.

    ``pairs`` is a materialized table of distinct ``(u, v)`` with item counts ``size_u`` and
    ``size_v``. ``items`` is a materialized table of distinct ``(vertex, <item_col>)``, and
    ``hot_keys`` holds its skewed keys. Only the vertex with fewer items is expanded and the other
    is probed, so the cost of a pair is bounded by its smaller side, even if the other is a hub.
    """
    oriented_pairs = pairs.filter("size_u > 0 AND size_v > 0").selectExpr(
        "if(size_u <= size_v, u, v) AS vertex", "if(size_u <= size_v, v, u) AS larger"
    )
    candidates = skew_join(oriented_pairs, items, ["vertex"], hot_keys)
    item_lookup = items.selectExpr("vertex AS larger", item_col, "true AS shared")
    shared_items = lookup_join(candidates, item_lookup, ["larger", item_col]).filter(
        "shared"
    )
    return shared_items.select(*ordered_pair("vertex", "larger"), item_col)


def pair_similarity(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add neighborhood similarity metrics to ``(src, dst)`` rows, dropping self-loops.

    Adds ``degree_src``, ``degree_dst``, ``linked``, ``common_neighbors``, ``jaccard`` and
    ``adamic_adar``. Metrics are computed once per distinct pair.
    """
    candidates = candidates.filter("src <> dst").select(
        "*", *ordered_pair("src", "dst")
    )
    degrees = graph.degrees.withColumnRenamed("degree", "size")
    pairs = lookup_join_each(
        candidates.select("u", "v").distinct(), degrees, "vertex", ["u", "v"]
    )
    pairs = materialize(pairs.fillna(0))

    neighbors = materialize(symmetrize_edges(graph.edges.select("u", "v")))
    common_neighbors = find_shared_items(pairs, neighbors, "neighbor", graph.hubs)
    weights = graph.attach(common_neighbors, graph.degrees, "neighbor").selectExpr(
        "u", "v", "1 / ln(degree_neighbor) AS weight"
    )
    existing_edges = graph.edges.join(pairs, ["u", "v"], "left_semi").selectExpr(
        "u", "v", "1 AS edge"
    )
    metrics = materialize(
        union_by_name(pairs, weights, existing_edges)
        .groupBy("u", "v")
        .agg(
            F.max("size_u").alias("size_u"),
            F.max("size_v").alias("size_v"),
            (F.count("edge") > 0).alias("linked"),
            F.count("weight").alias("common_neighbors"),
            total("weight").alias("adamic_adar"),
        )
    )
    derived_cols = {
        "degree_src": F.expr("if(src = u, size_u, size_v)"),
        "degree_dst": F.expr("if(src = u, size_v, size_u)"),
        "jaccard": safe_divide(
            "common_neighbors", F.expr("size_u + size_v - common_neighbors")
        ),
    }
    enriched = lookup_join(candidates, metrics, ["u", "v"]).withColumns(derived_cols)
    return enriched.drop("u", "v", "size_u", "size_v")


def group_cohesion(graph: Graph, memberships: DataFrame) -> DataFrame:
    """Count the members, edges and triangles within each group of ``(group_id, account_id)`` rows.

    ``participation`` is the fraction of members in a within-group triangle. It is high for a
    cohesive community and near 0 for a loosely connected group. To avoid a self-join on members,
    each edge is matched to the groups its endpoints share, and all groups are then processed
    together as independent subgraphs.
    """
    distinct_memberships = materialize(
        memberships.selectExpr("account_id AS vertex", "group_id").distinct()
    )
    members = distinct_memberships.filter("vertex IS NOT NULL")
    group_counts = materialize(
        members.groupBy("vertex").agg(F.count("*").alias("size"))
    )
    pairs = materialize(graph.attach(graph.edges, group_counts, "u", "v").dropna())
    subgraphs = Graph(
        find_shared_items(pairs, members, "group_id", HotKeys(group_counts)),
        ["group_id"],
    )
    return (
        union_by_name(
            distinct_memberships.withColumnRenamed("vertex", "member"),
            vertex_triangles(subgraphs),
        )
        .groupBy("group_id")
        .agg(
            F.count("member").alias("members"),
            F.expr("zeroifnull(sum(degree)) div 2 AS edges"),
            F.expr("zeroifnull(sum(triangles)) div 3 AS triangles"),
            F.count_if(F.col("triangles") > 0).alias("members_in_triangles"),
        )
        .withColumn("participation", F.try_divide("members_in_triangles", "members"))
    )
