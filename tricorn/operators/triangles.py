"""Exact triangle enumeration and counting.

Each triangle is found once, from its lowest-ranked vertex ``a``: for every oriented edge from ``a``
to ``b``, the rest of ``a``'s adjacency list is intersected with ``b``'s. Open wedges never become
rows, and the work is O(m^1.5) for ``m`` edges regardless of degree skew (Schank and Wagner, "Finding,
Counting and Listing All Triangles in Large Graphs", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, ordered_triple, pair_count, total
from tricorn.operators.edges import filter_ascending_edges, deduplicate_edges
from tricorn.operators.graph import Graph
from tricorn.plans.buckets import Buckets
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import (
    fits_broadcast,
    lookup_join,
    choose_shuffle_join_hint,
    estimate_size_bytes,
)
from tricorn.session import SHUFFLE_PARTITIONS

# Skip the last vertex of each adjacency list, since its fan would be empty.
_FAN_HEADS_SQL = "slice(above, 1, size(above) - 1)"

# Long adjacency lists use few buckets, each capped at roughly this many ids and stored bytes.
_MIN_BUCKETS = 12
_IDS_PER_BUCKET = 16_000_000
_BYTES_PER_BUCKET = 96 << 20


def build_fans(graph: Graph) -> DataFrame:
    """Return a fan ``(scope..., a, b, rest)`` for each oriented edge from ``a`` to ``b``.

    ``rest`` is the part of ``a``'s adjacency list after ``b``; edges where it is empty are omitted.
    A labelled graph adds ``ab`` and ``rest_labels``.
    """
    return _explode_fans(graph.adjacency, graph.scope)


def paired_fans(graph: Graph, chosen: DataFrame | None = None) -> DataFrame:
    """Join each fan (see ``build_fans``) to ``b``'s adjacency list ``above_b`` and its ``labels_b``.

    If the adjacency table is too large to broadcast, it is exploded into fans only after the shuffle.
    Each list is sent once to every bucket that holds any of its vertices, so at most one id per edge
    and bucket is shuffled, regardless of the wedge count. Fans whose ``b`` has no list may be dropped.

    If ``chosen`` adjacency rows are given, only their fans are built, keeping any extra columns.
    """
    adjacency, scope = graph.adjacency, graph.scope
    chosen = adjacency if chosen is None else chosen
    passthrough_cols = [
        *scope,
        *(name for name in chosen.columns if name not in adjacency.columns),
    ]
    if fits_broadcast(adjacency):
        return graph.attach(_explode_fans(chosen, passthrough_cols), adjacency, "b")
    reduced_bucket_count = _choose_bucket_count(adjacency)
    buckets = Buckets(
        graph.degrees, reduced_bucket_count or SHUFFLE_PARTITIONS.get(graph.spark)
    )
    original_ids = F.col("above").cast(adjacency.schema["above"].dataType)
    compact_ids = (
        F.col("above").cast("array<int>")
        if reduced_bucket_count and _ids_fit_int32(graph)
        else original_ids
    )
    array_cols = ["above", "labels"] if graph.labelled else ["above"]

    start = F.array_position("buckets", F.col("bucket")).cast("int")
    replicated_lists = (
        chosen.withColumn(
            "buckets",
            F.transform(F.expr(_FAN_HEADS_SQL), lambda b: buckets.of(*scope, b)),
        )
        .withColumn("bucket", F.explode(F.array_distinct("buckets")))
        .withColumns({name: F.slice(name, start, F.size(name)) for name in array_cols})
        .drop("buckets")
    )
    shuffled_lists = buckets.deal(
        replicated_lists.withColumn("above", compact_ids), ["vertex"]
    ).withColumn("above", original_ids)
    probe_side = _explode_fans(shuffled_lists, [*passthrough_cols, "bucket", "task"])
    build_side = buckets.copy(
        adjacency.withColumn("bucket", buckets.of(*scope, "vertex"))
    ).selectExpr(
        *scope, "task", "vertex AS b", *[f"{name} AS {name}_b" for name in array_cols]
    )
    return (
        probe_side.filter(buckets.of(*scope, "b") == F.col("bucket"))
        .join(
            build_side.hint(
                "shuffle_hash"
                if reduced_bucket_count
                else choose_shuffle_join_hint(adjacency)
            ),
            [*scope, "task", "b"],
        )
        .drop("bucket", "task")
    )


def intersect_with_neighbors(candidates: str, endpoint: str) -> Column:
    """Intersect the array column ``candidates`` with the attached adjacency list of ``endpoint``."""
    return F.array_intersect(candidates, f"above_{endpoint}")


def find_closed_fans(graph: Graph) -> DataFrame:
    """Return triangles in the compact form ``(scope..., a, b, thirds)``, with ``thirds`` in rank order."""
    # Wrap the array in a generator so Catalyst does not compute it a second time for the filter.
    thirds = F.explode(F.array(intersect_with_neighbors("rest", "b"))).alias("thirds")
    return (
        paired_fans(graph)
        .select(*graph.scope, "a", "b", thirds)
        .filter("size(thirds) > 0")
    )


def triangles(graph: Graph) -> DataFrame:
    """Return each triangle once, as ``(scope..., a, b, c)`` in rank order.

    A labelled graph adds ``ab``, ``ac`` and ``bc``, the labels of the three edges.
    """
    triangles_df = paired_fans(graph).withColumn(
        "c", F.explode(intersect_with_neighbors("rest", "b"))
    )
    columns = ["a", "b", "c"]
    if graph.labelled:
        columns += [
            "ab",
            "rest_labels[array_position(rest, c) - 1] AS ac",
            "labels_b[array_position(above_b, c) - 1] AS bc",
        ]
    return triangles_df.selectExpr(*graph.scope, *columns)


def sorted_triangles(graph: Graph) -> DataFrame:
    """Return each triangle once, as ``(scope..., a, b, c)`` with ``a < b < c``."""
    return triangles(graph).select(*graph.scope, *ordered_triple("a", "b", "c"))


def corners(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into three rows, with ``vertex`` in place of ``a``, ``b`` and ``c``."""
    return triangles_df.selectExpr(
        "explode(array(a, b, c)) AS vertex", "* EXCEPT (a, b, c)"
    )


def explode_triangle_edges(
    triangles_df: DataFrame, scope: Sequence[str] = (), *, by_rank: bool = False
) -> DataFrame:
    """Explode each triangle into three edges ``(scope..., u, v)``, with endpoints in id or rank order."""
    edges = triangles_df.selectExpr(*scope, "stack(3, a, b, a, c, b, c) AS (x, y)")
    return (
        edges.toDF(*scope, "u", "v")
        if by_rank
        else edges.select(*scope, *ordered_pair("x", "y"))
    )


def triangle_count(graph: Graph) -> DataFrame:
    """Return ``(scope..., triangles)``. Without a scope there is always exactly one row."""
    grouped_fans = paired_fans(graph).groupBy(*graph.scope)
    counts = grouped_fans.agg(
        total(F.array_size(intersect_with_neighbors("rest", "b"))).alias("triangles")
    )
    return counts.filter("triangles > 0") if graph.scope else counts


def graph_size(graph: Graph) -> DataFrame:
    """Return one row of ``(vertices, edges, triangles)`` counts."""
    return triangle_count(graph).selectExpr(
        f"bigint({graph.vertex_count}) AS vertices",
        f"bigint({graph.edge_count}) AS edges",
        "triangles",
    )


def vertex_triangles(graph: Graph) -> DataFrame:
    """Return ``(scope..., vertex, degree, triangles)`` for every vertex."""
    triangle_vertices = corners(triangles(graph)).selectExpr(
        *graph.scope, "vertex", "0 AS degree", "1 AS hit"
    )
    return (
        triangle_vertices.unionByName(graph.degrees.selectExpr("*", "0 AS hit"))
        .groupBy(*graph.scope, "vertex")
        .agg(F.sum("degree").alias("degree"), F.sum("hit").alias("triangles"))
    )


def supported_edges(graph: Graph, *, by_rank: bool = False) -> DataFrame:
    """Count triangles per edge as ``(scope..., u, v, support)``, omitting edges in no triangle.

    With ``by_rank``, ``u`` is the lower-ranked endpoint, so no ``u`` has more than ``sqrt(2m)`` rows.
    """
    triangle_edges = explode_triangle_edges(
        triangles(graph), graph.scope, by_rank=by_rank
    )
    return triangle_edges.groupBy(*graph.scope, "u", "v").agg(
        F.count("*").alias("support")
    )


def edge_support(graph: Graph) -> DataFrame:
    """Return ``(scope..., u, v, support)`` for every edge, with 0 for edges in no triangle."""
    all_edges = graph.edges.selectExpr(*graph.scope, "u", "v", "0 AS hit")
    triangle_edges = explode_triangle_edges(triangles(graph), graph.scope).selectExpr(
        "*", "1 AS hit"
    )
    return (
        all_edges.unionByName(triangle_edges)
        .groupBy(*graph.scope, "u", "v")
        .agg(F.sum("hit").alias("support"))
    )


def loop_wedges(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Filter materialized canonical ``edges`` to those where ``u < v`` and ``u`` has a self-loop.

    When loops are kept, each such edge forms a wedge with the loop and also closes that wedge, so
    each adds one to the count of closed wedges without being a triangle.
    """
    loops = materialize(edges.filter("u = v").selectExpr(*scope, "u", "true AS looped"))
    return (
        lookup_join(filter_ascending_edges(edges), loops, [*scope, "u"])
        .filter("looped")
        .drop("looped")
    )


def count_triangles(
    df: DataFrame, src: str = "src", dst: str = "dst", *, keep_loops: bool = False
) -> DataFrame:
    """Count the triangles in any edge table, returning one row of ``(vertices, edges, triangles)``.

    With ``keep_loops``, ``triangles`` also counts the wedges that self-loops close.
    """
    if not keep_loops:
        return graph_size(Graph.from_rows(df, src, dst))
    edges = materialize(deduplicate_edges(df, src, dst))
    counts = graph_size(Graph(filter_ascending_edges(edges)))
    return counts.withColumn(
        "triangles", F.col("triangles") + loop_wedges(edges).count()
    )


def _choose_bucket_count(adjacency: DataFrame) -> int | None:
    """Return the smallest bucket count that cores and memory allow, or None if it would not help.

    Only long adjacency lists benefit: with more buckets than vertices in a list, the list is
    shuffled nearly once per vertex.
    """
    spark = adjacency.sparkSession
    sizes = adjacency.selectExpr("bigint(size(above)) AS size")
    num_ids, num_wedges = sizes.agg(total("size"), total(pair_count("size"))).first()
    required_buckets = math.ceil(
        max(
            num_ids / _IDS_PER_BUCKET,
            estimate_size_bytes(adjacency) / _BYTES_PER_BUCKET,
        )
    )
    num_buckets = max(
        required_buckets, _MIN_BUCKETS, spark.sparkContext.defaultParallelism
    )
    return (
        num_buckets
        if num_buckets <= SHUFFLE_PARTITIONS.get(spark)
        and num_wedges > num_buckets * num_ids
        else None
    )


def _ids_fit_int32(graph: Graph) -> bool:
    """Return whether the vertex ids are 64-bit integers that all fit into 32 bits."""
    if dict(graph.degrees.dtypes)["vertex"] != "bigint":
        return False
    return graph.degrees.filter("try_cast(vertex AS int) IS NULL").isEmpty()


def _explode_fans(adjacency: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    columns = ["vertex AS a", "b", "slice(above, i + 2, size(above)) AS rest"]
    if "labels" in adjacency.columns:
        columns += [
            "labels[i] AS ab",
            "slice(labels, i + 2, size(labels)) AS rest_labels",
        ]
    return adjacency.selectExpr(
        "*", f"posexplode({_FAN_HEADS_SQL}) AS (i, b)"
    ).selectExpr(*passthrough_cols, *columns)
