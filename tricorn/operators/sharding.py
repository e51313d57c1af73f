"""Partition a graph into balanced shards while cutting as few triangles as possible."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, total
from tricorn.operators.components import connected_components
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import corners, explode_triangle_edges, triangles
from tricorn.plans.ordering import with_row_number
from tricorn.plans.scratch import MaterializedTable, materialize, store
from tricorn.plans.skew import lookup_join, lookup_join_each


def assign_balanced_shards(
    graph: Graph, shards: int = 8, slack: float = 0.05, min_gain: float = 0.01
) -> DataFrame:
    """Return ``(vertex, cluster_id)``, with no shard more than ``slack`` above the balanced size.

    1. Coarsen the graph level by level, merging vertices along their strongest edges.
    2. Sort the vertices by group and split them evenly into the initial shards (Aydin,
       Bateni and Mirrokni, "Distributed Balanced Partitioning via Linear Embedding", 2016).
    3. Iteratively move vertices to shards where they complete more triangles.
    4. Balance the shard sizes using the vertices in no triangle, which can go anywhere at no cost.

    Steps 1 and 3 stop once a level or pass gains no more than the fraction ``min_gain`` of the
    total edge weight or triangle count, respectively.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    triangle_table = store(triangles(graph).select("a", "b", "c"))
    triangles_df = triangle_table.rows
    gain_threshold = min_gain * triangle_table.count
    volumes = store(
        corners(triangles_df).groupBy("vertex").agg(F.count("*").alias("volume"))
    )
    hierarchy = _build_coarsening_hierarchy(
        triangles_df, volumes.rows, 3 * gain_threshold
    )
    assignments = materialize(
        with_row_number(hierarchy, hierarchy.columns[::-1], "place").selectExpr(
            "vertex",
            f"int((place - 1) * {shards} div {max(volumes.count, 1)}) AS shard",
        )
    )
    target_size = math.ceil(graph.vertex_count / shards)
    proposals = _propose_moves(graph, triangles_df, assignments)
    gain = math.inf
    while gain > gain_threshold:
        free_capacity = [
            math.floor(target_size * (1 + slack)) - size
            for size in _sizes(assignments, shards)
        ]
        next_assignments = materialize(
            _improved(assignments, proposals.rows, free_capacity)
        )
        next_proposals = _propose_moves(graph, triangles_df, next_assignments)
        if (gain := next_proposals.metrics["whole"] - proposals.metrics["whole"]) > 0:
            assignments, proposals = next_assignments, next_proposals

    unassigned = graph.degrees.select("vertex").join(assignments, "vertex", "left_anti")
    bounds = list(
        accumulate(
            _allocate_remaining_vertices(
                _sizes(assignments, shards), graph.vertex_count
            )
        )
    )
    shard = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("place")))
    remaining_assignments = with_row_number(unassigned, ["vertex"], "place").select(
        "vertex", shard.alias("shard")
    )
    return assignments.unionByName(remaining_assignments).withColumnRenamed(
        "shard", "cluster_id"
    )


def _build_coarsening_hierarchy(
    triangles_df: DataFrame, volumes: DataFrame, gain_threshold: float
) -> DataFrame:
    """Return ``(vertex, group_1, group_2, ...)``, with each group nested in the next, coarser one."""

    def sum_edge_weights(df: DataFrame) -> MaterializedTable:
        edge_weights = (
            df.filter("u < v").groupBy("u", "v").agg(F.sum("weight").alias("weight"))
        )
        return store(edge_weights, weight=total("weight"))

    edges = sum_edge_weights(
        explode_triangle_edges(triangles_df).withColumn("weight", F.lit(1))
    )
    gain = math.inf
    hierarchy = volumes.select("vertex")
    while edges.count and gain > gain_threshold:
        groups = materialize(_group_by_strongest_edge(edges.rows, volumes))
        member_col = hierarchy.columns[-1]
        group_col = f"group_{len(hierarchy.columns)}"
        hierarchy = lookup_join(
            hierarchy, groups.toDF(member_col, group_col), [member_col]
        ).select(*hierarchy.columns, F.coalesce(group_col, member_col).alias(group_col))
        mapped_edges = lookup_join_each(edges.rows, groups, "vertex", ["u", "v"])
        previous_edges = edges
        edges = sum_edge_weights(
            mapped_edges.select(*ordered_pair("group_u", "group_v"), "weight")
        )
        gain = previous_edges.metrics["weight"] - edges.metrics["weight"]
        group_volumes = volumes.join(groups, "vertex").groupBy("group").sum("volume")
        volumes = materialize(group_volumes.toDF("vertex", "volume"))
    return materialize(hierarchy)


def _group_by_strongest_edge(edges: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return ``(vertex, group)``: the connected components formed by each vertex's strongest edge.

    Edge weights are normalised by endpoint volumes; otherwise every vertex would merge into a hub.
    """
    scored_edges = lookup_join_each(edges, volumes, "vertex", ["u", "v"]).selectExpr(
        "u", "v", "weight / sqrt(double(volume_u) * volume_v) AS affinity"
    )
    strongest_edges = materialize(
        symmetrize_edges(scored_edges)
        .groupBy("vertex")
        .agg(F.max(F.struct("affinity", "neighbor"))["neighbor"].alias("ahead"))
    )
    return connected_components(strongest_edges.toDF("u", "v")).toDF("vertex", "group")


def _propose_moves(
    graph: Graph, triangles_df: DataFrame, placed: DataFrame
) -> MaterializedTable:
    """Find the ``target`` shard where each vertex completes the most triangles, and its ``gain``.

    The same pass counts the triangles contained in a single shard, as the ``whole`` metric.
    """
    target_counts = (
        graph.attach(triangles_df, placed, "a", "b", "c")
        .selectExpr(
            """stack(3, a, shard_a, shard_b, shard_c,
                        b, shard_b, shard_a, shard_c,
                        c, shard_c, shard_a, shard_b) AS (vertex, home, target, third)"""
        )
        .filter("target = third")
        .groupBy("vertex", "home", "target")
        .count()
    )
    proposals = target_counts.groupBy("vertex").agg(
        F.expr("max((count, target)).target AS target"),
        F.expr("sum(if(target = home, count, 0)) AS at_home"),
        F.expr("max(count) - at_home AS gain"),
    )
    return store(proposals, whole=F.expr("zeroifnull(sum(at_home)) div 3"))


def _improved(placed: DataFrame, wishes: DataFrame, room: list[int]) -> DataFrame:
    """Apply proposed moves with positive gain, highest first, up to each shard's free capacity."""
    improving_moves = wishes.filter("gain > 0")
    ranked_moves = with_row_number(
        improving_moves, [F.desc("gain"), "vertex"], "place", keys=["target"]
    )
    moves = ranked_moves.filter(F.col("place") <= F.get(F.lit(room), "target"))
    return placed.join(moves, "vertex", "left").selectExpr(
        "vertex", "nvl(target, shard) AS shard"
    )


def _sizes(placed: DataFrame, shards: int) -> list[int]:
    sizes = dict(placed.groupBy("shard").count().collect())
    return [sizes.get(shard, 0) for shard in range(shards)]


def _allocate_remaining_vertices(sizes: list[int], total: int) -> list[int]:
    """Return how many vertices to add per shard to reach ``total`` overall, as evenly as possible."""
    allocations = [0] * len(sizes)
    largest_first = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    for i, shard in enumerate(largest_first):
        allocations[shard] = max(0, math.ceil(total / (len(sizes) - i)) - sizes[shard])
        total -= sizes[shard] + allocations[shard]
    return allocations
