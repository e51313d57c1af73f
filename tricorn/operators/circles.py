"""Social circles: the separate groups, such as family and colleagues, among a vertex's contacts.

A circle is a connected component of a vertex's ego network without the vertex itself (Epasto,
Lattanzi and Paes Leme, "Ego-splitting Framework: From Non-Overlapping to Overlapping Clusters",
2017). Each edge has two *half-edges*, one per endpoint, and a triangle links the two half-edges at
each of its vertices. The circles of all vertices are the connected components of those links.

Links only connect half-edges of the same vertex, so one shuffle by vertex co-locates each circle.
Only vertices that are too large for one task need a distributed connected components search.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.operators.components import component_groups, merge_roots
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import triangles
from tricorn.plans.scratch import materialize, store
from tricorn.plans.skew import HotKeys, lookup_join, lookup_join_each
from tricorn.plans.summaries import union_by_name
from tricorn.session import get_num_edge_blocks

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def social_circles(graph: Graph) -> DataFrame:
    """Return ``(vertex, neighbor, circle_id, circle_size)`` for both directions of each edge.

    A circle's id is its smallest member. A neighbour in no triangle with the vertex is a singleton.
    """
    stored_triangles = store(triangles(graph).select("a", "b", "c"))
    ego_networks = union_by_name(
        symmetrize_edges(graph.edges.select("u", "v")),
        stored_triangles.rows.selectExpr(
            "stack(3, a, b, c, b, a, c, c, a, b) AS (vertex, neighbor, other)"
        ),
    )
    num_blocks = get_num_edge_blocks(
        graph.spark, 2 * graph.edge_count + 3 * stored_triangles.count
    )
    if not (hot_keys := HotKeys.of(ego_networks, ["vertex"])):
        return _find_circles_within_blocks(ego_networks, num_blocks)
    regular_rows, hot_rows = hot_keys.split(ego_networks, ["vertex"])
    return _find_circles_within_blocks(regular_rows, num_blocks).unionByName(
        _find_circles_across_blocks(hot_rows)
    )


def _find_circles_within_blocks(ego_networks: DataFrame, num_blocks: int) -> DataFrame:
    """Find circles from half-edges ``(vertex, neighbor)`` and links ``(vertex, neighbor, other)``."""
    id_type = dict(ego_networks.dtypes)["vertex"]
    schema = (
        f"vertex {id_type}, neighbor {id_type}, circle_id {id_type}, circle_size bigint"
    )
    return (
        ego_networks.withColumn("block", F.pmod(F.hash("vertex"), num_blocks))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: _find_block_circles(block), schema)
    )


def _find_block_circles(block: pa.Table) -> pa.Table:
    columns = (
        block["vertex"],
        block["neighbor"],
        pc.coalesce(block["other"], block["neighbor"]),
    )
    ids = pa.concat_arrays([column.combine_chunks() for column in columns])
    ranks = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64).reshape(3, -1)
    packed_keys = ranks[0] << 32 | ranks[1:]
    is_link = block["other"].is_valid().to_numpy()
    half_edge_indices = np.flatnonzero(~is_link)
    half_edge_indices = half_edge_indices[np.argsort(packed_keys[0, half_edge_indices])]
    link_endpoints = np.searchsorted(
        packed_keys[0, half_edge_indices], packed_keys[:, is_link]
    )
    roots = merge_roots(np.arange(len(half_edge_indices)), link_endpoints)
    members = {
        name: block[name].take(half_edge_indices) for name in ("vertex", "neighbor")
    }
    circle_columns = {
        "circle_id": members["neighbor"].take(roots),
        "circle_size": np.bincount(roots)[roots],
    }
    return pa.table(members | circle_columns)


def _find_circles_across_blocks(ego_networks: DataFrame) -> DataFrame:
    """Like ``_find_circles_within_blocks``, but without collecting a neighbourhood into one task."""
    half_edges = materialize(
        ego_networks.filter("other IS NULL").selectExpr(
            "vertex", "neighbor", "monotonically_increasing_id() AS half"
        )
    )
    joined = lookup_join_each(
        ego_networks.dropna(), half_edges, "neighbor", ["neighbor", "other"], ["vertex"]
    )
    links = materialize(joined.selectExpr("half_neighbor AS u", "half_other AS v"))
    assignments = half_edges.join(
        component_groups(links).toDF("half", "circle"), "half", "left"
    )
    members = materialize(
        assignments.selectExpr("vertex", "neighbor", "nvl(circle, half) AS circle")
    )
    circles = materialize(
        members.groupBy("circle")
        .agg(F.min("neighbor").alias("least"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    enriched_members = lookup_join(
        members, circles, ["circle"], HotKeys(circles.drop("least"))
    )
    return enriched_members.selectExpr(
        "vertex",
        "neighbor",
        "nvl(least, neighbor) AS circle_id",
        "nvl(size, 1) AS circle_size",
    )
