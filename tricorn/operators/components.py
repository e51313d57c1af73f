"""Connected components by iterative graph contraction.

Each iteration merges every vertex into the lowest-hash vertex that any task finds it connected to,
then rewrites the edges to connect the merged groups. All direct neighbours are candidates, so each
iteration removes a constant fraction of the vertices in expectation, and even a long path needs
only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database Connected Component
Analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair
from tricorn.plans.scratch import MaterializedTable, materialize, store
from tricorn.plans.skew import lookup_join, lookup_join_each
from tricorn.session import get_edges_per_block

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_COLUMNS = ["vertex", "parent", "priority", "place"]


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for materialized ``(u, v)`` edges.

    Each component is identified by its smallest vertex id.
    """
    groups = component_groups(links)
    component_ids = materialize(
        groups.groupBy("group").agg(F.min("vertex").alias("component"))
    )
    return lookup_join(groups, component_ids, ["group"]).select("vertex", "component")


def component_groups(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return materialized ``(vertex, group)``, labelling each component by an arbitrary member."""
    parents, contracted = _contract_edges(links, depth)
    if not contracted.count:
        return parents.selectExpr("vertex", "parent AS group")
    parent_groups = component_groups(contracted.rows, depth + 1).toDF("parent", "group")
    contracted.release()
    vertex_groups = lookup_join(parents, parent_groups, ["parent"])
    return materialize(
        vertex_groups.selectExpr("vertex", "nvl(group, parent) AS group")
    )


def locality_order(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return materialized ``(vertex, position)``, where ``position`` is an array sort key.

    Sorting by it keeps most adjacent vertices close together. Each task numbers the vertices of its
    groups in traversal order, and the groups are ordered recursively in the same way.
    """
    min_by_exprs = [
        F.min_by(name, "priority").alias(name) for name in ("parent", "place")
    ]
    parents = materialize(
        _find_local_components(links, depth, _traverse_block)
        .groupBy("vertex")
        .agg(*min_by_exprs)
    )
    contracted = _store_parent_edges(
        lookup_join_each(links, parents.drop("place"), "vertex", ["u", "v"])
    )
    if not contracted.count:
        return parents.selectExpr("vertex", "array(parent, place) AS position")
    parent_positions = locality_order(contracted.rows, depth + 1).toDF(
        "parent", "outer"
    )
    position_sql = "array_append(nvl(outer, array(parent)), place) AS position"
    return materialize(
        lookup_join(parents, parent_positions, ["parent"]).selectExpr(
            "vertex", position_sql
        )
    )


def merge_roots(roots: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Run a task-local union-find and return the smallest vertex in each vertex's component.

    The two rows of ``ends`` hold the endpoints of the edges to add. Vertices are indices into
    ``roots``, which holds the result for previously merged edges.
    """
    while True:
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
        if not ends.size:
            return roots
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _contract_edges(
    links: DataFrame, depth: int
) -> tuple[DataFrame, MaterializedTable]:
    """Contract once, returning materialized ``(vertex, parent)`` and the edges between parents.

    Connecting each vertex to its *root* in every block preserves connectivity. The resulting star
    graphs have fewer edges, and one endpoint's parent is available without another shuffle.
    """
    stars = materialize(
        _find_local_components(links, depth, _find_block_roots)
        .selectExpr("vertex", "parent AS root")
        # Vertices are unique per block, so raw rows are cheaper to shuffle than partial aggregates.
        .repartition("vertex")
        .groupBy("vertex")
        .agg(
            F.expr(f"min_by(root, xxhash64({depth}, root)) AS parent"),
            F.expr("collect_set(root) FILTER (WHERE root <> vertex) AS roots"),
        )
    )
    parents = stars.select("vertex", "parent")
    star_edges = stars.selectExpr(
        "vertex AS u", "parent AS parent_u", "explode(roots) AS v"
    )
    return parents, _store_parent_edges(
        lookup_join_each(star_edges, parents, "vertex", ["v"])
    )


def _store_parent_edges(links: DataFrame) -> MaterializedTable:
    parent_edges = links.filter("parent_u <> parent_v").select(
        *ordered_pair("parent_u", "parent_v")
    )
    return store(parent_edges.distinct())


def _find_local_components(
    links: DataFrame,
    depth: int,
    kernel: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return ``(vertex, parent, priority, place)`` for each vertex in each block of edges."""
    block_rows = get_edges_per_block(links.sparkSession)

    def process_block(block: pa.Table) -> pa.RecordBatch:
        u, v, hash_u, hash_v = (column.to_numpy() for column in block.columns)
        hashes, endpoints = np.unique(
            np.concatenate([hash_u, hash_v]), return_inverse=True
        )
        ids = np.empty_like(hashes)
        ids[endpoints] = np.concatenate([u, v])
        roots, positions = kernel(endpoints.reshape(2, -1), len(ids))
        return pa.record_batch(
            [ids, ids[roots], hashes[roots], positions], _GROUP_COLUMNS
        )

    edges = links.selectExpr("bigint(u) AS u", "bigint(v) AS v")
    return edges.selectExpr(
        "*", f"xxhash64({depth}, u)", f"xxhash64({depth}, v)"
    ).mapInArrow(
        lambda batches: map(process_block, _iter_blocks(batches, block_rows)),
        ", ".join(f"{name} bigint" for name in _GROUP_COLUMNS),
    )


def _find_block_roots(ends: np.ndarray, vertices: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertex's root: the lowest-hash vertex connected to it within the block.

    Vertices are indexed in hash order. The second array, the traversal positions, is all zeros.
    """
    return merge_roots(np.arange(vertices), ends), np.zeros(vertices, dtype=np.int64)


def _traverse_block(ends: np.ndarray, vertices: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the same roots as ``_find_block_roots``, plus positions in a traversal from each root.

    The traversal is depth-first but numbers all of a vertex's unvisited neighbours consecutively,
    so none is deferred until backtracking.
    """
    order = np.argsort(ends.ravel())
    neighbors = ends[::-1].ravel()[order]
    offsets = np.searchsorted(ends.ravel()[order], np.arange(vertices + 1))
    roots = np.full(vertices, -1)
    positions = np.zeros(vertices, dtype=np.int64)
    counter = count()
    for start in range(vertices):
        if roots[start] >= 0:
            continue
        roots[start], positions[start], stack = start, next(counter), [start]
        while stack:
            vertex = stack.pop()
            for neighbor in neighbors[offsets[vertex] : offsets[vertex + 1]].tolist():
                if roots[neighbor] < 0:
                    roots[neighbor], positions[neighbor] = start, next(counter)
                    stack.append(neighbor)
    return roots, positions
