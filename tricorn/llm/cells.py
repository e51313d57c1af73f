"""Hierarchical k-means that groups vectors into overlapping clusters small enough for one task.

All vectors of the same dimension start in one cluster, or *cell*. At each level, a task fits
centroids on a sample of each oversized cell, and every vector is assigned to its nearest few
candidate cells. The small set of first-level centroids is broadcast if its measured size allows.
All other centroids are co-located with the vectors by a shuffle, so a model of the whole table is
never collected to the driver, and a few levels scale to billions of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.sharing import broadcast_with_code
from tricorn.llm.vectors import (
    group_by_dimension,
    find_nearest_centroids,
    fit_spherical_kmeans,
    unpack_unit_vectors,
)
from tricorn.plans.scratch import materialize, store
from tricorn.plans.skew import HotKeys, fits_broadcast, lookup_join
from tricorn.plans.summaries import union_by_name

# Maximum number of child cells per split, and the approximate sample size per child cell.
_FAN_OUT = 256
_SAMPLED_PER_CELL = 32


def assign_overlapping_cells(
    nodes: DataFrame, size: int, overlap: int, together: float
) -> tuple[DataFrame, DataFrame]:
    """Assign up to ``overlap`` ``cells`` to each materialized ``(node, vector, draw, ...)`` row.

    Cells hold about ``size`` nodes. A cell exceeds twice that only if most of its nodes are so
    similar that their centroids reach the cosine similarity threshold ``together``; splitting it
    would separate linked nodes. The second return value holds the materialized ``(cell, count)``
    rows of these oversized cells. Vectors must be packed, and ``draw`` must be uniform in [0, 1).
    """
    root_cell = F.expr("array((0D AS fit, bigint(length(vector)) AS cell))")
    assigned = initial = nodes.withColumn("choices", root_cell)
    level = None
    while True:
        members = assigned.select("node", "vector", "draw", F.inline("choices"))
        oversized = store(
            members.groupBy("cell").count().filter(F.col("count") > 2 * size)
        )
        if not oversized.count:
            break
        hot_keys = HotKeys(oversized.rows)
        with_counts = lookup_join(members, oversized.rows, ["cell"], hot_keys)
        centroids = store(_compute_centroids(with_counts, size, overlap, together))
        if not centroids.count:
            break
        if assigned is initial and fits_broadcast(centroids.rows):
            assigned = _assign_initial_cells(initial, centroids.rows, overlap)
            continue
        assignments = _assign_child_cells(
            members, centroids.rows, size, overlap, hot_keys
        )
        previous_level = level
        level = store(nodes.join(assignments, "node"))
        if previous_level:
            previous_level.release()
        assigned = level.rows
    return (
        assigned.withColumn("cells", F.col("choices.cell")).drop("choices"),
        oversized.rows,
    )


def _compute_centroids(
    members: DataFrame, size: int, overlap: int, together: float
) -> DataFrame:
    """Compute indexed centroids for each splittable cell with a non-null ``count``."""
    num_children = F.least(F.ceil(F.col("count") * overlap / size), F.lit(_FAN_OUT))
    return (
        members.withColumn("parts", num_children)
        .filter(F.col("draw") * F.col("count") < _SAMPLED_PER_CELL * F.col("parts"))
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_centroids(sample, overlap, together),
            "cell bigint, count bigint, centre array<double>, number bigint",
        )
    )


def _assign_initial_cells(
    nodes: DataFrame, centroids: DataFrame, overlap: int
) -> DataFrame:
    """Replace the root cell in each node's ``choices`` with its nearest children, without a shuffle."""
    child_cells = centroids.selectExpr(
        "cell", "number", "centre", "xxhash64(cell, number) AS part"
    )
    broadcast = broadcast_with_code(
        nodes.sparkSession, child_cells.toArrow().sort_by("number")
    )

    def assign_batch(batch: pa.RecordBatch, unit_vectors: np.ndarray) -> pa.RecordBatch:
        candidates = broadcast.value.filter(
            pc.equal(broadcast.value["cell"], batch["choices"][0][0]["cell"])
        )
        if not len(candidates):
            return batch
        indices, similarities = _find_nearest_centroids(
            unit_vectors, _to_centroid_matrix(candidates), overlap
        )
        fields = [similarities.ravel(), candidates["part"].to_numpy()[indices.ravel()]]
        entries = pa.StructArray.from_arrays(
            fields, type=batch["choices"].type.value_type
        )
        offsets = np.arange(len(batch) + 1) * indices.shape[1]
        assignments = pa.ListArray.from_arrays(offsets, entries, batch["choices"].type)
        return pa.record_batch([*batch.columns[:-1], assignments], schema=batch.schema)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, unit_vectors in group_by_dimension(batch["vector"]):
                yield assign_batch(batch.take(row_indices), unit_vectors)

    return nodes.mapInArrow(assign_partition, nodes.schema)


def _assign_child_cells(
    members: DataFrame, centroids: DataFrame, size: int, overlap: int, hot: HotKeys
) -> DataFrame:
    """Return each node's nearest cells at the next level.

    Each cell is salted into batches of about ``size`` nodes, with its centroids replicated to each.
    """
    centroids = centroids.withColumn("batches", F.ceil(F.col("count") / size))
    batch_counts = materialize(centroids.select("cell", "batches").distinct())
    joined = lookup_join(members, batch_counts, ["cell"], hot)
    salted_members = joined.dropna(subset="batches").withColumn(
        "batch", F.expr("pmod(hash(node), batches)")
    )
    replicated_centroids = centroids.withColumn(
        "batch", F.expr("explode(sequence(0, batches - 1))")
    )
    candidates = (
        union_by_name(
            salted_members.select("cell", "batch", "node", "vector"),
            replicated_centroids,
        )
        .groupBy("cell", "batch")
        .applyInArrow(
            lambda batch: _find_candidate_cells(batch, overlap),
            "node bigint, cell bigint, number bigint, fit double",
        )
        .selectExpr("node", "xxhash64(cell, number) AS cell", "fit")
    )
    unsplit = joined.filter("batches IS NULL").select(*candidates.columns)
    top_k_expr = (
        f"slice(sort_array(collect_list((fit, cell)), false), 1, {overlap}) AS choices"
    )
    return candidates.union(unsplit).groupBy("node").agg(F.expr(top_k_expr))


def _fit_centroids(sample: pa.Table, overlap: int, together: float) -> pa.Table:
    """Fit a cell's centroids. Return no rows if one child would receive nearly the whole sample."""
    unit_vectors = unpack_unit_vectors(sample.sort_by("draw")["vector"])
    centroids = fit_spherical_kmeans(unit_vectors, sample["parts"][0].as_py())
    centroids = centroids[~np.tril(centroids @ centroids.T >= together, -1).any(axis=1)]
    if np.bincount(
        find_nearest_centroids(unit_vectors, centroids, overlap).ravel()
    ).max() > 0.8 * len(unit_vectors):
        centroids = centroids[:0]
    cell_info = sample.select(["cell", "count"])[: len(centroids)]
    centroid_array = pa.array(list(centroids), pa.list_(pa.float64()))
    indices = np.arange(len(centroids))
    return cell_info.append_column("centre", centroid_array).append_column(
        "number", [indices]
    )


def _find_candidate_cells(batch: pa.Table, overlap: int) -> pa.Table:
    """Find each vector's nearest centroids in a batch of one cell's member and centroid rows."""
    members = batch.filter(batch["node"].is_valid())
    centroids = _to_centroid_matrix(
        batch.filter(batch["node"].is_null()).sort_by("number")
    )
    unit_vectors = (
        unpack_unit_vectors(members["vector"]) if len(members) else centroids[:0]
    )
    indices, similarities = _find_nearest_centroids(unit_vectors, centroids, overlap)
    keys = members.select(["node", "cell"]).take(
        np.arange(len(unit_vectors)).repeat(indices.shape[1])
    )
    return keys.append_column("number", [indices.ravel()]).append_column(
        "fit", [similarities.ravel()]
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each vector's nearest centroids."""
    indices = find_nearest_centroids(unit_vectors, centroids, count)
    return indices, np.take_along_axis(unit_vectors @ centroids.T, indices, axis=1)


def _to_centroid_matrix(centroids: pa.Table) -> np.ndarray:
    return (
        centroids["centre"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(centroids), -1)
    )
