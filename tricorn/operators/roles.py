"""Assign structural roles, such as hub, clique member and fringe, by k-means on triangle features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import clustering_coefficient
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import vertex_triangles
from tricorn.plans.ordering import with_row_number
from tricorn.plans.scratch import materialize, store

Point = Sequence[float]

_AXES = ("x", "y", "z")


def structural_roles(
    graph: Graph, roles: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(vertex, degree, triangles, role)``, with roles numbered from 0.

    The features are log degree, log triangle count and clustering coefficient, each standardised.
    K-means starts from equal-sized groups by degree and can only improve on them. It stops when the
    fraction of vertices that would change role is at most ``tolerance``. Vertices with equal degree
    and triangle count form one weighted point, so the iterations never scan the vertex table.
    """
    features = dict(
        zip(_AXES, (F.ln("degree"), F.log1p("triangles"), clustering_coefficient()))
    )
    vertices = store(
        vertex_triangles(graph),
        **{axis: _mean_and_scale(features[axis]) for axis in _AXES},
    )
    if not vertices.count:
        return vertices.rows.withColumn("role", F.lit(0))
    scaled_features = {
        axis: (features[axis] - vertices.metrics[axis][0]) * vertices.metrics[axis][1]
        for axis in _AXES
    }
    points = materialize(
        with_row_number(vertices.rows, ["degree", "vertex"], "place")
        .withColumn("role", F.expr(f"int((place - 1) * {roles} div {vertices.count})"))
        .groupBy("degree", "triangles", "role")
        .agg(F.count("*").alias("weight"))
        .withColumns(scaled_features)
    )

    # The initial groups split identical points, so the final assignment must be by nearest centroid.
    role = _nearest_centroid(
        _run_kmeans_step(points, F.col("role"), F.col("role"), roles)[0]
    )
    centroids, _, reseeded = _run_kmeans_step(points, role, role, roles)
    while True:
        next_role = _nearest_centroid(centroids)
        centroids, num_reassigned, next_reseeded = _run_kmeans_step(
            points, next_role, role, roles
        )
        if num_reassigned <= tolerance * vertices.count and not reseeded:
            break
        role, reseeded = next_role, next_reseeded
    return (
        vertices.rows.withColumns(scaled_features).withColumn("role", role).drop(*_AXES)
    )


def _mean_and_scale(value: Column) -> Column:
    """Return the mean of ``value`` and its standardisation factor, which is 0 if it is constant."""
    factor = F.when(F.min(value) < F.max(value), 1 / F.stddev_pop(value)).otherwise(0.0)
    return F.array(F.avg(value), factor)


def _run_kmeans_step(
    points: DataFrame, role: Column, previous_role: Column, roles: int
) -> tuple[list[Point], int, bool]:
    """Return the centroids for ``role``, the reassigned weight, and whether a role was reseeded."""
    means = [F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}") for axis in _AXES]
    clusters = (
        points.select(
            *_AXES, "weight", role.alias("role"), previous_role.alias("previous")
        )
        .groupBy("role")
        .agg(*means, F.expr("sum(if(role = previous, 0, weight)) AS moved"))
        .collect()
    )
    centroids = [[cluster[axis] for axis in _AXES] for cluster in sorted(clusters)]
    num_reassigned = sum(cluster["moved"] for cluster in clusters)
    if len(centroids) == roles:
        return centroids, num_reassigned, False
    # Reseed an empty cluster at the point farthest from any centroid, unless all are centroids.
    distances = points.select(
        F.array_min(_squared_distances(centroids)).alias("gap"), *_AXES
    )
    farthest = distances.filter("gap > 1e-18").orderBy(F.desc("gap"), *_AXES).take(1)
    return centroids + [point[1:] for point in farthest], num_reassigned, bool(farthest)


def _squared_distances(centroids: Sequence[Point]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({axis} - double('{value!r}'), 2)"
            for axis, value in zip(_AXES, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
