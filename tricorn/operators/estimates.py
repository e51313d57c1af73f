"""Approximate metrics for graphs where exact computation is too expensive.

All sampling hashes vertex ids with a seed, so results are stable across reruns and task retries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import (
    ordered_pair,
    ordered_triple,
    pair_count,
    total,
    deterministic_uniform,
)
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import intersect_with_neighbors, corners
from tricorn.plans.ordering import top_n
from tricorn.plans.scratch import MaterializedTable, materialize, store
from tricorn.plans.skew import HotKeys, lookup_join, lookup_join_each
from tricorn.plans.summaries import merge_single_rows, union_by_name

# Round the degree down to a power of two, giving at most 63 bands.
_DEGREE_BAND_SQL = "shiftleft(1L, length(bin(degree)) - 1)"

# Standard errors that must fit within the tolerance, for a failure rate below one in a million.
_Z_SCORE = 5

# Number of wedges in the pilot sample used to choose the final sampling rate.
_PILOT_SAMPLE_WEDGES = 50_000

# Minimum sampled occurrences for a vertex to count as high-degree, and the edge sampling fraction.
_BUSY_SIGHTINGS, _RANKING_SHARE = 3, 1 / 16


@dataclass(frozen=True)
class TriangleSample:
    """A sample of ``count`` triangles ``(a, b, c)`` with inclusion probability ``1 / stride``."""

    rows: DataFrame
    count: int
    stride: int


def sample_by_stride(graph: Graph, stride: int, seed: int = 0) -> TriangleSample:
    """Sample triangles by checking wedges for closure with probability ``1 / stride``.

    Only wedges centered on their lowest-ranked vertex are eligible. Each triangle has exactly one,
    so the error does not grow when many triangles share a vertex or an edge. Centers are sampled
    from the degree table and only their neighbors are collected; all other edges are just scanned.
    A stride of 1 returns every triangle.
    """
    edges, degrees = graph.listing
    # Centers with fewer wedges than the stride are sampled proportionally, then get one check each.
    step = F.least(pair_count("degree"), F.lit(stride)).alias("step")
    centers = degrees.select("*", step).filter(
        deterministic_uniform(seed, "vertex") * stride < F.col("step")
    )
    wedges = materialize(
        _collect_higher_neighbors(edges, degrees, materialize(centers), stride)
        .selectExpr("*", "posexplode(above) AS (i, u)")
        .filter("i + 1 < size(above)")
        .selectExpr("*", "explode(sequence(i + 1, size(above) - 1, step)) AS start")
        .selectExpr(
            "*", f"start + pmod(xxhash64({seed}, step, a, u, start), step) AS j"
        )
        .filter("j < size(above)")
        .selectExpr("a", "u", "above[j] AS v")
    )
    candidate_pairs = materialize(wedges.groupBy("u", "v").count())
    closing_edges = materialize(
        lookup_join(edges, candidate_pairs, ["u", "v"]).dropna().distinct()
    )
    closed_wedges = lookup_join(
        wedges, closing_edges, ["u", "v"], HotKeys(candidate_pairs)
    ).dropna()
    sample = store(closed_wedges.selectExpr("a", "u AS b", "v AS c"))
    return TriangleSample(sample.rows, sample.count, stride)


def sample_at_least(graph: Graph, min_count: int, seed: int = 0) -> TriangleSample:
    """Increase the sampling rate until at least ``min_count`` triangles, or all, are found."""
    # The initial stride assumes one triangle for every two edges.
    stride = max(1, graph.listing[1].agg(total("degree")).first()[0] // (4 * min_count))
    while (
        sample := sample_by_stride(graph, stride, seed)
    ).count < min_count and stride > 1:
        stride = max(1, 3 * stride * max(sample.count, 1) // (4 * min_count))
    return sample


def estimate_triangles(graph: Graph, tolerance: float = 0.05, seed: int = 0) -> int:
    """Estimate the triangle count within a relative ``tolerance``. Small counts are exact."""
    sample = sample_at_least(graph, math.ceil((_Z_SCORE / tolerance) ** 2), seed)
    return sample.count * sample.stride


def sample_triangles(graph: Graph, size: int = 1000, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` distinct triangles (or all, if fewer) as ``(draw, a, b, c)``."""
    candidates = sample_at_least(graph, 4 * size, seed).rows.select(
        *ordered_triple("a", "b", "c")
    )
    return top_n(
        candidates,
        [deterministic_uniform(seed, "a", "b", "c"), "a", "b", "c"],
        size,
        "draw",
    )


def estimate_vertex_triangles(
    graph: Graph, tolerance: float = 0.2, seed: int = 0
) -> DataFrame:
    """Estimate per-vertex triangle counts as ``(vertex, degree, estimate)``.

    The expected total error, relative to the sum of the counts, is below ``tolerance``. At wedge
    sampling rate ``p``, that error is at most ``sqrt(n * t * (1 / p - 1))`` for ``n`` vertices
    whose counts sum to ``t``. A fixed-size pilot sample gives a lower bound on ``t`` and thus the
    minimum safe ``p``, so denser graphs are sampled at a lower rate. Edge rows are shuffled once,
    and neither deduplicated edges nor degrees are materialized.
    """
    adjacency, hubs = _build_approx_ranked_adjacency(graph.listed, seed)
    pilot_rate = min(1.0, _PILOT_SAMPLE_WEDGES / max(adjacency.metrics["wedges"], 1))
    partial_degrees = adjacency.rows.selectExpr(
        "explode(above) AS vertex", "1 AS degree"
    ).union(adjacency.rows.selectExpr("vertex", "size(above)"))
    pilot_hits, vertex_count = merge_single_rows(
        _search_sampled_fans(adjacency.rows, hubs, pilot_rate, ~seed).agg(
            F.count("*").alias("hits")
        ),
        partial_degrees.agg(F.approx_count_distinct("vertex").alias("vertices")),
    ).first()
    min_triangles = max(0, pilot_hits - _Z_SCORE * math.sqrt(pilot_hits)) / pilot_rate
    rate = 1 / (1 + tolerance**2 * 3 * min_triangles / max(vertex_count, 1))
    sampled_corners = corners(
        _search_sampled_fans(adjacency.rows, hubs, rate, seed)
    ).withColumn("hit", F.lit(1))
    return (
        union_by_name(partial_degrees, sampled_corners)
        .groupBy("vertex")
        .agg(F.sum("degree").alias("degree"), (F.count("hit") / rate).alias("estimate"))
        .withColumn("estimate", F.expr("least(estimate, degree / 2 * (degree - 1))"))
    )


def estimate_clustering_by_degree(
    graph: Graph, tolerance: float = 0.02, seed: int = 0
) -> DataFrame:
    """Estimate ``(min_degree, vertices, clustering)`` per degree band, within ``tolerance``.

    The mean clustering coefficient is the probability that two random neighbors of a random vertex
    are adjacent, so a fixed sample size per band is enough for any graph size (Seshadhri, Pinar
    and Kolda, "Triadic Measures on Graphs: The Power of Wedge Sampling", 2013).
    """
    # Each draw has variance at most 1/4, and subsampling the neighbors adds up to 25% to that.
    sample_size = math.ceil(1.25 * (_Z_SCORE / tolerance) ** 2 / 4)
    banded_degrees = graph.degrees.withColumn("min_degree", F.expr(_DEGREE_BAND_SQL))
    band_sizes = materialize(
        banded_degrees.groupBy("min_degree").agg(F.count("*").alias("vertices"))
    )
    centers = materialize(
        banded_degrees.join(F.broadcast(band_sizes), "min_degree")
        .filter(
            (F.col("degree") > 1)
            & (deterministic_uniform(seed, "vertex") * F.col("vertices") < sample_size)
        )
        .selectExpr(
            "vertex", "min_degree", "degree", f"ceil({sample_size} / vertices) AS draws"
        )
    )
    # Subsample neighbors to avoid collecting a hub's full list. The sampled pairs remain uniform.
    neighbor_fraction = F.expr("greatest(64, 8 * draws_vertex) / degree_vertex")
    sampled_pairs = materialize(
        graph.attach(symmetrize_edges(graph.edges.select("u", "v")), centers, "vertex")
        .filter(deterministic_uniform(seed, "vertex", "neighbor") < neighbor_fraction)
        .groupBy(
            "vertex", F.col("min_degree_vertex").alias("min_degree"), "draws_vertex"
        )
        .agg(
            F.sort_array(F.collect_list("neighbor")).alias("around"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr("*", "explode(sequence(1, draws_vertex)) AS draw")
        .selectExpr("*", f"pmod(xxhash64({seed}, vertex, draw), n) AS i")
        .selectExpr(
            "*", f"(i + 1 + pmod(xxhash64({seed}, vertex, -draw), n - 1)) % n AS j"
        )
        .groupBy("min_degree", *ordered_pair(F.expr("around[i]"), F.expr("around[j]")))
        .agg(F.count("*").alias("drawn"))
    )
    closed_pairs = sampled_pairs.join(graph.edges, ["u", "v"]).selectExpr(
        "min_degree", "drawn AS closed"
    )
    return (
        union_by_name(band_sizes, sampled_pairs, closed_pairs)
        .groupBy("min_degree")
        .agg(
            F.sum("vertices").alias("vertices"),
            F.zeroifnull(F.sum("closed") / F.sum("drawn")).alias("clustering"),
        )
    )


def sample_edges(edges: DataFrame, probability: float, seed: int = 0) -> DataFrame:
    """Sample canonical edges with ``probability``, keeping or dropping duplicates together.

    A triangle is retained with ``probability ** 3``. Sample before deduplicating so that only the
    sample is shuffled.
    """
    return edges.filter(deterministic_uniform(seed, "u", "v") < probability)


def estimate_graph_size(edges: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return one ``(edge_records, vertices, edges)`` row from a single scan of canonical edges.

    Distinct counts use theta sketches, which retain a fixed number of the smallest hashes. They
    are unaffected by duplicates and row order, and are exact at low cardinalities.
    """
    lg_nom_entries = math.ceil(2 * math.log2(_Z_SCORE / tolerance))
    return edges.selectExpr(
        "xxhash64(u, v) AS edge", "explode(array(u, v)) AS vertex"
    ).agg(
        F.expr("count(*) div 2 AS edge_records"),
        F.theta_sketch_estimate(F.theta_sketch_agg("vertex", lg_nom_entries)).alias(
            "vertices"
        ),
        F.theta_sketch_estimate(F.theta_sketch_agg("edge", lg_nom_entries)).alias(
            "edges"
        ),
    )


def _collect_higher_neighbors(
    edges: DataFrame, degrees: DataFrame, centers: DataFrame, stride: int
) -> DataFrame:
    """Return ``(a, step, above)`` with each center's higher-ranked neighbors, sorted by id."""
    hubs = HotKeys(degrees)
    directions = [
        f"{a}, degree_{a}, step_{a}, {b}, degree_{b}" for a, b in ("uv", "vu")
    ]
    neighbors = (
        lookup_join_each(edges, centers, "vertex", ["u", "v"], hot=hubs).selectExpr(
            f"stack(2, {', '.join(directions)}) AS (a, degree_a, step, vertex, known)"
        )
        # If a center is sampled with probability 1, so are all of its higher-ranked neighbors.
        .filter(f"step IS NOT NULL AND nvl(known >= degree_a, step < {stride})")
    )
    return (
        lookup_join(neighbors, degrees, ["vertex"], hubs)
        .filter("degree > degree_a OR degree = degree_a AND vertex > a")
        .groupBy("a", "step")
        .agg(F.sort_array(F.collect_set("vertex")).alias("above"))
    )


def _build_approx_ranked_adjacency(
    edges: DataFrame, seed: int
) -> tuple[MaterializedTable, HotKeys]:
    """Return ``(vertex, above)`` adjacency lists and hot keys. ``edges`` may contain duplicates.

    Any vertex ordering finds each triangle once, and ranking high-degree vertices last keeps the
    lists short. An edge sample is enough to identify those vertices; the rest are ordered by id.
    """
    sample = sample_edges(edges, _RANKING_SHARE, seed).selectExpr(
        "explode(array(u, v)) AS vertex"
    )
    frequent_vertices = (
        sample.groupBy("vertex").count().filter(F.col("count") >= _BUSY_SIGHTINGS)
    )
    approx_degrees = materialize(
        frequent_vertices.select(
            "vertex", (F.col("count") / _RANKING_SHARE).alias("load")
        )
    )
    hubs = HotKeys(approx_degrees)
    neighbors_sql = "sort_array(collect_set((load, high))).high AS above"
    adjacency = (
        lookup_join_each(edges, approx_degrees, "vertex", ["u", "v"], hot=hubs)
        .fillna(0)
        .selectExpr(
            "if(load_u <= load_v, u, v) AS vertex",
            "if(load_u <= load_v, v, u) AS high",
            "greatest(load_u, load_v) AS load",
        )
        .repartition("vertex")
        .groupBy("vertex")
        .agg(F.expr(neighbors_sql))
    )
    return store(adjacency, wedges=total(pair_count("size(above)"))), hubs


def _search_sampled_fans(
    adjacency: DataFrame, hubs: HotKeys, rate: float, seed: int
) -> DataFrame:
    """Sample triangles at ``rate`` by systematically sampling each fan before the shuffle."""
    sample_size_sql = f"int(ceil((size(above) - i - 1) * {rate}D - start)) AS picks"
    index_sql = f"least(i + 1 + int((start + pick) / {rate}D), size(above) - 1)"
    fans = (
        adjacency.selectExpr("vertex AS a", "above", "posexplode(above) AS (i, b)")
        .withColumn("start", deterministic_uniform(seed, F.lit("fan"), "a", "b"))
        .selectExpr("*", sample_size_sql)
        .filter("picks > 0")
        .selectExpr(
            "a",
            "b",
            f"transform(sequence(0, picks - 1), pick -> above[{index_sql}]) AS rest",
        )
    )
    joined = lookup_join_each(fans, adjacency, "vertex", ["b"], hot=hubs)
    return joined.select(
        "a", "b", F.explode(intersect_with_neighbors("rest", "b")).alias("c")
    )
