"""Approximation and sampling queries, for when exact results are too expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.derived_graphs import write_edge_sample, write_rewired_graph
from tricorn.operators import distances, estimates
from tricorn.operators.edges import canonicalize_edges
from tricorn.plans.scratch import new_scratch_path
from tricorn.plans.summaries import create_counts_row
from tricorn.queries.inputs import load_follower_graph, load_valid_edges
from tricorn.sources.tables import read_table


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the follower graph's triangle count within 5%."""
    return create_counts_row(
        spark,
        estimate=estimates.estimate_triangles(load_follower_graph(spark, data_dir)),
    )


def edge_sample_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 25% random sample of the follower edges and extrapolate the total triangle count."""
    follows = read_table(spark, data_dir, "follow_edges")
    return write_edge_sample(follows, new_scratch_path(spark, "edge-sample"), one_in=4)


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient of each degree bucket within 0.02."""
    return estimates.estimate_clustering_by_degree(load_follower_graph(spark, data_dir))


def approx_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-account triangle counts, with total error below 25% of their sum."""
    return estimates.estimate_vertex_triangles(load_follower_graph(spark, data_dir))


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vertex and edge counts of ``edge_lines`` within 5%, in one scan."""
    return estimates.estimate_graph_size(
        canonicalize_edges(load_valid_edges(spark, data_dir))
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of account pairs reachable within each hop count."""
    return distances.degrees_of_separation(load_follower_graph(spark, data_dir))


def rewired_triangle_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles after a random, degree-preserving rewiring of the follower graph."""
    return write_rewired_graph(
        load_follower_graph(spark, data_dir), new_scratch_path(spark, "rewired")
    )


def sample_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 triangles uniformly at random from the follower graph."""
    return estimates.sample_triangles(load_follower_graph(spark, data_dir), size=1000)
