"""Jobs that derive a new graph and write it as an edge list that the counting jobs can read.

A job fails if ``output`` already exists, unless ``replace`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.numbers import total
from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.operators.estimates import sample_edges
from tricorn.operators.graph import Graph
from tricorn.operators.relabelling import rank_by_degree, relabel
from tricorn.operators.rewiring import rewire
from tricorn.operators.ties import extract_backbone
from tricorn.operators.triangles import edge_support, graph_size, triangle_count
from tricorn.plans.scratch import materialize, store
from tricorn.sources.folders import prepare_output_folders
from tricorn.sources.formats import write_edge_list
from tricorn.sources.tables import write_table


def write_relabelled_graph(
    graph: Graph, output: str, *, replace: bool = False
) -> DataFrame:
    """Relabel vertices by degree, writing the id mapping to ``ids`` and the edge list to ``edges``.

    Id order then matches degree order, which reduces the wedges written for a skewed graph. Returns
    the edges with their new and old ids.
    """
    prepare_output_folders(graph.spark, [output], replace=replace)
    id_mapping_df = write_table(rank_by_degree(graph), f"{output}/ids")
    edges_df = materialize(relabel(graph, id_mapping_df))
    write_edge_list(edges_df, f"{output}/edges")
    return edges_df


def write_backbone(graph: Graph, output: str, *, replace: bool = False) -> DataFrame:
    """Write each vertex's top edges by embeddedness, and return them with their support."""
    prepare_output_folders(graph.spark, [output], replace=replace)
    backbone_df = materialize(extract_backbone(graph))
    write_edge_list(backbone_df, output)
    return backbone_df


def write_rewired_graph(
    graph: Graph, output: str, *, seed: int = 0, replace: bool = False
) -> DataFrame:
    """Write a degree-preserving random graph to ``edges`` and both triangle counts to ``counts``.

    Returns the rewired edges as ``(u, v, in_original, support)``.
    """
    prepare_output_folders(graph.spark, [output], replace=replace)
    original_df = graph.edges.selectExpr("u", "v", "true AS known")
    # The support counts are already partitioned by edge, so only the original edges are shuffled.
    joined_df = edge_support(rewire(graph, seed=seed)).join(
        original_df, ["u", "v"], "left"
    )
    rewired_df = joined_df.selectExpr(
        "u", "v", "known IS NOT NULL AS in_original", "support"
    )
    rewired_table = store(rewired_df, sides=total("support"))
    write_edge_list(rewired_table.rows, f"{output}/edges")
    counts_df = triangle_count(graph).selectExpr(
        "triangles AS original_triangles",
        f"{rewired_table.metrics['sides'] // 3}L AS rewired_triangles",
    )
    write_table(counts_df, f"{output}/counts")
    return rewired_table.rows


def write_edge_sample(
    df: DataFrame, output: str, one_in: int, *, seed: int = 0, replace: bool = False
) -> DataFrame:
    """Write a ``1 / one_in`` sample of ``(src, dst)`` edges and estimate the total triangles."""
    prepare_output_folders(df.sparkSession, [output], replace=replace)
    edges_df = filter_ascending_edges(canonicalize_edges(df))
    sampled_graph = Graph(sample_edges(edges_df, 1 / one_in, seed).distinct())
    write_edge_list(sampled_graph.edges, output)
    return graph_size(sampled_graph).selectExpr(
        "edges AS sampled_edges",
        "triangles AS sampled_triangles",
        f"triangles * {one_in**3} AS estimate",
    )
