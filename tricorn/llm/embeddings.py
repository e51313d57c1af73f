"""Detect near-duplicate embeddings using a robust-pruned graph over overlapping cluster shards.

1. Deduplicate identical vectors into one node, and assign each node to the cells of its nearest
   centroids.
2. Build a graph for each cell in one task. Send each edge to every cell that contains both its
   endpoints, which merges the adjacency lists there without reshuffling the vectors.
3. In each cell, run a range search over the merged graph to find candidate links, and verify them
   in double precision. Tasks emit only link counts and a spanning forest, never all pairs in a
   cluster.
4. Measure recall by comparing a fixed set of queries with all nodes. If it is too low, retry the
   search with more overlap and a wider beam.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tricorn.functions.numbers import deterministic_uniform
from tricorn.llm.batches import sizes_to_offsets, run_starts
from tricorn.llm.cells import assign_overlapping_cells
from tricorn.llm.classes import with_cluster_representatives
from tricorn.llm.exact_links import count_exact_links
from tricorn.llm.pruned_graph import PrunedGraph, build_padded_adjacency
from tricorn.llm.vectors import unpack_unit_vectors, with_packed_vectors
from tricorn.operators.components import merge_roots
from tricorn.plans.scratch import (
    MaterializedTable,
    short_lived_shuffles,
    store,
    temporary_tables,
)
from tricorn.plans.skew import HotKeys, lookup_join
from tricorn.plans.tiles import assign_tiles
from tricorn.session import SHUFFLE_PARTITIONS

_TILE = ["cell", "low", "high"]

# The search also expands nodes up to this far below the threshold, so that it can reach matches
# connected only through them.
_SLACK = 0.02

# Number of queries whose links are enumerated per batch. Bounds task memory in dense clusters.
_LINKED_AT_ONCE = 128


@dataclass(frozen=True)
class GraphIndexSettings:
    """Settings for building, searching and auditing the index. None caps a vector's link count."""

    shard_size: int = 2048
    """Target number of nodes per cell. Dense cells over twice this size are split into tiles."""
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_every: int = 20
    """Rows whose id is a multiple of this are audited by brute force. Increase for large tables."""
    min_recall: float = 0.95


@dataclass(frozen=True)
class EmbeddingClusters:
    """The result of ``cluster_embeddings``."""

    classes: DataFrame
    """``(vec_id, n_links, component_id, kept)`` for each input row."""
    graph: DataFrame
    """The merged graph as ``(node, vec_id, neighbours)``; ``vec_id`` is the node's smallest id."""
    recall: float | None
    """Mean fraction of true links found per audited node, or ``None`` if none has links."""
    audited: int
    """Number of audited nodes that have links, which is the sample size for ``recall``."""


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphIndexSettings = GraphIndexSettings(),
) -> EmbeddingClusters:
    """Cluster ``(vec_id, embedding)`` rows, linking pairs with cosine similarity >= ``threshold``.

    ``n_links`` is a row's number of direct links, ``component_id`` is the smallest id in its
    connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked. Vectors of different lengths are not linked to each other. Identical vectors are linked,
    including those in duplicate rows. A row with a null id is linked as usual but never supplies
    the component id. Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    # Hashing skips null elements, so include the length to distinguish such vectors from valid ones.
    digest = F.struct(
        *[F.xxhash64(F.lit(seed), F.size("vector"), "vector") for seed in (1, 2)]
    )
    hashed_df = embeddings.selectExpr("vec_id", "embedding AS vector").withColumn(
        "digest", digest
    )
    with short_lived_shuffles(
        hashed_df.sparkSession
    ), temporary_tables() as register_temp:
        distinct_df = (
            with_packed_vectors(hashed_df)
            .dropna(subset="vector")
            .groupBy("digest")
            .agg(
                F.first("vector").alias("vector"),
                F.min("vec_id").alias("first"),
                F.count("*").alias("copies"),
                F.bool_or(F.col("vec_id") % settings.audit_every == 0).alias("audited"),
            )
            .withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "draw": deterministic_uniform(0, "vector"),
                }
            )
        )
        nodes = store(distinct_df, queries=F.count_if("audited"))
        counts = nodes.count, nodes.metrics["queries"]
        ground_truth = store(count_exact_links(nodes.rows, threshold, *counts))
        search_results, recall = _search_to_target_recall(
            nodes.rows, ground_truth.rows, threshold, settings
        )
        clustered_nodes = register_temp(
            store(_assign_clusters(nodes.rows, register_temp(search_results).rows))
        ).rows
    hot_keys = HotKeys(clustered_nodes.select("digest", "copies"))
    assignments = lookup_join(
        hashed_df.drop("vector"), clustered_nodes, ["digest"], hot_keys
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "nvl(leader, vec_id) AS component_id",
        "vec_id <=> nvl(leader, vec_id) AS kept",
    )
    merged_neighbours = F.expr(
        "array_distinct(flatten(collect_list(neighbours))) AS neighbours"
    )
    node_vec_ids = clustered_nodes.selectExpr("node", "first AS vec_id")
    graph = node_vec_ids.join(
        search_results.rows.groupBy("node").agg(merged_neighbours), "node"
    )
    return EmbeddingClusters(assignments, graph, recall, ground_truth.count)


def _assign_clusters(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    """Assign each node to a cluster, returning ``(node, first, digest, copies, leader, n_links)``."""
    edges = search_results.filter("node <> root").selectExpr("node AS u", "root AS v")
    return (
        with_cluster_representatives(
            nodes.select("node", "first", "digest", "copies"), edges
        )
        .join(_count_links(search_results), "node", "left")
        .withColumn("n_links", F.expr("zeroifnull(links) + copies - 1"))
        .drop("links")
    )


def _search_to_target_recall(
    nodes: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    settings: GraphIndexSettings,
) -> tuple[MaterializedTable, float | None]:
    """Widen and retry ``_search`` until it reaches ``min_recall``; return its results and recall."""
    while True:
        with temporary_tables() as register_temp:
            search_results = register_temp(store(_search(nodes, threshold, settings)))
        audit_df = ground_truth.join(_count_links(search_results.rows), "node", "left")
        recall = audit_df.agg(F.expr("avg(zeroifnull(links) / true_links)")).first()[0]
        if recall is None or recall >= settings.min_recall:
            return search_results, recall
        if settings.beam > 4 * settings.shard_size:
            raise RuntimeError(
                f"recall stays at {recall:.3f}; use larger shards or more overlap"
            )
        search_results.release()
        settings = replace(
            settings, overlap=settings.overlap + 2, beam=2 * settings.beam
        )


def _search(
    nodes: DataFrame, threshold: float, settings: GraphIndexSettings
) -> DataFrame:
    """Return each tile's search results and subgraph as ``(node, root, links, neighbours)``."""
    # Centroids at most twice the threshold angle apart belong to the same dense cluster.
    centroid_threshold = math.cos(2 * math.acos(threshold))
    tile_size = 2 * settings.shard_size
    nodes = nodes.select("node", "vector", "draw", "copies")
    assigned_nodes, oversized_cells = assign_overlapping_cells(
        nodes, settings.shard_size, settings.overlap, centroid_threshold
    )
    cell_members = assigned_nodes.withColumn("cell", F.explode("cells"))

    def group_by_tile(df: DataFrame) -> GroupedData:
        # An explicit partition count stops Spark from coalescing these small, compute-heavy inputs.
        num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
        return (
            assign_tiles(df, oversized_cells, "draw", tile_size)
            .repartition(num_partitions, *_TILE)
            .groupBy(*_TILE)
        )

    tiles = group_by_tile(cell_members)
    adjacency_df = tiles.applyInArrow(
        lambda tile: _build_block_graph(tile, settings),
        "cell bigint, node bigint, draw double, own array<bigint>",
    )
    return tiles.cogroup(group_by_tile(adjacency_df)).applyInArrow(
        lambda tile, adjacency: _search_tile(tile, adjacency, threshold, settings.beam),
        "node bigint, root bigint, links bigint, neighbours array<bigint>",
    )


def _count_links(search_results: DataFrame) -> DataFrame:
    return (
        search_results.filter("links > 0")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _build_block_graph(tile: pa.Table, settings: GraphIndexSettings) -> pa.Table:
    """Build a block's graph and emit each node's edges for every cell containing both endpoints."""
    tile = tile.filter(pc.equal(tile["low"], tile["high"])).sort_by("draw")
    if not len(tile):
        return tile.select(["cell", "node", "draw", "cells"]).rename_columns(
            {"cells": "own"}
        )
    unit_vectors = unpack_unit_vectors(tile["vector"])
    cells = _get_cell_assignments(tile)
    graph = PrunedGraph.build(
        unit_vectors, settings.degree, settings.beam, settings.alpha
    )
    neighbour_cells = cells.take(graph.neighbours, axis=0, mode="clip")
    shares_cell = (cells[:, :, None, None] == neighbour_cells[:, None]).any(axis=3)
    sources, cell_idx, edge_idx = np.nonzero(
        shares_cell & (graph.neighbours < graph.none)[:, None]
    )
    list_starts = run_starts(sources * cells.shape[1] + cell_idx)
    targets = tile["node"].to_numpy()[graph.neighbours[sources, edge_idx]]
    source_rows = tile.select(["node", "draw"]).take(sources[list_starts])
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(list_starts, len(sources)), targets
    )
    return source_rows.add_column(
        0, "cell", [cells[sources, cell_idx][list_starts]]
    ).append_column("own", neighbour_lists)


def _search_tile(
    tile: pa.Table, adjacency: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Query the low block's graph with the high block's nodes. The two blocks may be the same."""
    tile = tile.sort_by([("block", "ascending"), ("draw", "ascending")])
    nodes, block_ids, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    cell, low, high = (tile[name][0].as_py() for name in _TILE)
    num_indexed = np.count_nonzero(block_ids == low)
    queries = np.flatnonzero(block_ids == high)
    sources, targets = _merge_adjacency_lists(adjacency, tile["node"][:num_indexed])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), dtype=np.int64)
    if num_indexed:
        unit_vectors = unpack_unit_vectors(tile["vector"])
        cells = _get_cell_assignments(tile)
        graph = PrunedGraph(
            unit_vectors[:num_indexed],
            build_padded_adjacency(sources, targets, num_indexed, num_indexed),
        )
        is_match = _find_verified_links(graph, unit_vectors, queries, threshold, beam)
        matched_rows = np.flatnonzero(is_match.any(axis=1))
        matched_nodes = np.flatnonzero(is_match.any(axis=0))
        matched_queries = queries[matched_rows]
        is_match = is_match[matched_rows][:, matched_nodes]
        # Assign a pair that shares several cells to the lowest-numbered one to avoid double counting.
        for query_cells, node_cells in product(
            cells[matched_queries].T, cells[matched_nodes].T
        ):
            is_match[query_cells < cell] &= (
                query_cells[query_cells < cell, None] != node_cells
            )
        for start in range(0, len(matched_queries), _LINKED_AT_ONCE):
            row_idx, col_idx = np.nonzero(is_match[start : start + _LINKED_AT_ONCE])
            endpoints = np.stack(
                [matched_queries[start + row_idx], matched_nodes[col_idx]]
            )
            np.add.at(link_counts, endpoints.ravel(), copies[endpoints[::-1].ravel()])
            roots = merge_roots(roots, endpoints)
    if low < high:
        sources, targets = sources[:0], targets[:0]
    offsets = sizes_to_offsets(np.bincount(sources, minlength=len(nodes)))
    results = pa.table({"node": nodes, "root": nodes[roots], "links": link_counts})
    results = results.append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, nodes[targets])
    )
    return results.filter((link_counts > 0) | (low == high))


def _get_cell_assignments(tile: pa.Table) -> np.ndarray:
    """Return one row of cell ids per node, padded with the tile's cell id."""
    cell_lists = tile["cells"].combine_chunks()
    node_idx = cell_lists.value_parent_indices().to_numpy()
    return build_padded_adjacency(
        node_idx, cell_lists.flatten().to_numpy(), len(tile), tile["cell"][0].as_py()
    )


def _merge_adjacency_lists(
    adjacency: pa.Table, nodes: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edges among ``nodes`` as indices into ``nodes``, sorted by source."""
    neighbour_lists = adjacency["own"].combine_chunks()
    endpoints = (
        adjacency["node"].take(neighbour_lists.value_parent_indices()),
        neighbour_lists.flatten(),
    )
    sources, targets = (
        np.asarray(pc.index_in(ids, nodes).fill_null(-1), np.int64) for ids in endpoints
    )
    edges = np.sort((sources * len(nodes) + targets)[(sources >= 0) & (targets >= 0)])
    return np.divmod(edges[run_starts(edges)], len(nodes))


def _find_verified_links(
    graph: PrunedGraph,
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a boolean query-by-node matrix of verified links, with each pair marked only once."""
    is_self_join = queries.size and queries[0] < graph.none
    entry_points = queries if is_self_join else None
    is_match = np.zeros((len(queries), graph.none), dtype=bool)
    candidate_lists = graph.range_search(
        unit_vectors[queries], threshold - _SLACK, beam, entry_points
    )
    for row, candidates in enumerate(candidate_lists):
        if len(candidates) > is_self_join:
            candidates = candidates[
                unit_vectors[candidates] @ unit_vectors[queries[row]] >= threshold
            ]
            is_match[row, candidates[candidates < queries[row]]] = True
            if is_self_join:
                is_match[candidates[candidates > row], row] = True
    return is_match
