"""Compute exact link counts for a given set of query vectors by brute force.

These counts are the ground truth for auditing approximate search. They take one job with one
shuffle, and the cost depends only on the number of queries and vectors, however sparse the links.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.vectors import group_by_dimension
from tricorn.session import SHUFFLE_PARTITIONS, Setting

# Approximate number of queries, and of candidate vectors, compared per task.
AUDIT_BLOCK_SIZE = Setting("spark.tricorn.llm.auditBlock", 1 << 14)

# Side length of the square tiles in which cosine similarities are computed.
_TILE_SIZE = 768


def count_exact_links(
    nodes: DataFrame, threshold: float, count: int, queries: int
) -> DataFrame:
    """Return ``(node, true_links)`` for each ``audited`` node that has at least one link.

    ``nodes`` holds ``(node, vector, copies, audited)`` rows with packed vectors. ``count`` is the
    number of nodes and ``queries`` is the number audited. Nodes and queries are hashed into blocks,
    and each query block is compared with each node block in a task. Each link is weighted by the
    ``copies`` of the matched node.
    """
    block_size = AUDIT_BLOCK_SIZE.get(nodes.sparkSession)
    num_query_blocks = queries // block_size + 1
    num_node_blocks = count // block_size + 1

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("node"), num_blocks)

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def replicate_to_tiles(
        df: DataFrame, copies: Column, i: Column, j: Column
    ) -> DataFrame:
        replicated_df = df.select(
            "node", "vector", copies.alias("copies"), i.alias("i"), j.alias("j")
        )
        return replicated_df.selectExpr(
            "node", "vector", "copies", f"i * {num_node_blocks}L + j AS tile"
        )

    # Query rows are marked with copies = 0.
    tiles = replicate_to_tiles(
        nodes.filter("audited"),
        F.lit(0),
        hash_to_block(num_query_blocks),
        explode_blocks(num_node_blocks),
    ).union(
        replicate_to_tiles(
            nodes,
            F.col("copies"),
            explode_blocks(num_query_blocks),
            hash_to_block(num_node_blocks),
        )
    )
    return (
        tiles.repartition(SHUFFLE_PARTITIONS.get(nodes.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _compare(tile, threshold), "node bigint, links bigint"
        )
        .groupBy("node")
        .agg(F.sum("links").alias("true_links"))
    )


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each query's links within a tile.

    Similarities are computed in single precision, then recomputed in double precision wherever
    rounding error could change whether a pair matches.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), dtype=np.int64)
    for rows, unit_vectors in group_by_dimension(tile["vector"]):
        queries = np.flatnonzero(copies[rows] == 0)
        candidates = np.flatnonzero(copies[rows])
        vectors_f32 = unit_vectors.astype(np.float32)
        error_bound = (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
        for query_batch, candidate_batch in product(
            _split_into_tiles(queries), _split_into_tiles(candidates)
        ):
            similarities = (
                vectors_f32[query_batch] @ vectors_f32[candidate_batch].T
            ).ravel()
            pair_idx = np.flatnonzero(similarities >= threshold - error_bound)
            query_idx = query_batch[pair_idx // len(candidate_batch)]
            candidate_idx = candidate_batch[pair_idx % len(candidate_batch)]
            is_match = similarities[pair_idx] >= threshold + error_bound
            if not is_match.all():
                is_match = (
                    unit_vectors[query_batch] @ unit_vectors[candidate_batch].T
                ).ravel()[pair_idx] >= threshold
            query_idx = rows[query_idx[is_match]]
            candidate_idx = rows[candidate_idx[is_match]]
            np.add.at(
                link_counts,
                query_idx,
                copies[candidate_idx] * (nodes[query_idx] != nodes[candidate_idx]),
            )
    return pa.table({"node": nodes, "links": link_counts}).filter(link_counts > 0)


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _TILE_SIZE] for start in range(0, len(rows), _TILE_SIZE)
    ]
