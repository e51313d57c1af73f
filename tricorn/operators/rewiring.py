"""Degree-preserving random rewiring, as a null model for triangle counts.

A *double edge swap* replaces ``a-b`` and ``c-d`` with ``a-d`` and ``c-b`` if that creates no self-loop
or duplicate edge. Random swaps converge to a uniform sample (Fosdick, Larremore, Nishimura and
Ugander, "Configuring Random Graph Models with Fixed Degree Sequences", 2018).

Each pass hash-partitions all vertex *pairs* into blocks. A task swaps only among the pairs in its
block, so it knows exactly which of them are edges, and no two tasks can create the same edge. It
proposes swaps in batches and accepts those whose old and new pairs conflict with no other edge or
proposal. Applying the same batch again would reverse them, so the sample stays unbiased.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.operators.graph import Graph
from tricorn.plans.scratch import materialize, store

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_BLOCKS = 8
_BATCHES_PER_PASS = 16

# Number of passes to run in one plan before materializing the result to truncate the lineage.
_PASSES_PER_JOB = 8


def rewire(
    graph: Graph, passes: int = 8, seed: int = 0, block_edges: int = 250_000
) -> Graph:
    """Sample a simple graph with the same vertex degrees as ``graph``, approximately uniformly.

    The result depends only on the edges and the arguments, not on configuration or partitioning.
    """
    num_blocks = max(_MIN_BLOCKS, math.ceil(graph.edge_count / block_edges))
    # A hub's degree exceeds a quarter of a block's edges, so there are at most 8 * num_blocks hubs.
    hubs = materialize(
        graph.degrees.filter(F.col("degree") > graph.edge_count / num_blocks / 4)
    )
    edges = graph.edges.select("u", "v")
    previous_checkpoint = None
    for pass_index in range(passes):
        if pass_index and pass_index % _PASSES_PER_JOB == 0:
            checkpoint = store(edges)
            if previous_checkpoint:
                previous_checkpoint.release()
            edges = checkpoint.rows
            previous_checkpoint = checkpoint
        edges = _run_edge_swap_pass(
            graph.attach(edges, hubs, "u", "v"), num_blocks, f"{seed} {pass_index}"
        )
    return Graph(edges)


def _run_edge_swap_pass(edges: DataFrame, num_blocks: int, salt: str) -> DataFrame:
    """Run one swap pass, partitioning edges by their lower endpoint key. Hubs get high keys."""

    def key_sql(endpoint: str) -> str:
        return f"shiftrightunsigned(xxhash64('{salt}', {endpoint}), 2) + if(hub_{endpoint}, {1 << 62}, 0)"

    min_key_sql = f"least({key_sql('u')}, {key_sql('v')})"
    return (
        edges.selectExpr(
            "u", "v", "degree_u IS NOT NULL AS hub_u", "degree_v IS NOT NULL AS hub_v"
        )
        # Sort edges keyed by the same endpoint together to improve compression.
        .sortWithinPartitions(F.expr(min_key_sql))
        .withColumn("block", F.expr(f"int({min_key_sql} % {num_blocks})"))
        .repartitionById(num_blocks, "block")
        # Recompute the keys after the shuffle: they do not compress and would double its size.
        .selectExpr("bigint(u)", "bigint(v)", key_sql("u"), key_sql("v"), "block")
        .toDF("u", "v", "key_u", "key_v", "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: _swap_block_edges(block, num_blocks, salt),
            "u bigint, v bigint",
        )
    )


def _swap_block_edges(block: pa.Table, num_blocks: int, salt: str) -> pa.Table:
    block, block_id = (
        block.sort_by([("u", "ascending"), ("v", "ascending")]),
        block["block"][0].as_py(),
    )
    ids, endpoints = np.unique(
        np.concatenate([block["u"], block["v"]]), return_inverse=True
    )
    vertex_keys = np.empty_like(ids)
    endpoints = endpoints.reshape(2, -1)
    vertex_keys[endpoints] = np.stack([block["key_u"], block["key_v"]])
    rng = np.random.default_rng([block_id, *salt.encode()])

    def is_valid_in_block(pairs: np.ndarray) -> np.ndarray:
        return (pairs[0] != pairs[1]) & (
            np.minimum(*vertex_keys[pairs]) % num_blocks == block_id
        )

    for _ in range(_BATCHES_PER_PASS):
        # Vary the batch size, because only small batches avoid conflicts in a dense block.
        batch_size = rng.integers(len(block) // 2, endpoint=True)
        first, second = rng.permutation(len(block))[: 2 * batch_size].reshape(
            2, batch_size
        )
        (a, b), second_edges = endpoints[:, first], endpoints[:, second]
        c, d = np.where(rng.random(batch_size) < 0.5, second_edges, second_edges[::-1])
        left, right = np.stack([a, d]), np.stack([c, b])
        is_eligible = is_valid_in_block(left) & is_valid_in_block(right)
        old_indices = np.concatenate([first[is_eligible], second[is_eligible]])
        new_edges = np.hstack([left[:, is_eligible], right[:, is_eligible]])
        is_unique = _unique_pair_mask(np.hstack([endpoints, new_edges]))
        is_accepted = np.tile(
            (is_unique[old_indices] & is_unique[len(block) :])
            .reshape(2, -1)
            .all(axis=0),
            2,
        )
        endpoints[:, old_indices[is_accepted]] = new_edges[:, is_accepted]
    return pa.table(
        {"u": ids[np.minimum(*endpoints)], "v": ids[np.maximum(*endpoints)]}
    )


def _unique_pair_mask(pairs: np.ndarray) -> np.ndarray:
    pair_keys = np.minimum(*pairs) << 32 | np.maximum(*pairs)
    _, inverse, counts = np.unique(pair_keys, return_inverse=True, return_counts=True)
    return counts[inverse] == 1
