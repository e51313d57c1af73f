"""Tests for iterative operators on worst-case graph topologies."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.brute_force import ReferenceGraph
from tests.support import create_df, create_graph, collect_sorted_rows
from tricorn.operators import sharding
from tricorn.operators.components import connected_components
from tricorn.operators.sharding import assign_balanced_shards
from tricorn.plans.scratch import materialize
from tricorn.session import BLOCK_ROWS


def permute_vertex_ids(edges):
    """Relabel vertices so that ID order is unrelated to adjacency."""
    return [(u * 7919 % 10_007, v * 7919 % 10_007) for u, v in edges]


def session_with_block_rows(spark, block_rows):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, str(block_rows))
    return session


def generate_dense_core_edges(num_vertices):
    rng = random.Random(0)
    return [
        (u, v)
        for u, v in combinations(range(num_vertices), 2)
        if rng.random() < 3 / (u + 3)
    ]


def test_connected_components_handles_long_paths_across_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, "40")
    edges = [(v, v + 2) for v in range(1500)] + [(-1, -1)]
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        create_df(session, edges, "u bigint, v bigint")
    )
    assert collect_sorted_rows(components_df) == [
        (-1, -1),
        *[(v, v % 2) for v in range(1502)],
    ]


def test_path_with_increasing_edge_weights_forms_one_group(spark):
    edges_df = create_df(
        spark,
        [(v, v + 1, v + 1) for v in range(40)],
        "u bigint, v bigint, weight bigint",
    )
    volumes_df = materialize(spark.range(41).selectExpr("id AS vertex", "1 AS volume"))
    assert collect_sorted_rows(
        sharding._group_by_strongest_edge(edges_df, volumes_df)
    ) == [(v, 0) for v in range(41)]


def test_shards_recover_planted_communities_despite_a_hub(spark):
    rng = random.Random(0)
    ids = rng.sample(range(1, 10**6), 480)
    communities = [ids[start : start + 30] for start in range(0, 480, 30)]
    edges = [
        pair
        for community in communities
        for pair in combinations(community, 2)
        if rng.random() < 0.5
    ]
    edges += [(0, v) for v in ids[::3]] + [rng.sample(ids, 2) for _ in range(300)]
    shard_by_vertex = dict(
        collect_sorted_rows(
            assign_balanced_shards(create_graph(spark, edges), shards=4)
        )
    )
    triangles = ReferenceGraph(edges).triangles
    intra_shard_count = sum(
        shard_by_vertex[a] == shard_by_vertex[b] == shard_by_vertex[c]
        for a, b, c in triangles
    )
    assert intra_shard_count > 0.85 * len(triangles)
    assert max(Counter(shard_by_vertex.values()).values()) <= 1.05 * 121
