"""Tests that ranking propagates exact scores between blocks without reshuffling edges."""

from __future__ import annotations

import random
from itertools import combinations

from tests.brute_force import ReferenceGraph
from tests.support import assert_same_rows, create_df, create_graph, collect_sorted_rows
from tests.test_shuffle_volume import ShuffleRecorder, generate_random_pairs
from tricorn import Graph
from tricorn.operators import ranking
from tricorn.operators.triangles import supported_edges
from tricorn.plans import scratch
from tricorn.session import BLOCK_ROWS


def test_iteration_shuffles_one_row_per_block_pair_not_per_edge(spark, monkeypatch):
    recorder = ShuffleRecorder(spark)
    edges = generate_random_pairs(100, 600)
    original_write = scratch._write
    recorder.session.conf.set(BLOCK_ROWS.key, "200")
    monkeypatch.setattr(
        scratch, "_write", lambda df: original_write(recorder.watched(df))
    )
    ranks_df = ranking.triangle_weighted_rank(create_graph(recorder.session, edges))
    assert_same_rows(
        collect_sorted_rows(ranks_df), ReferenceGraph(edges).triangle_rank().items()
    )
    assert sum(row_count > 3 * 3 for row_count in recorder.rows()) < 20


def test_small_cliques_are_colocated_and_large_cliques_span_blocks(spark):
    session = spark.newSession()
    ids = random.Random(0).sample(range(1, 10**6), 340)
    session.conf.set(BLOCK_ROWS.key, "400")
    cliques = [ids[start : start + 6] for start in range(0, 300, 6)] + [ids[300:]]
    graph = create_graph(
        session, [pair for clique in cliques for pair in combinations([0, *clique], 2)]
    )
    edges_df = scratch.materialize(supported_edges(graph, by_rank=True))
    block_by_vertex = dict(
        collect_sorted_rows(
            ranking._assign_blocks(graph, edges_df, 8).select("u", "block")
        )
    )
    *small_block_counts, large_block_count = [
        len({block_by_vertex[vertex] for vertex in clique}) for clique in cliques
    ]
    assert set(small_block_counts) == {1} and large_block_count > 4


def test_ranking_supports_string_ids_and_empty_blocks(spark):
    session = spark.newSession()
    edges = ["wx", "wy", "xy", "xz", "yz", "zq"]
    session.conf.set(BLOCK_ROWS.key, "1")
    graph = Graph.from_rows(create_df(session, edges, "src string, dst string"))
    ranks_df = ranking.triangle_weighted_rank(graph, iterations=1, damping=1)
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        [("w", 1 / 8), ("x", 3 / 8), ("y", 3 / 8), ("z", 1 / 8)],
    )
