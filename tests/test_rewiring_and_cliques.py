"""Tests for random rewiring against a sequential reference, and for worst-case clique search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from statistics import mean
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.brute_force import ReferenceGraph
from tests.support import create_graph, collect_sorted_rows, read_output_lines
from tricorn import Graph
from tricorn.jobs.derived_graphs import write_rewired_graph
from tricorn.operators import cliques, rewiring
from tricorn.operators.cliques import maximal_cliques
from tricorn.operators.rewiring import rewire
from tricorn.sources.tables import read_table


def rewire_by_edge_swaps(graph: ReferenceGraph, seed: int) -> ReferenceGraph:
    rng = random.Random(seed)
    edges = sorted(graph.edges)
    edge_set = set(graph.edges)
    for _ in range(15 * len(edges)):
        i = rng.randrange(len(edges))
        j = rng.randrange(len(edges))
        (a, b), (c, d) = edges[i], edges[j][:: rng.choice([1, -1])]
        new_edges = (min(a, d), max(a, d)), (min(b, c), max(b, c))
        if a != d and b != c and edge_set.isdisjoint(new_edges):
            edge_set ^= {edges[i], edges[j], *new_edges}
            edges[i], edges[j] = new_edges
    return ReferenceGraph(edges)


@pytest.mark.parametrize("block_edges", [250_000, 1000])
def test_block_rewiring_matches_sequential_statistics(spark, data_root, block_edges):
    graph = Graph.from_rows(
        read_table(spark, str(data_root / "sf0.01"), "follow_edges")
    )
    original = ReferenceGraph(collect_sorted_rows(graph.edges))
    rewired = ReferenceGraph(
        collect_sorted_rows(rewire(graph, block_edges=block_edges).edges)
    )
    references = [rewire_by_edge_swaps(original, seed) for seed in range(2)]
    assert rewired.degree == original.degree
    for metric in (lambda g: len(g.triangles), lambda g: len(g.edges & original.edges)):
        assert metric(rewired) == pytest.approx(mean(map(metric, references)), rel=0.07)


def test_baseline_writes_both_counts_and_is_deterministic_across_configs(
    spark, cramped, tmp_path
):
    edges = [
        pair
        for start in range(0, 60, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    rows = collect_sorted_rows(
        write_rewired_graph(create_graph(spark, edges), f"{tmp_path}/a")
    )
    assert read_output_lines(tmp_path / "a/edges") == sorted(
        f"{u}\t{v}\n" for u, v, _, _ in rows
    )
    counts = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/a/counts"))
    assert counts == [(60, len(ReferenceGraph(rows).triangles))] and counts[0][1] < 10
    reversed_graph = create_graph(cramped, [(v, u) for u, v in reversed(edges)])
    assert (
        collect_sorted_rows(write_rewired_graph(reversed_graph, f"{tmp_path}/b"))
        == rows
    )


def test_batched_edge_swaps_sample_graphs_uniformly():
    u, v = zip((0, 1), (0, 2), (0, 3), (1, 2), (3, 4), (4, 5))
    block = pa.table({"u": u, "v": v, "key_u": u, "key_v": v, "block": [0] * 6})
    sample_counts = Counter()
    for iteration in range(4000):
        u, v = rewiring._swap_block_edges(block, 1, str(iteration)).columns
        block = pa.table([u, v, u, v, block["block"]], block.column_names)
        sample_counts[frozenset(zip(u.to_pylist(), v.to_pylist()))] += 1
    degrees = ReferenceGraph(next(iter(sample_counts))).degree
    candidates = combinations(combinations(range(6), 2), 6)
    graphs = [
        frozenset(edges)
        for edges in candidates
        if ReferenceGraph(edges).degree == degrees
    ]
    assert sample_counts == pytest.approx(
        dict.fromkeys(graphs, 4000 / len(graphs)), rel=0.35
    )


def test_overlapping_and_very_large_cliques_are_each_listed_once(spark):
    multipartite_edges = [
        (u, v) for u, v in combinations(range(18), 2) if u // 3 != v // 3
    ]
    cliques_df = maximal_cliques(
        create_graph(spark, [*multipartite_edges, *combinations(range(100, 180), 2)])
    )
    sizes_df = (
        cliques_df.distinct()
        .selectExpr("size(members) AS size")
        .groupBy("size")
        .count()
    )
    assert (
        collect_sorted_rows(sizes_df) == [(6, 3**6), (80, 1)]
        and cliques_df.count() == 3**6 + 1
    )


def test_large_complete_graph_is_searched_from_one_vertex(spark):
    graph = Graph(
        spark.range(999).selectExpr("id AS u", "explode(sequence(id + 1, 999)) AS v")
    )
    assert collect_sorted_rows(maximal_cliques(graph)) == [(list(range(1000)),)]
    assert collect_sorted_rows(
        cliques._find_undominated_neighborhoods(graph).select("vertex")
    ) == [(0,)]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_dense_graph_cliques_match_brute_force_with_and_without_splitting(
    request, session
):
    rng = random.Random(0)
    subgraphs = [(range(40), 0.6), (range(100, 118), 0.9), (range(200, 300), 0.15)]
    edges = [
        e
        for ids, density in subgraphs
        for e in combinations(ids, 2)
        if rng.random() < density
    ]
    cliques_df = maximal_cliques(create_graph(request.getfixturevalue(session), edges))
    actual = collect_sorted_rows(
        cliques_df.selectExpr("array_join(members, ',')", "size(members)")
    )
    assert actual == sorted(ReferenceGraph(edges).maximal_cliques())


def test_small_neighborhoods_are_paired_only_once(spark, monkeypatch):
    monkeypatch.setattr(cliques, "paired_fans", spy := Mock(wraps=cliques.paired_fans))
    cliques_df = maximal_cliques(
        create_graph(spark, [*combinations(range(7), 2), (6, 7), (5, 7)])
    )
    assert collect_sorted_rows(cliques_df) == [(list(range(7)),), ([5, 6, 7],)]
    assert spy.call_count == 1


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_cliques_ignore_nulls_self_loops_and_duplicate_edges(request, session):
    spark = request.getfixturevalue(session)
    invalid_edges = [(None, 1), (2, None), (None, None), (3, 3)]
    expected_cliques = [range(8), range(5, 11), range(20, 24), range(22, 25)]
    edges = [pair for clique in expected_cliques for pair in combinations(clique, 2)]
    cliques_df = maximal_cliques(
        create_graph(spark, [*edges, *invalid_edges, *[(v, u) for u, v in edges[::2]]])
    )
    assert collect_sorted_rows(cliques_df) == [
        (list(clique),) for clique in expected_cliques
    ]
    assert (
        collect_sorted_rows(maximal_cliques(create_graph(spark, invalid_edges))) == []
    )
