"""Tests that closure rates are computed exactly without shuffling neighbour pairs."""

from __future__ import annotations

import math

import pytest

from tests.brute_force import ReferenceGraph
from tests.support import assert_same_rows, create_df, create_graph, collect_sorted_rows
from tests.test_shuffle_volume import ShuffleRecorder, generate_random_pairs
from tricorn import Graph
from tricorn.operators.closure import closure_rates
from tricorn.session import BLOCK_ROWS


def test_closure_rates_shuffle_adjacency_lists_instead_of_wedges(spark):
    recorder = ShuffleRecorder(spark)
    pairs = generate_random_pairs(150, 2400)
    edges, later_edges = pairs[:2000], pairs[1900:]
    result_df = closure_rates(
        create_graph(recorder.session, edges), create_df(recorder.session, later_edges)
    )
    expected = ReferenceGraph(edges).closure_rates(ReferenceGraph(later_edges))
    assert_same_rows(collect_sorted_rows(recorder.watched(result_df)), expected)
    assert max(recorder.rows()) <= 2 * len(edges) + len(later_edges)


def test_common_neighbour_count_can_exceed_block_size(spark):
    session = spark.newSession()
    schema = "src string, dst string"
    session.conf.set(BLOCK_ROWS.key, "150")
    edges = [(hub, f"n{leaf}") for hub in "xyz" for leaf in range(400)] + [("x", "y")]
    later_edges_df = create_df(session, [("z", "x"), ("n1", "n2"), ("y", "x")], schema)
    actual = collect_sorted_rows(
        closure_rates(
            Graph.from_rows(create_df(session, edges, schema)), later_edges_df
        )
    )
    assert [row[:3] for row in actual] == [(3, math.comb(400, 2), 1), (400, 2, 1)]


def test_original_vertex_id_is_not_shuffled_after_indexing(spark):
    recorder = ShuffleRecorder(spark)
    pairs = generate_random_pairs(30, 120)
    recorder.watched(
        closure_rates(
            create_graph(recorder.session, pairs), create_df(recorder.session, [])
        )
    )
    assert recorder.rows("v", "number_u") and not recorder.rows("u", "v", "number_u")


def test_hub_edge_is_shuffled_to_blocks_once_regardless_of_orientation(spark):
    recorder = ShuffleRecorder(spark)
    edges = [(hub, leaf) for hub in (-1, 0, 99) for leaf in range(1, 41)]
    result_df = closure_rates(
        create_graph(recorder.session, edges), create_df(recorder.session, [])
    )
    assert collect_sorted_rows(recorder.watched(result_df)) == [
        (3, math.comb(40, 2), 0, 0.0),
        (40, 3, 0, 0.0),
    ]
    assert recorder.rows("centre", "block") == [len(edges) + 40]


@pytest.mark.parametrize("hub_above", [0, 6, 100])
def test_closure_rates_ignore_nulls_duplicates_and_unknown_vertices(cramped, hub_above):
    pairs = generate_random_pairs(40, 160)
    edges, later_edges = pairs[:130], pairs[110:]
    invalid_edges = [(None, 1), (2, None), (None, None), (3, 3)]
    graph = create_graph(
        cramped, [*edges, *invalid_edges, *[(v, u) for u, v in edges[::2]]]
    )
    follows_df = create_df(
        cramped,
        [
            *later_edges,
            *later_edges[::3],
            *invalid_edges,
            (-5, 1),
            (1, 500),
            (500, 501),
        ],
    )
    expected = ReferenceGraph(edges).closure_rates(ReferenceGraph(later_edges))
    assert_same_rows(
        collect_sorted_rows(closure_rates(graph, follows_df, hub_above)), expected
    )
