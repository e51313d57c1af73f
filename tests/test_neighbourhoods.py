"""Tests for social circles, closure rates and distances on graphs with hubs and long paths."""

from __future__ import annotations

import math
import random

import pytest

from tests.brute_force import ReferenceGraph
from tests.support import assert_same_rows, create_df, create_graph, collect_sorted_rows
from tricorn import Graph
from tricorn.operators.circles import social_circles
from tricorn.operators.closure import closure_rates
from tricorn.operators.distances import degrees_of_separation


def test_social_circles_group_hub_neighbours_regardless_of_path_length(spark):
    ids = random.Random(0).sample(range(1, 10**6), 3000)
    edges = [(0, neighbour) for neighbour in ids]
    edges += [*zip(ids[:1999], ids[1:2000]), *zip(ids[2000:2900:2], ids[2001:2900:2])]
    actual = collect_sorted_rows(social_circles(create_graph(spark, edges)))
    assert actual == sorted(ReferenceGraph(edges).social_circles())
    assert {size for vertex, _, _, size in actual if vertex == 0} == {2000, 2, 1}


@pytest.mark.parametrize(
    ("session", "hub_above"), [("spark", 0), ("spark", 999), ("cramped", 9)]
)
def test_closure_rates_match_reference_for_any_hub_threshold(
    request, session, hub_above
):
    rng = random.Random(hub_above)
    session = request.getfixturevalue(session)
    edges = [(rng.randrange(80), int(80 * rng.random() ** 3)) for _ in range(350)]
    later_edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(400)] + [
        (None, 1),
        *edges[:9],
    ]
    result_df = closure_rates(
        create_graph(session, edges), create_df(session, later_edges), hub_above
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        ReferenceGraph(edges).closure_rates(ReferenceGraph(later_edges)),
    )


def test_hub_neighbour_pairs_are_counted_without_enumeration(spark):
    follows_df = spark.range(100_000).selectExpr(
        "id AS src", "explode(array(-1, -1 - id % 2)) AS dst"
    )
    actual = collect_sorted_rows(
        closure_rates(Graph.from_rows(follows_df), create_df(spark, [(1, 3), (-1, -2)]))
    )
    two_hub_pairs = math.comb(50_000, 2)
    one_hub_pairs = math.comb(100_000, 2) - two_hub_pairs
    assert [row[:3] for row in actual] == [
        (0, 50_000, 0),
        (1, one_hub_pairs, 0),
        (2, two_hub_pairs, 1),
        (50_000, 1, 1),
    ]


def test_degrees_of_separation_on_long_path(spark):
    edges = list(zip(range(200), range(1, 201)))
    exact_counts = ReferenceGraph(edges).pairs_within()
    hops, pair_counts = zip(
        *collect_sorted_rows(degrees_of_separation(create_graph(spark, edges)))
    )
    assert (
        hops == tuple(range(1, len(hops) + 1))
        and exact_counts[len(hops) - 1] >= 0.99 * exact_counts[-1]
    )
    assert pair_counts == pytest.approx(
        exact_counts[: len(hops)], abs=0.01 * exact_counts[-1]
    )
