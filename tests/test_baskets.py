"""Test that the top triangles by weight are exact, with and without the heavy-edge fast path."""

from __future__ import annotations

from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.brute_force import ReferenceGraph
from tests.support import create_df, collect_sorted_rows
from tricorn import Graph
from tricorn.operators import baskets


@pytest.mark.parametrize(
    ("heavy", "needs_full_search"),
    [({(3, 7): 9, (7, 20): 9}, False), ({(3, 100): 9, (7, 100): 9}, True)],
)
def test_top_triangles_by_weight_match_brute_force(
    spark, monkeypatch, heavy, needs_full_search
):
    full_search_spy = Mock(wraps=baskets.triangles)
    monkeypatch.setattr(baskets, "triangles", full_search_spy)
    weights = {(u, v): 1 + u * v % 3 for u, v in combinations(range(30), 2)} | heavy
    triangles = ReferenceGraph(weights).triangles
    weights_by_triangle = {
        t: [weights[edge] for edge in combinations(t, 2)] for t in triangles
    }
    top_triangles = sorted(
        weights_by_triangle, key=lambda t: (-sum(weights_by_triangle[t]), t)
    )[:10]

    rows = [(*edge, weight) for edge, weight in weights.items()]
    graph = Graph(create_df(spark, rows, "u bigint, v bigint, label bigint"))
    assert collect_sorted_rows(baskets.top_triangles_by_weight(graph, limit=10)) == [
        (rank, *t, sum(weights_by_triangle[t]), min(weights_by_triangle[t]))
        for rank, t in enumerate(top_triangles, 1)
    ]
    assert full_search_spy.called == needs_full_search
