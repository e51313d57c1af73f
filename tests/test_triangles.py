"""Tests for triangle search and wedge operators on graphs with known results."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph
from tests.support import (
    LARGEST_ID,
    SMALLEST_ID,
    create_df,
    create_graph,
    collect_sorted_rows,
)
from tricorn import Graph
from tricorn.operators.audits import compare_variants
from tricorn.operators.edges import (
    canonicalize_edges,
    deduplicate_edges,
    forward_adjacency,
    sorted_adjacency,
)
from tricorn.operators.motifs import count_four_cliques, count_four_cycles
from tricorn.operators.relabelling import forecast_wedge_load
from tricorn.operators.triangles import count_triangles, triangle_count, triangles
from tricorn.operators.wedges import find_closed_wedges, filter_closed_wedges, wedges

# Each case is (edges, expected counts). The counts are: triangles, triangles with self-loops
# retained, closed pairs and consecutive closed pairs.
VARIANTS = {
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], (0, 0, 0, 0)),
    "shared closing edge": ([(1, 3), (1, 4), (2, 3), (2, 4), (3, 4)], (2, 2, 1, 1)),
    "neighbours apart": ([(1, 2), (1, 3), (1, 4), (2, 4)], (1, 1, 1, 0)),
    "four-clique": (list(combinations(range(4), 2)), (4, 4, 3, 2)),
    "loop on the smaller end": ([(1, 1), (1, 2)], (0, 1, 0, 1)),
    "loop on the larger end": ([(1, 2), (2, 2)], (0, 0, 0, 0)),
    "loop on a triangle": ([(1, 1), (1, 2), (1, 3), (2, 3)], (1, 3, 1, 2)),
}

ids = st.sampled_from([SMALLEST_ID, -1, 0, 2, 9, 10, 2**32, LARGEST_ID, None])


@pytest.mark.parametrize(("edges", "expected"), VARIANTS.values(), ids=VARIANTS)
def test_counting_variants_differ_as_documented(spark, edges, expected):
    assert collect_sorted_rows(compare_variants(create_df(spark, edges))) == [expected]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ids, ids), min_size=25, max_size=60))
def test_triangle_search_matches_exhaustive_wedge_closure(spark, rows):
    graph = create_graph(spark, rows)
    expected = sorted(ReferenceGraph(rows).triangles)
    assert collect_sorted_rows(find_closed_wedges(graph)) == expected
    with_duplicates_df = canonicalize_edges(create_df(spark, rows))
    assert (
        collect_sorted_rows(
            filter_closed_wedges(wedges(graph.edges), with_duplicates_df)
        )
        == expected
    )


def test_null_endpoint_does_not_become_self_loop(spark):
    assert collect_sorted_rows(
        canonicalize_edges(create_df(spark, [(1, None), (None, 2), (4, 3)]))
    ) == [(3, 4)]


@pytest.mark.parametrize("names", [("follower", "followed"), ("v", "u")])
def test_supports_custom_id_columns(spark, names):
    edges_df = create_df(spark, [(1, 2), (2, 3), (3, 1), (1, 1)]).toDF(*names)
    assert collect_sorted_rows(count_triangles(edges_df, *names)) == [(3, 3, 1)]


def test_supports_string_ids(spark):
    edges_df = create_df(spark, ["xy", "yz", "zx", "zw"], "src string, dst string")
    assert collect_sorted_rows(find_closed_wedges(Graph.from_rows(edges_df))) == [
        ("x", "y", "z")
    ]


def test_edge_labels_propagate_to_triangles(spark):
    edges_df = create_df(spark, [*combinations(range(5), 2), (0, 7), (0, 8), (2, 9)])
    label = F.min(F.col("src") * 10 + F.col("dst"))
    actual = collect_sorted_rows(triangles(Graph.from_rows(edges_df, label=label)))
    assert len(actual) == 10
    for row in actual:
        assert list(row[3:]) == [
            10 * min(edge) + max(edge) for edge in combinations(row[:3], 2)
        ]


def test_triangles_are_counted_per_scope(spark):
    rows = [
        ("x", 1, 2),
        ("x", 2, 3),
        ("y", 3, 1),
        ("z", 1, 2),
        ("z", 2, 3),
        ("z", 3, 1),
    ]
    edges_df = create_df(spark, rows, "name string, src bigint, dst bigint")
    assert collect_sorted_rows(
        triangle_count(Graph.from_rows(edges_df, scope=["name"]))
    ) == [("z", 1)]


def test_motif_counts_on_complete_graph(spark):
    graph = create_graph(spark, combinations(range(12), 2))
    assert collect_sorted_rows(count_four_cliques(graph)) == [
        (math.comb(12, 3), math.comb(12, 4))
    ]
    assert collect_sorted_rows(count_four_cycles(graph)) == [(3 * math.comb(12, 4),)]


def test_degree_ordering_avoids_quadratic_wedges_on_hubs(spark):
    num_leaves = 100_000
    edges_df = spark.range(1, num_leaves + 2).selectExpr(
        "explode(array(0L, 1L)) AS src", "id AS dst"
    )
    graph = Graph.from_rows(edges_df)
    assert collect_sorted_rows(triangle_count(graph)) == [(num_leaves,)]
    assert collect_sorted_rows(count_four_cycles(graph)) == [
        (math.comb(num_leaves, 2),)
    ]
    assert graph.adjacency.agg(F.max(F.size("above"))).first()[0] == 2
    forecast = {
        row[0]: row[1] for row in collect_sorted_rows(forecast_wedge_load(graph))
    }
    assert forecast == {"id": num_leaves**2, "degree": num_leaves}


def test_max_load_vertex_is_smallest_id_when_no_wedges_exist(spark):
    forecast = collect_sorted_rows(
        forecast_wedge_load(create_graph(spark, [(1, 2), (1, 3)]))
    )
    assert forecast == [("degree", 0, 2, 1, 0), ("id", 1, 3, 1, 1)]


def test_adjacency_pages_are_bounded_and_concatenate_in_numeric_order(cramped):
    edges_df = deduplicate_edges(
        create_df(cramped, [(v, -1) for v in range(-1, 24)] + [(5, 6)])
    )
    pages = [
        (-1, page, list(range(-1, 24))[2 * page : 2 * page + 2]) for page in range(13)
    ]
    assert collect_sorted_rows(forward_adjacency(edges_df, page_size=2)) == [
        *pages,
        (5, 0, [6]),
    ]
    assert collect_sorted_rows(sorted_adjacency(edges_df, page_size=2)) == [
        (-1, 25, ",".join(map(str, range(-1, 24)))),
        (5, 1, "6"),
    ]
