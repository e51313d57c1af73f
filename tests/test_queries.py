"""Check built-in queries against SQL or brute force on sample, edge-case and empty tables."""

from __future__ import annotations

import inspect
import math
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.brute_force import ReferenceGraph
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, connect_duckdb
from tricorn.queries import catalog
from tricorn.queries.edges_and_wedges import PARSE_EDGES_SQL

QUERIES = catalog()
SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


class QueryRunner:
    """Runs all queries on a data directory concurrently, since each leaves most cores idle."""

    def __init__(self, spark: SparkSession, data_dir: Path, pool: ThreadPoolExecutor):
        def run_query(name: str) -> tuple[list[tuple[str, str]], list[tuple]]:
            result_df = QUERIES[name](spark, str(data_dir))
            return result_df.dtypes, collect_sorted_rows(result_df)

        self._results = {
            name: pool.submit(run_query, name) for name in reversed(QUERIES)
        }
        self.sql = connect_duckdb(data_dir).execute
        self.graph = ReferenceGraph(self.sql("FROM follow_edges").fetchall())

    def columns(self, name: str) -> dict[str, str]:
        return dict(self._results[name].result()[0])

    def rows(self, name: str) -> list[tuple]:
        return self._results[name].result()[1]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(
    request, spark, cramped, data_root, tmp_path_factory
) -> Iterator[QueryRunner]:
    if request.param == "sample":
        data_dir = data_root / "sf0.001"
    else:
        table_data = generate_edge_case_tables(seed=1) if request.param == "odd" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), table_data)
    pool = ThreadPoolExecutor(6)
    yield QueryRunner(cramped if request.param == "odd" else spark, data_dir, pool)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(tables, name):
    expected = tables.sql(SQL[name])
    assert list(tables.columns(name)) == [column[0] for column in expected.description]
    assert_same_rows(tables.rows(name), expected.fetchall())


def test_triangle_estimate_is_within_five_percent(tables):
    [(estimate,)] = tables.rows("approx_triangle_count")
    assert estimate == pytest.approx(len(tables.graph.triangles), rel=0.05)


def test_edge_sampling_keeps_quarter_of_edges_and_scales_estimate(tables):
    [(sampled_edges, sampled_triangles, estimate)] = tables.rows("edge_sample_estimate")
    total_edges = len(tables.graph.edges)
    exact = len(tables.graph.triangles)
    assert abs(sampled_edges - total_edges / 4) <= 3 * math.sqrt(total_edges)
    assert estimate == 64 * sampled_triangles
    assert abs(estimate - exact) <= 128 + 6 * math.sqrt(
        63 * exact + 6 * _count_overlapping_triangle_pairs(tables.graph)
    )


def test_stream_estimate_is_exact_within_budget(tables):
    exact = len(tables.graph.triangles)
    assert tables.rows("stream_triangle_estimate") == [
        (20_000, exact),
        (2_000_000, exact),
    ]


def test_clustering_by_degree_bucket_is_within_tolerance(tables):
    buckets = defaultdict(list)
    for vertex, degree in tables.graph.degree.items():
        buckets[1 << degree.bit_length() - 1].append(tables.graph.clustering(vertex))
    assert tables.rows("approx_clustering_by_degree") == [
        (
            bucket,
            len(values),
            pytest.approx(mean(values), abs=0.02 if any(values) else 0),
        )
        for bucket, values in sorted(buckets.items())
    ]


def test_vertex_estimates_have_bounded_total_error(tables):
    graph = tables.graph
    rows = tables.rows("approx_vertex_triangles")
    assert [row[:2] for row in rows] == sorted(graph.degree.items())
    error = sum(abs(estimate - graph.corners[vertex]) for vertex, _, estimate in rows)
    assert error <= 0.25 * graph.corners.total()


def test_graph_size_is_within_five_percent(tables):
    parsed_edges = [
        frozenset(row[2:]) for row in tables.sql(PARSE_EDGES_SQL).fetchall()
    ]
    [(num_records, num_vertices, num_edges)] = tables.rows("approx_graph_size")
    assert num_records == len(parsed_edges)
    assert num_vertices == pytest.approx(len(set().union(*parsed_edges)), rel=0.05)
    assert num_edges == pytest.approx(len(set(parsed_edges)), rel=0.05)


def test_sampled_triangles_are_valid_and_distinct(tables):
    rows = tables.rows("sample_triangles")
    sample_size = min(1000, len(tables.graph.triangles))
    assert [row[0] for row in rows] == list(range(1, sample_size + 1))
    assert len({row[1:] for row in rows} & tables.graph.triangles) == sample_size


def test_degrees_of_separation_error_is_within_five_percent_of_total_pairs(tables):
    exact = tables.graph.pairs_within()
    rows = tables.rows("degrees_of_separation")
    assert rows[:1] == list(enumerate(exact[:1], 1)) and len(rows) <= len(exact)
    assert [pairs for _, pairs in rows] == sorted(pairs for _, pairs in rows)
    for hops, row in enumerate(rows, 1):
        assert row == (hops, pytest.approx(exact[hops - 1], abs=0.05 * exact[-1]))
    assert not rows or exact[len(rows) - 1] >= 0.99 * exact[-1]


def test_rewired_graph_is_simple_and_preserves_degrees(tables):
    rows = tables.rows("rewired_triangle_baseline")
    rewired = ReferenceGraph(rows)
    assert rewired.degree == tables.graph.degree
    assert rows == sorted(
        (*e, e in tables.graph.edges, n) for e, n in rewired.support.items()
    )


def test_every_account_is_scored(tables):
    accounts = tables.sql("SELECT account_id FROM accounts ORDER BY 1").fetchall()
    expected = [(i, tables.graph.corners[i], i % 5 == 0) for (i,) in accounts]
    rows = tables.rows("spam_account_scores")
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)


def test_every_valid_link_suggestion_is_scored(tables):
    expected = [
        (row[0], row[2], row[0] % 5 == 0) for row in tables.rows("pair_similarity")
    ]
    rows = tables.rows("link_acceptance_scores")
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)


def test_structural_roles_converge_and_outperform_degree_quintiles(tables):
    graph, rows = tables.graph, tables.rows("structural_roles")
    expected = [
        (v, degree, graph.corners[v]) for v, degree in sorted(graph.degree.items())
    ]
    assert [row[:3] for row in rows] == expected
    if not rows:
        return
    rows = sorted(rows, key=lambda row: (row[1], row[0]))
    features = np.array(
        [(math.log(d), math.log1p(t), graph.clustering(v)) for v, d, t, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    roles = np.array([row[3] for row in rows])
    index = np.arange(len(rows))

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    quintiles = index * 5 // len(rows)
    assert set(roles) == set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:3] for row in rows})
    assert (squared_distances(roles).argmin(axis=1) == roles).mean() >= 0.95
    assert (
        squared_distances(roles)[index, roles].sum()
        <= squared_distances(quintiles)[index, quintiles].sum()
    )


def _count_overlapping_triangle_pairs(graph: ReferenceGraph) -> int:
    return sum(math.comb(support, 2) for support in graph.support.values())
