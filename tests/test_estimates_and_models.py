"""Accuracy tests for estimators and models, on data large enough to force approximation."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph, area_under_curve
from tests.support import assert_same_rows, create_df, create_graph, collect_sorted_rows
from tricorn import Graph
from tricorn.operators import estimates
from tricorn.operators.learning import (
    predict_acceptance_scores,
    fit_and_score,
    predict_spam_scores,
)
from tricorn.operators.roles import structural_roles
from tricorn.sources.tables import read_table


@pytest.fixture(scope="module")
def table(spark, data_root):
    return lambda name: read_table(spark, str(data_root / "sf0.01"), name)


@pytest.fixture(scope="module")
def graph(table):
    return Graph.from_rows(table("follow_edges"))


@pytest.fixture(scope="module")
def exact(graph):
    return ReferenceGraph(collect_sorted_rows(graph.edges))


def test_stride_sample_has_valid_triangles_and_expected_size(graph, exact):
    sample = estimates.sample_by_stride(graph, 10)
    sampled_triangles = {tuple(sorted(row)) for row in collect_sorted_rows(sample.rows)}
    assert (
        sampled_triangles <= exact.triangles and len(sampled_triangles) == sample.count
    )
    assert sample.count * 10 == pytest.approx(len(exact.triangles), rel=0.06)


def test_estimate_is_accurate_when_all_triangles_share_one_edge(spark):
    book_graph_df = spark.range(1, 100_002).selectExpr(
        "explode(array(0L, 1L)) AS src", "id AS dst"
    )
    bipartite_df = spark.range(10_000).selectExpr("-1 - id % 100", "-1000 - id div 100")
    estimate = estimates.estimate_triangles(
        Graph.from_rows(book_graph_df.union(bipartite_df))
    )
    assert estimate == pytest.approx(100_000, rel=0.05)


def test_estimate_is_exact_with_few_triangles_and_many_open_wedges(spark):
    bipartite_edges = [(u, v) for u in range(80) for v in range(100, 180)]
    assert (
        estimates.estimate_triangles(create_graph(spark, [*bipartite_edges, (0, 1)]))
        == 80
    )


def test_stride_two_samples_half_and_stride_one_returns_all_triangles(spark):
    graph = create_graph(spark, [*combinations(range(60), 2), *[(1, 0)] * 50])
    half_sample, full_sample = (
        estimates.sample_by_stride(graph, stride) for stride in (2, 1)
    )
    assert (half_sample.stride, half_sample.count) == (
        2,
        pytest.approx(34_220 / 2, rel=0.01),
    )
    assert (full_sample.stride, full_sample.count) == (1, 34_220)


def test_estimate_does_not_materialize_graph(table, exact):
    graph = Graph.from_rows(table("follow_edges"))
    assert estimates.estimate_triangles(graph) == pytest.approx(
        len(exact.triangles), rel=0.05
    )
    assert not vars(graph).keys() & {"_edges", "adjacency"}


def test_vertex_estimates_are_approximate_and_within_error_bound(graph, exact):
    rows = collect_sorted_rows(estimates.estimate_vertex_triangles(graph))
    total_error = sum(
        abs(estimate - exact.corners[vertex]) for vertex, _, estimate in rows
    )
    assert 0 < total_error <= 0.2 * exact.corners.total()
    assert all(
        0 <= estimate <= degree * (degree - 1) / 2 for _, degree, estimate in rows
    )


def test_triangle_sample_is_representative_and_deterministic(graph, exact, table):
    sampled_rows = collect_sorted_rows(estimates.sample_triangles(graph))
    [(top_vertex, triangle_count)] = exact.corners.most_common(1)
    sample_share = sum(top_vertex in row[1:] for row in sampled_rows) / 1000
    assert sample_share == pytest.approx(
        triangle_count / len(exact.triangles), abs=0.04
    )
    repartitioned_graph = Graph.from_rows(
        table("follow_edges").repartition(5), "dst", "src"
    )
    assert (
        collect_sorted_rows(estimates.sample_triangles(repartitioned_graph))
        == sampled_rows
    )


def test_spam_scores_meet_holdout_auc_without_label_leakage(table):
    accounts_df = table("accounts")
    is_held_out = F.col("account_id") % 5 == 0
    scores_df = predict_spam_scores(table("follow_edges"), accounts_df, is_held_out)
    holdout_df = (
        scores_df.filter("held_out")
        .join(accounts_df, "account_id")
        .select("score", "is_spam")
    )
    assert area_under_curve(collect_sorted_rows(holdout_df)) >= 0.75

    flipped_labels_df = accounts_df.withColumn(
        "is_spam", F.col("is_spam") != is_held_out
    )
    rescored_df = predict_spam_scores(
        table("follow_edges"), flipped_labels_df, is_held_out
    )
    assert_same_rows(collect_sorted_rows(rescored_df), collect_sorted_rows(scores_df))


def test_acceptance_scores_meet_holdout_auc(graph, table):
    offers_df = table("follow_offers")
    scores_df = predict_acceptance_scores(graph, offers_df, F.col("offer_id") % 5 == 0)
    holdout_df = (
        scores_df.filter("held_out")
        .join(offers_df, "offer_id")
        .select("score", "accepted")
    )
    assert area_under_curve(collect_sorted_rows(holdout_df)) >= 0.70


@pytest.mark.parametrize("label", [0, 1, None])
def test_scores_are_constant_with_fewer_than_two_classes(spark, label):
    examples_df = create_df(
        spark, [(1, label), (2, label), (3, None)], "x int, label int"
    )
    assert (
        len(
            {
                row[-1]
                for row in collect_sorted_rows(fit_and_score(examples_df, {"x": "x"}))
            }
        )
        == 1
    )


def test_five_distinct_feature_vectors_use_all_roles_despite_skewed_weights(spark):
    pairs = [(v, v + 1) for v in range(1000, 3000, 2)]
    clique_edges = [
        pair for n in range(3, 7) for pair in combinations(range(10 * n, 11 * n), 2)
    ]
    roles = collect_sorted_rows(
        structural_roles(create_graph(spark, pairs + clique_edges))
    )
    assert len({row[1:] for row in roles}) == 5
    assert {row[3] for row in roles} == set(range(5))


def test_identical_feature_vectors_share_one_role(spark):
    roles = collect_sorted_rows(
        structural_roles(create_graph(spark, combinations(range(7), 2)))
    )
    assert {row[1:] for row in roles} == {(6, 15, 0)}
