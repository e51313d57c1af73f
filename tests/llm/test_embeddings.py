"""Test embedding clustering against an all-pairs reference. Vectors built here are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    sort_rows,
    create_df,
    compute_component_ids,
    records,
    collect_sorted_rows,
)
from tricorn.llm import cells, embeddings, queries
from tricorn.llm.embeddings import GraphIndexSettings, cluster_embeddings
from tricorn.llm.exact_links import AUDIT_BLOCK_SIZE, count_exact_links
from tricorn.llm.pruned_graph import PrunedGraph
from tricorn.llm.vectors import unpack_unit_vectors, with_packed_vectors
from tricorn.plans.scratch import materialize

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed, loners, pairs, crowd):
    """Generate ``loners`` random vectors, plus near neighbours and one dense cluster.

    ``pairs`` of the vectors get a neighbour with cosine similarity just above or below 0.95.
    Another ``crowd`` vectors are tightly clustered around one of the random vectors.
    """
    rng = np.random.default_rng(seed)
    base = l2_normalise(rng.normal(size=(loners, 64)))
    neighbours = base[:pairs] + 0.039 * rng.normal(size=(pairs, 64))
    dense_cluster = base[-1] + 0.01 * rng.normal(size=(crowd, 64))
    return rng.permutation(np.vstack([base, neighbours, dense_cluster]))


def reference_clusters(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    cluster_ids = compute_component_ids(range(len(vectors)), np.argwhere(adjacency))
    return [
        (n, int(adjacency[n].sum()) - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]


def test_query_matches_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.001"
    _, vectors = zip(
        *sorted(support.read_table_rows(sf_dir, "embeddings", "vec_id", "embedding"))
    )
    result = queries.embedding_near_duplicates(spark, str(sf_dir)).drop(
        "audited_recall"
    )
    assert sorted(collect_sorted_rows(result)) == reference_clusters(np.array(vectors))


def test_query_finds_injected_near_duplicates_and_reports_correct_recall(
    spark, tmp_path
):
    vectors = generate_clustered_vectors(seed=5, loners=3500, pairs=1500, crowd=20)
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = sorted(
        collect_sorted_rows(queries.embedding_near_duplicates(spark, str(tmp_path)))
    )
    recalls = {
        n: result[n][1] / n_links
        for n, n_links, _, _ in reference_clusters(vectors)
        if n_links
    }
    assert max(recalls.values()) == 1 and np.mean(list(recalls.values())) >= 0.95
    assert all(row[0] in recalls for row in result if row[1])
    assert result[0][4] == pytest.approx(
        np.mean([recalls[n] for n in recalls if n % 20 == 0])
    )


def test_sharded_search_with_tiled_dense_cluster_has_high_recall_and_no_false_positives(
    spark,
):
    vectors = generate_clustered_vectors(seed=0, loners=700, pairs=300, crowd=500)
    df = create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    clustering = cluster_embeddings(df, settings=GraphIndexSettings(shard_size=200))
    result = sorted(collect_sorted_rows(clustering.classes))
    expected = reference_clusters(vectors)
    for (vec_id, n_links, cluster_id, is_canonical), expected_row in zip(
        result, expected, strict=True
    ):
        assert (
            n_links <= expected_row[1]
            and expected[cluster_id][2] == expected_row[2]
            and is_canonical == (vec_id == cluster_id)
        )
    for degree in (1, 500):
        recalls = [
            row[1] / degree
            for row, expected_row in zip(result, expected)
            if expected_row[1] == degree
        ]
        assert np.mean(recalls) >= 0.95
    assert clustering.recall >= 0.95
    assert all(
        0 < len(row["neighbours"]) <= 3 * 16 for row in records(clustering.graph)
    )


def test_recursive_cell_partitioning_keeps_dense_cluster_together(spark, monkeypatch):
    monkeypatch.setattr(cells, "_FAN_OUT", 8)
    vectors = generate_clustered_vectors(seed=3, loners=2000, pairs=0, crowd=1000)
    rows = [(n, vector, n / len(vectors)) for n, vector in enumerate(vectors.tolist())]
    schema = "node bigint, vector array<double>, draw double"
    nodes = materialize(with_packed_vectors(create_df(spark, rows, schema)))
    members = defaultdict(set)
    for row in records(
        cells.assign_overlapping_cells(nodes, size=100, overlap=2, together=0.8)[0]
    ):
        for cell in row["cells"]:
            members[cell].add(row["node"])
    dense_cluster = {row[0] for row in reference_clusters(vectors) if row[1]}
    assert Counter(chain(*members.values())) == dict.fromkeys(range(len(vectors)), 2)
    assert len(members) > 8 and any(dense_cluster <= cell for cell in members.values())
    assert all(
        len(cell) <= 200 or len(cell & dense_cluster) > len(cell) / 2
        for cell in members.values()
    )


def test_broadcast_and_shuffled_centroids_assign_same_cells(spark, cramped):
    vectors = [
        *generate_clustered_vectors(seed=7, loners=300, pairs=0, crowd=0).tolist(),
        [1.0, 2.0],
    ]
    rows = [(n, vector, n / len(vectors)) for n, vector in enumerate(vectors)]
    schema = "node bigint, vector array<double>, draw double"
    assignments = []
    plans = []
    for session in (spark, cramped):
        nodes = materialize(with_packed_vectors(create_df(session, rows, schema)))
        assigned_df, _ = cells.assign_overlapping_cells(
            nodes, size=100, overlap=2, together=0.8
        )
        plans.append(support.get_executed_plan(assigned_df))
        assignments.append(
            {row["node"]: sorted(row["cells"]) for row in records(assigned_df)}
        )
    assert assignments[0] == assignments[1] and Counter(
        map(len, assignments[0].values())
    ) == {2: 300, 1: 1}
    assert "Exchange" not in plans[0]


def test_failed_recall_audit_widens_search(spark):
    vectors = generate_clustered_vectors(seed=1, loners=500, pairs=500, crowd=0)
    low_recall_settings = GraphIndexSettings(shard_size=100, overlap=1, beam=8)
    clustering = cluster_embeddings(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        settings=low_recall_settings,
    )
    n_links = sum(row["n_links"] for row in records(clustering.classes))
    assert n_links >= 0.95 * sum(row[1] for row in reference_clusters(vectors))
    assert any(
        len(row["neighbours"]) > low_recall_settings.degree
        for row in records(clustering.graph)
    )


def test_audit_detects_single_missed_link(spark, monkeypatch):
    vectors = generate_clustered_vectors(seed=4, loners=400, pairs=0, crowd=1)
    initial_settings = GraphIndexSettings(audit_every=1)
    original_search = embeddings._search

    def search_with_empty_first_result(nodes, threshold, settings):
        result = original_search(nodes, threshold, settings)
        return result.limit(0) if settings == initial_settings else result

    monkeypatch.setattr(embeddings, "_search", search_with_empty_first_result)
    clustering = cluster_embeddings(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        settings=initial_settings,
    )
    assert sorted(collect_sorted_rows(clustering.classes)) == reference_clusters(
        vectors
    )
    assert (clustering.recall, clustering.audited) == (1, 2)


def test_audit_is_exact_and_needs_no_extra_jobs_for_sparse_links(spark):
    session, job_counts = spark.newSession(), []
    session.conf.set(AUDIT_BLOCK_SIZE.key, "100")
    schema = "node bigint, vector array<double>, copies bigint, audited boolean"
    for pairs in (300, 6):
        vectors = generate_clustered_vectors(
            seed=6, loners=900 - pairs, pairs=pairs, crowd=0
        )
        rows = [(n, vector, 3, n % 4 == 0) for n, vector in enumerate(vectors.tolist())]
        nodes = materialize(with_packed_vectors(create_df(session, rows, schema)))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"audit of {pairs}")
        link_counts = sorted(
            collect_sorted_rows(count_exact_links(nodes, 0.95, count=900, queries=225))
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"audit of {pairs}"
                )
            )
        )
        assert link_counts == [
            (n, 3 * n_links)
            for n, n_links, _, _ in reference_clusters(vectors)[::4]
            if n_links
        ]
    assert 0 < job_counts[1] <= job_counts[0] <= 3


def test_audit_applies_threshold_in_double_precision(spark):
    cosines = [1.0, 0.95 + 1e-12, 0.95 - 1e-12]
    rows = [
        (n, [c, math.sqrt(1 - c * c)], 10**n, n == 0) for n, c in enumerate(cosines)
    ]
    schema = "node bigint, vector array<double>, copies bigint, audited boolean"
    nodes = materialize(with_packed_vectors(create_df(spark, rows, schema)))
    assert collect_sorted_rows(count_exact_links(nodes, 0.95, count=3, queries=1)) == [
        (0, 10)
    ]


def test_recall_is_null_without_links(spark, data_root):
    result = queries.embedding_near_duplicates(spark, str(data_root / "sf0.001"))
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert set(collect_sorted_rows(result.select("n_links", "audited_recall"))) == {
        (0, None)
    }


def test_handles_edge_case_vectors_and_rows(cramped):
    def make_unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    chain = [
        (20, make_unit_vector(0)),
        (21, make_unit_vector(18)),
        (22, make_unit_vector(36)),
        (23, make_unit_vector(54.5)),
    ]
    extremes = [(30, [-1e300, 0.0]), (31, [-1e-300, 0.0]), (32, [-1.0, 0.0, 0.0])]
    duplicates = [
        *[(40, make_unit_vector(270))] * 2,
        (None, make_unit_vector(270)),
        *[(n, make_unit_vector(271)) for n in range(41, 51)],
    ]
    df = create_df(
        cramped,
        [*enumerate(invalid_vectors), *chain, *extremes, *duplicates],
        EMBEDDING_SCHEMA,
    )
    assert collect_sorted_rows(
        cluster_embeddings(support.with_conflicting_columns(df)).classes
    ) == sort_rows(
        [(n, 0, n, True) for n in range(12)]
        + [(20, 1, 20, True), (21, 2, 20, False), (22, 1, 20, False), (23, 0, 23, True)]
        + [(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)]
        + [(vec_id, 12, 40, vec_id == 40) for vec_id, _ in duplicates]
    )


@pytest.mark.parametrize(("kind", "size"), [("float", 4), ("double", 8), ("int", 8)])
def test_packing_is_lossless_for_valid_vectors(spark, kind, size):
    vectors = [[3.0, 0.0, -4.0], [3.0, -0.0, -4.0], None, [], [0.0], [None, 1.0]]
    df = create_df(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    typed_df = df.selectExpr("vec_id", f"CAST(embedding AS array<{kind}>) AS vector")
    packed = with_packed_vectors(typed_df).toArrow().sort_by("vec_id")["vector"]
    assert packed[0] == packed[1] and len(packed[0].as_py()) == 3 * size + 1
    assert unpack_unit_vectors(packed[:2]).tolist() == [[0.6, 0.0, -0.8]] * 2
    assert packed[2:].null_count == 4


def test_vectors_differing_by_null_element_are_not_duplicates(spark):
    df = create_df(
        spark, enumerate([[1.0], [1.0, None], [None, 1.0], [1.0]]), EMBEDDING_SCHEMA
    )
    expected = [(0, 1, 0, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 0, False)]
    assert sorted(collect_sorted_rows(cluster_embeddings(df).classes)) == expected


def test_empty_table_has_no_clusters(spark):
    clustering = cluster_embeddings(create_df(spark, [], EMBEDDING_SCHEMA))
    assert not records(clustering.classes) and clustering.recall is None


def test_search_from_medoids_finds_neighbours_of_unindexed_queries_in_few_steps():
    rng = np.random.default_rng(2)
    vectors = l2_normalise(rng.normal(size=(1500, 32)))
    graph = PrunedGraph.build(vectors, degree=16, beam=24, alpha=1.2)
    query_vectors = l2_normalise(vectors[:200] + 0.03 * rng.normal(size=(200, 32)))
    matches = graph.range_search(query_vectors, 0.95, beam=24)
    assert graph.neighbours.shape == (1500, 16)
    assert np.mean([row in nodes for row, nodes in enumerate(matches)]) >= 0.95
    assert graph.greedy_search(query_vectors, 24)[0].shape[1] < 100
