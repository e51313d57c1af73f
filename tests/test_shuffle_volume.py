"""Tests that operators minimize shuffle volume under the query plans used for large graphs."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations
from unittest.mock import Mock

import pytest

from tests.brute_force import ReferenceGraph
from tests.support import assert_same_rows, create_df, create_graph, collect_sorted_rows
from tricorn import Graph
from tricorn.jobs import follow_tables
from tricorn.operators import (
    changes,
    circles,
    cliques,
    communities,
    components,
    motifs,
    rewiring,
    sharding,
    suggestions,
)
from tricorn.plans import scratch
from tricorn.sources.tables import SCHEMAS
from tricorn.streaming import growing, live

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


class ShuffleRecorder:
    """Records each shuffle's columns and row count in a session with broadcast joins disabled."""

    def __init__(self, spark):
        self.session = spark.newSession()
        self.shuffles = []
        self.session.conf.set("spark.sql.adaptive.enabled", "false")
        self.session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")

    def watched(self, df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        stack = [execution.executedPlan()]
        while stack:
            node = stack.pop()
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if (metric := node.metrics().get("shuffleRecordsWritten")).isDefined():
                self.shuffles.append((set(node.schema().names()), metric.get().value()))
        return df

    def rows(self, *columns):
        """Return the row count of each shuffle that includes all the given columns."""
        return [
            count
            for shuffle_cols, count in self.shuffles
            if shuffle_cols.issuperset(columns)
        ]


@pytest.fixture
def traffic(spark, monkeypatch):
    recorder = ShuffleRecorder(spark)
    original_write = scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda df: original_write(recorder.watched(df))
    )
    return recorder


def generate_random_pairs(num_vertices, num_pairs):
    return random.Random(0).sample(
        list(combinations(range(num_vertices), 2)), num_pairs
    )


def create_follows_df(spark, pairs):
    return create_df(spark, [(*pair, None) for pair in pairs], SCHEMAS["follow_edges"])


def create_events_df(spark, *events):
    rows = [(n, *event, *[datetime(2025, 1, 1)] * 2) for n, event in enumerate(events)]
    return create_df(spark, rows, SCHEMAS["follow_events"])


def test_large_live_stream_batch_uses_full_graph_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(follow_tables, "touching", spy := Mock(wraps=changes.touching))
    job = live.LiveVertexTriangles(
        spark, str(tmp_path), create_follows_df(spark, [(1, 2), (2, 3), (8, 9)])
    )
    job.apply(create_events_df(spark, (3, 1, "follow")), 0)
    assert collect_sorted_rows(job.result()) == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]
    assert not spy.called


def test_large_partition_is_contracted_in_multiple_blocks(spark):
    star_df = spark.range(1, 1_100_000, numPartitions=1).selectExpr(
        "0L AS u", "id AS v"
    )
    components_df = components._find_local_components(
        star_df, 0, components._find_block_roots
    )
    assert components_df.filter("vertex = 0").count() == 3


def test_sharding_scans_triangles_once_per_assignment(spark, monkeypatch):
    graph = create_graph(spark, combinations(range(8), 2))
    monkeypatch.setattr(graph, "attach", attach_spy := Mock(wraps=graph.attach))
    monkeypatch.setattr(
        sharding, "_improved", improve_spy := Mock(wraps=sharding._improved)
    )
    shards = collect_sorted_rows(sharding.assign_balanced_shards(graph, shards=2))
    assert Counter(shard for _, shard in shards) == {0: 4, 1: 4}
    scan_count = sum(
        call.args[2:] == ("a", "b", "c") for call in attach_spy.call_args_list
    )
    assert improve_spy.called and scan_count == improve_spy.call_count + 1


def test_large_batch_of_new_edges_uses_full_graph_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "touching", spy := Mock(wraps=changes.touching))
    job = growing.RunningTriangleCount(spark, str(tmp_path))
    edges = generate_random_pairs(20, 90)
    for batch_id, batch in enumerate([edges[:60], edges[50:]]):
        job.apply(job.prepare(create_df(spark, batch)), batch_id)
    assert collect_sorted_rows(job.result()) == [
        (90, len(ReferenceGraph(edges).triangles))
    ]
    assert not spy.called


def test_small_social_circles_skip_distributed_component_search(spark, monkeypatch):
    monkeypatch.setattr(
        circles, "component_groups", spy := Mock(wraps=circles.component_groups)
    )
    edges = [(f"n{u}", f"n{v}") for u, v in generate_random_pairs(40, 150)]
    graph = Graph.from_rows(create_df(spark, edges, "src string, dst string"))
    assert collect_sorted_rows(circles.social_circles(graph)) == sorted(
        ReferenceGraph(edges).social_circles()
    )
    assert not spy.called


def test_large_update_does_not_shuffle_stored_pairs(traffic, tmp_path):
    session = traffic.session
    edges = generate_random_pairs(20, 60)
    table = follow_tables.VertexTriangleTable(session, str(tmp_path))
    table.load(create_follows_df(session, edges))
    traffic.shuffles.clear()
    report = collect_sorted_rows(
        table.apply(
            create_events_df(session, *[(*edge, "unfollow") for edge in edges[:10]])
        )
    )
    lost_triangles = ReferenceGraph(edges).corners - ReferenceGraph(edges[10:]).corners
    assert {row[0]: row[3] for row in report} == lost_triangles
    assert not any(traffic.rows("batch", "src", "dst"))
    assert sum(traffic.rows("src", "dst")) < len(edges)


def test_rewiring_does_not_shuffle_key_columns(traffic):
    edges = generate_random_pairs(60, 300)
    rewired_edges = collect_sorted_rows(
        rewiring.rewire(create_graph(traffic.session, edges), passes=2).edges
    )
    assert ReferenceGraph(rewired_edges).degree == ReferenceGraph(edges).degree
    assert traffic.rows("block") == [len(edges)] * 2 and not traffic.rows("key_u")


def test_clique_search_does_not_shuffle_per_edge_neighbor_lists(traffic):
    edges = generate_random_pairs(25, 120)
    cliques_df = traffic.watched(
        cliques.maximal_cliques(create_graph(traffic.session, edges))
    )
    actual = collect_sorted_rows(
        cliques_df.selectExpr("array_join(members, ',')", "size(members)")
    )
    assert actual == sorted(ReferenceGraph(edges).maximal_cliques())
    assert not traffic.rows("rest")


def test_small_complete_graph_yields_one_candidate_clique(traffic):
    cliques_df = cliques.maximal_cliques(
        create_graph(traffic.session, combinations(range(20), 2))
    )
    assert collect_sorted_rows(traffic.watched(cliques_df)) == [(list(range(20)),)]
    assert traffic.rows("_groupingexpression") == [1]


def test_suggestions_shuffle_adjacency_lists_not_paths(traffic):
    pairs = generate_random_pairs(300, 3000)
    traffic.watched(suggestions.suggest_follows(create_df(traffic.session, pairs)))
    assert max(traffic.rows()) <= len(pairs)


def test_triangles_outside_densest_subgraph_are_shuffled_once(traffic):
    isolated_triangle_edges = [
        pair
        for start in range(10, 310, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    reference = ReferenceGraph(
        edges := [*combinations(range(6), 2), *isolated_triangle_edges]
    )
    subgraph_df = communities.densest_subgraph(create_graph(traffic.session, edges))
    assert_same_rows(collect_sorted_rows(subgraph_df), reference.densest_subgraph())
    assert sum(traffic.rows("a", "b", "c")) < 2 * len(reference.triangles)


def test_locally_contracted_edges_are_not_shuffled(traffic):
    edges = list(combinations(range(40), 2))
    communities_df = communities.find_triangle_communities(
        create_graph(traffic.session, edges)
    )
    assert collect_sorted_rows(communities_df) == [
        (0, 1, vertex, math.comb(39, 2)) for vertex in range(40)
    ]
    assert max(traffic.rows()) < math.comb(40, 3) / 2


def test_daily_counts_groups_edge_history_in_one_shuffle(traffic):
    follows_df = create_follows_df(
        traffic.session, [*combinations(range(4), 2), (1, 0)]
    )
    events_df = create_events_df(
        traffic.session, (0, 1, "unfollow"), (2, 3, "unfollow")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(changes.daily_counts(follows_df, events_df))
    ] == [(5, 2)]
    assert traffic.rows("u", "v", "day") == [9]


def test_dissimilar_edges_are_pruned_before_second_endpoint_shuffle(traffic):
    edges = [*generate_random_pairs(100, 600), *combinations(range(200, 205), 2)]
    clusters_df = communities.structural_clusters(create_graph(traffic.session, edges))
    assert_same_rows(
        collect_sorted_rows(clusters_df), ReferenceGraph(edges).structural_clusters()
    )
    assert sum(traffic.rows("support", "degree_u")) < 0.6 * len(edges)


def test_four_cycle_count_shuffles_adjacency_lists_not_paths(traffic):
    edges = generate_random_pairs(200, 2000)
    neighbors = [
        {u + v - vertex for u, v in edges if vertex in (u, v)} for vertex in range(200)
    ]
    expected_cycles = (
        sum(math.comb(len(x & y), 2) for x, y in combinations(neighbors, 2)) // 2
    )
    count_df = traffic.watched(
        motifs.count_four_cycles(create_graph(traffic.session, edges))
    )
    assert collect_sorted_rows(count_df) == [(expected_cycles,)]
    assert max(traffic.rows()) <= 2 * len(edges)
