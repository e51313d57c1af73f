"""Tests that skew-resistant plans match naive plans and spread hot keys across partitions."""

from __future__ import annotations

import math
import random
from itertools import accumulate, combinations, pairwise, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df, create_graph, collect_sorted_rows
from tricorn.operators.triangles import paired_fans, triangle_count
from tricorn.plans.ordering import (
    with_row_number,
    with_running_total,
    top_n,
    find_transitions,
)
from tricorn.plans.scratch import (
    SHUFFLE_CLEANUP,
    materialize,
    get_checkpoint_dir,
    short_lived_shuffles,
    store,
    temporary_tables,
)
from tricorn.plans.skew import HotKeys, skew_join, fits_broadcast, lookup_join
from tricorn.plans.tiles import generate_tiled_pairs
from tricorn.session import HOT_KEY_ROWS, TILE_WIDTH


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with 16 shuffle partitions and with AQE and broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS.key, "100")
    session.conf.set(TILE_WIDTH.key, "20")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return materialize(
        wide.range(8000).selectExpr("if(id % 2 = 0, 0, id % 500) AS key", "id")
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_shuffled_rows(executed_df: DataFrame) -> int:
    def sum_writes(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_rows = metric.get().value() if metric.isDefined() else 0
        return node_rows + sum(
            sum_writes(children.apply(i)) for i in range(children.size())
        )

    return sum_writes(executed_df._jdf.queryExecution().executedPlan())


def test_lookup_join_distributes_hot_key(wide, skewed):
    lookup_df = materialize(wide.range(400).selectExpr("id AS key", "id * 2 AS value"))
    naive_df = skewed.join(lookup_df, "key", "left")
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"])
    ) == collect_sorted_rows(naive_df)
    assert max_partition_fraction(naive_df) > 0.5
    assert max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.15


def test_skew_join_distributes_key_skewed_on_both_sides(skewed):
    left = skewed.filter("id < 900")
    right = skewed.filter("id > 7100").toDF("key", "other")
    assert collect_sorted_rows(skew_join(left, right, ["key"])) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert max_partition_fraction(skew_join(left, right, ["key"])) < 0.25


def test_fits_broadcast_respects_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20kb")
    assert fits_broadcast(materialize(session.range(10)))
    assert not fits_broadcast(materialize(session.range(100_000)))


def test_uniform_data_has_no_hot_keys(skewed):
    assert HotKeys.of(skewed, ["key"])
    assert not HotKeys.of(skewed, ["id"])


def test_row_number_distributes_hot_key(skewed):
    numbered_df = with_row_number(skewed, [F.desc("id")], "place", keys=["key"])
    naive_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(naive_df)
    assert max_partition_fraction(numbered_df) < 0.25


def test_global_running_total_avoids_single_partition(skewed):
    totals_df = with_running_total(skewed.select("id"), F.col("id"), ["id"], "total")
    assert collect_sorted_rows(totals_df) == list(enumerate(accumulate(range(8000))))
    assert max_partition_fraction(totals_df) < 0.35


def test_transitions_span_partitions_and_ignore_duplicates(wide):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(50)]),
            rng.choice([None, *range(60)]),
            rng.randrange(5),
        )
        for _ in range(1500)
    ] + [(0, 30, 2)] * 700
    nulls_first = sorted(
        rows, key=lambda row: (row[0], -1 if row[1] is None else row[1], row[2])
    )
    expected = [
        (key, prev_value, value)
        for (prev_key, _, prev_value), (key, _, value) in pairwise(nulls_first)
        if key == prev_key and prev_value != value
    ]
    df = create_df(wide, rows, "key bigint, time bigint, value bigint")
    assert collect_sorted_rows(
        find_transitions(df, "value", ["time"], ["key"])
    ) == sorted(expected)


def test_tiling_emits_each_pair_once_and_distributes_large_group(wide):
    groups = {0: range(300), 1: range(3), 2: [7]}
    df = create_df(
        wide, [(group, x) for group, members in groups.items() for x in members]
    )
    pairs_df = generate_tiled_pairs(df, "src", "dst")
    assert collect_sorted_rows(pairs_df) == [
        (g, *pair) for g in groups for pair in combinations(groups[g], 2)
    ]
    assert max_partition_fraction(pairs_df) < 0.2


def test_adjacency_list_is_shuffled_per_partition_not_per_edge(wide):
    num_vertices = 200
    graph = create_graph(wide, combinations(range(num_vertices), 2))
    count_df = triangle_count(graph)
    assert count_df.collect() == [(math.comb(num_vertices, 3),)]
    assert count_shuffled_rows(count_df) < 18 * num_vertices < graph.edge_count / 5


def test_paired_fans_distributes_hub_rows(wide):
    graph = create_graph(wide, product(range(3), range(3000)))
    assert collect_sorted_rows(triangle_count(graph)) == [(3 * 2997 + 1,)]
    assert max_partition_fraction(paired_fans(graph)) < 0.3


def test_top_n_returns_ranked_rows(spark):
    assert collect_sorted_rows(top_n(spark.range(100), [F.desc("id")], 2)) == [
        (1, 99),
        (2, 98),
    ]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        stored = store(spark.range(5), highest=F.max("id"))
        file = Path(urlparse(stored.rows.inputFiles()[0]).path)
        assert (stored.count, stored.metrics["highest"]) == (5, 4)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_shuffle_cleanup_config_is_restored_after_exception(spark):
    session = spark.newSession()
    with pytest.raises(ZeroDivisionError), short_lived_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP) == "true"
        counts_df = materialize(
            session.range(100).groupBy(F.expr("id % 2 AS odd")).count()
        )
        raise ZeroDivisionError
    assert session.conf.get(SHUFFLE_CLEANUP) == "false"
    assert collect_sorted_rows(counts_df) == [(0, 50), (1, 50)]


def test_store_keeps_session_compatible_with_spark_ml(spark):
    features = array_to_vector(F.array(F.col("id").cast("double"))).alias("features")
    examples = store(
        spark.newSession().range(8).select(features, F.expr("int(id > 3) AS label"))
    )
    model = LogisticRegression(maxIter=5).fit(examples.rows)
    assert (
        model.transform(examples.rows).filter("prediction = label").count()
        == examples.count
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
