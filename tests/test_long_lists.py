"""Tests that a dense graph's long adjacency lists are not replicated to every shuffle partition."""

from __future__ import annotations

import math

import pytest

from tests.support import create_df, collect_sorted_rows
from tests.test_shuffle_volume import ShuffleRecorder
from tricorn.operators.baskets import build_copurchase_graph
from tricorn.operators.triangles import graph_size


@pytest.mark.parametrize("first_id", [-60, 2**31 - 60])
def test_adjacency_list_replication_is_bounded_with_many_partitions(spark, first_id):
    recorder, num_items = ShuffleRecorder(spark), 120
    recorder.session.conf.set("spark.sql.shuffle.partitions", "40")
    rows = [(1, first_id + line, line) for line in range(num_items)]
    line_items_df = create_df(
        recorder.session, rows, "basket bigint, item bigint, line int"
    )
    size_df = recorder.watched(
        graph_size(build_copurchase_graph(line_items_df, "basket", "item", "line"))
    )
    assert collect_sorted_rows(size_df) == [
        (num_items, math.comb(num_items, 2), math.comb(num_items, 3))
    ]
    assert max(recorder.rows("above")) <= 12 * num_items
