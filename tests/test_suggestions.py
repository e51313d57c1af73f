"""Tests that follow suggestions stay exact when paths via high-out-degree accounts are shared."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support import create_df, collect_sorted_rows
from tricorn.operators.suggestions import suggest_follows
from tricorn.plans import scratch


def reference_suggestions(edges):
    following = {src: set() for src, _ in edges}
    for src, dst in edges:
        following[src] |= {dst} - {src}
    for account, followees in sorted(following.items()):
        path_counts = Counter(
            c for followee in followees for c in following.get(followee, ())
        )
        candidates = sorted(
            path_counts.keys() - followees - {account},
            key=lambda c: (-path_counts[c], c),
        )
        yield from (
            (account, rank, c, path_counts[c])
            for rank, c in enumerate(candidates[:5], 1)
        )


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", 0), ("spark", 4), ("cramped", 20)]
)
def test_suggestions_are_independent_of_out_degree_threshold(
    request, session, threshold
):
    rng = random.Random(threshold)
    edges = [(hub, dst) for hub in (5, 50, 90) for dst in rng.sample(range(100), 60)]
    edges += [
        (rng.randrange(100), rng.choice([5, 50, 90, rng.randrange(100)]))
        for _ in range(400)
    ]
    follows_df = create_df(request.getfixturevalue(session), edges)
    assert collect_sorted_rows(
        suggest_follows(follows_df, prolific_above=threshold)
    ) == list(reference_suggestions(edges))


def test_hub_with_reciprocal_follows_avoids_quadratic_cost(spark):
    follows_df = spark.range(1, 50_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)"
    )
    counts_df = suggest_follows(follows_df).groupBy("candidate_id").count()
    assert collect_sorted_rows(counts_df) == [
        *[(c, 49_999) for c in range(1, 6)],
        (6, 5),
    ]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table."""
    original_write, row_counts = scratch._write, []

    def write_and_count(df):
        stored_df, release = original_write(df)
        row_counts.append(stored_df.count())
        return stored_df, release

    monkeypatch.setattr(scratch, "_write", write_and_count)
    return row_counts


@pytest.mark.parametrize(("hubs", "threshold"), [(20, 1000), (400, 50)])
def test_intermediate_size_stays_linear_with_many_hubs(
    spark, stored_rows, hubs, threshold
):
    rng = random.Random(0)
    edges = [
        (hub, c)
        for hub in range(hubs)
        for c in rng.sample(range(10**3, 10**5), threshold + 1)
    ]
    edges += [
        (-follower, hub)
        for follower in range(1, 301)
        for hub in rng.sample(range(hubs), 5)
    ]
    suggestions_df = suggest_follows(create_df(spark, edges), prolific_above=threshold)
    assert collect_sorted_rows(suggestions_df) == list(reference_suggestions(edges))
    assert max(stored_rows) <= 3 * len(edges)


def test_overlapping_followee_lists_do_not_materialize_cross_product(
    spark, stored_rows
):
    rng = random.Random(0)
    edges = [(hub, c) for hub in range(20) for c in rng.sample(range(1000, 5000), 1100)]
    edges += [
        (-follower, hub)
        for follower in range(1, 301)
        for hub in rng.sample(range(20), 5)
    ]
    assert collect_sorted_rows(suggest_follows(create_df(spark, edges))) == list(
        reference_suggestions(edges)
    )
    assert max(stored_rows) <= len(edges)
