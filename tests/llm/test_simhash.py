"""Test SimHash clusters against an all-pairs comparison of reference fingerprints. All texts are synthetic."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_df,
    compute_component_ids,
    generate_text,
    records,
    collect_sorted_rows,
)
from tricorn.llm import queries, simhash
from tricorn.llm.vantage_tree import VantageTree, build_forest_metrics
from tricorn.plans.scratch import store
from tricorn.session import BLOCK_ROWS


def reference_fingerprint(text, width):
    words = support.tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_clusters(rows, width=4, max_distance=4):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1], width) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return sort_rows(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            compute_component_ids(ids, edges),
        )
    )


def generate_edge_case_corpus():
    overlapping_texts = [
        " ".join(generate_text(1, 600).split()[start : start + 400])
        for start in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[generate_text(2, 30)] * 20,
        generate_text(2, 30).upper(),
        "two words",
    ]
    return [
        *enumerate(texts, -3),
        (None, generate_text(2, 30)),
        (None, "alone"),
        *[(500, "twice")] * 2,
    ]


def generate_fingerprint_chains(seed, starts, steps):
    """Generate distinct fingerprints in chains, flipping 1-5 bits per step to straddle the distance threshold."""
    rng = np.random.default_rng(seed)
    points = [rng.integers(0, 2**64, starts, dtype=np.uint64)]
    for _ in range(steps):
        flip_masks = np.uint64(1) << rng.integers(
            0, 64, (rng.integers(1, 6), starts), np.uint64
        )
        points.append(points[-1] ^ np.bitwise_or.reduce(flip_masks))
    return np.unique(points)


def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = reference_clusters(
        support.read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.simhash_near_duplicates(spark, str(data_dir)))
        == expected
    )


@pytest.mark.parametrize(("width", "distance"), [(4, 4), (2, 7)])
def test_edge_case_rows_match_brute_force_on_large_data_code_paths(
    cramped, width, distance
):
    docs = support.with_conflicting_columns(
        create_df(cramped, generate_edge_case_corpus())
    )
    expected = reference_clusters(generate_edge_case_corpus(), width, distance)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_sorted_rows(simhash.simhash_classes(docs, width, distance)) == expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_match = simhash.fingerprint(F.col("text")) == F.xxhash64(F.lit("a b é"))
    assert create_df(spark, [(1, " A\tb\n\né ")]).select(hashes_match).first()[0]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = support.with_conflicting_columns(
        create_df(spark, generate_edge_case_corpus())
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representative_ids = {
        row[2] for row in reference_clusters(generate_edge_case_corpus())
    }
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip(representative_ids)
    )
    assert support.preserves_conflicting_columns(records(deduplicated_df))


def test_empty_table_has_no_clusters(spark):
    assert not records(simhash.simhash_classes(create_df(spark, [])))


@pytest.mark.parametrize("trees", [1, 3, 5])
def test_every_close_pair_is_colocated_in_primary_leaf_of_either_point(trees):
    points = generate_fingerprint_chains(seed=trees, starts=200, steps=8)
    is_candidate = np.zeros((len(points), len(points)), dtype=bool)
    for metrics in build_forest_metrics(trees, 4):
        tree = VantageTree.fit(points, 16, metrics)
        leaves, indices, is_primary = tree.route(points, np.ones(len(points), bool))
        assert sorted(indices[is_primary]) == list(range(len(points)))
        for leaf in np.unique(leaves):
            is_candidate[
                np.ix_(indices[(leaves == leaf) & is_primary], indices[leaves == leaf])
            ] = True
    is_close = np.bitwise_count(points[:, None] ^ points) <= 4
    assert (is_candidate | is_candidate.T)[is_close].all()
    assert is_candidate.mean() < 0.25


def test_replication_stays_bounded_with_many_shards():
    sample = np.random.default_rng(0).integers(0, 2**64, 32 * 1024, dtype=np.uint64)
    forest = simhash.fit_forest(sample, max_distance=4)
    assignments = [tree.route(sample, np.ones(len(sample), bool))[0] for tree in forest]
    assert sum(map(len, assignments)) <= 12 * len(sample)
    assert all(
        np.bincount(shard_ids).max() < len(sample) / 100 for shard_ids in assignments
    )


def test_sharding_and_tiling_preserve_connected_components(spark):
    session = spark.newSession()
    session.conf.set(simhash.FINGERPRINTS_PER_SHARD.key, "600")
    session.conf.set(BLOCK_ROWS.key, "1200")
    points = generate_fingerprint_chains(seed=0, starts=400, steps=9)
    ids = points.view(np.int64).tolist()
    edges = collect_sorted_rows(
        simhash.find_spanning_edges(
            store(create_df(session, zip(ids), "node bigint")), 4
        )
    )
    index_by_node = {node: index for index, node in enumerate(ids)}
    close_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 4)
    actual_pairs = [(index_by_node[u], index_by_node[v]) for u, v in edges]
    assert compute_component_ids(ids, actual_pairs) == compute_component_ids(
        ids, close_pairs
    )
