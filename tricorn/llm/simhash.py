"""Near-duplicate detection using SimHash and exact search with vantage-point trees.

The top levels of each tree are fitted on a sample and partition the distinct fingerprints into
shards that overlap at their boundaries. Each task builds the rest of the tree for its shard,
compares fingerprints within leaves, and emits only a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import deterministic_uniform
from tricorn.llm.batches import (
    TokenizedTexts,
    add_affixes,
    offsets_to_segment_ids,
    apply_text_kernel,
    iter_run_slices,
    unpack_binary_array,
)
from tricorn.llm.classes import with_cluster_representatives
from tricorn.llm.columns import document_key, unique_column_name, text_or_empty
from tricorn.llm.sharing import broadcast_with_code
from tricorn.llm.vantage_tree import MaskedMetric, VantageTree, build_forest_metrics
from tricorn.operators.components import merge_roots
from tricorn.plans.scratch import (
    MaterializedTable,
    materialize,
    store,
    temporary_tables,
)
from tricorn.plans.skew import HotKeys, lookup_join
from tricorn.plans.tiles import replicate_to_tiles
from tricorn.session import BLOCK_ROWS, SHUFFLE_PARTITIONS, Setting

# Approximate number of distinct fingerprints per shard, excluding replicas.
FINGERPRINTS_PER_SHARD = Setting("spark.tricorn.llm.shardFingerprints", 16_384)

_HASH_SEED = 42
_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 16_384
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 1 << 21

# If average replication exceeds the limit below, use more trees, whose shards overlap less.
_MIN_TREES = 3
_SHARDS_PER_FINGERPRINT = 12


def simhash_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row; fingerprints are 16 hex digits.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have fingerprint zero and are linked normally. Long texts are
    not truncated, and duplicate rows are preserved. Rows with a null id are linked normally but
    never supply the ``component_id``, which is null if a component has only such rows. Extra
    columns are ignored regardless of their names. Empty input returns no rows.
    """
    return _cluster_documents(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``simhash_classes`` cluster, with all its columns.

    Keeps the smallest id (nulls last), breaking ties by text hash. Duplicate rows are kept once.
    """
    key_col = unique_column_name(docs, "_key")
    is_canonical_col = unique_column_name(docs, "_leads")
    with temporary_tables() as keep:
        grouped = _cluster_documents(docs, shingle_words, max_distance).groupBy(
            F.col("key").alias(key_col), F.expr("key = leader").alias(is_canonical_col)
        )
        duplicate_keys = (
            grouped.count().filter(f"NOT {is_canonical_col} OR count > 1").drop("count")
        )
        duplicates = keep(store(duplicate_keys, repeated=F.count_if(is_canonical_col)))
    keyed = docs.withColumn(key_col, document_key())
    deduped = keyed.join(duplicates.rows, key_col, "left_anti")
    if duplicates.metrics["repeated"]:
        canonical_copies = keyed.join(
            duplicates.rows.filter(is_canonical_col), key_col, "left_semi"
        )
        deduped = deduped.union(canonical_copies.dropDuplicates([key_col]))
    return deduped.drop(key_col)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a ``bigint``: the bits set in over half of its shingle hashes.

    A shingle is ``shingle_words`` consecutive words (or all words if there are fewer), with A-Z
    lowercased and joined by spaces. Every occurrence of a shingle counts (Charikar, "Similarity
    Estimation Techniques from Rounding Algorithms", 2002).
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    return apply_text_kernel(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bits bigint", text
    )["bits"]


def find_spanning_edges(nodes: MaterializedTable, max_distance: int) -> DataFrame:
    """Return ``(u, v)`` edges that give the same components as all pairs within ``max_distance``.

    The ``node`` column holds distinct fingerprints. The top levels of the trees are fitted on at
    most about two million of them. A shard that still exceeds ``spark.tricorn.blockRows`` is
    searched in tiles.
    """
    spark = nodes.rows.sparkSession
    sample_size = min(
        _MAX_SAMPLE_SIZE,
        _SAMPLES_PER_SHARD * nodes.count / FINGERPRINTS_PER_SHARD.get(spark),
    )
    sample = (
        nodes.rows.filter(deterministic_uniform(0, "node") * nodes.count < sample_size)
        .select("node")
        .toArrow()
    )
    forest = fit_forest(
        np.sort(sample["node"].to_numpy()).view(np.uint64), max_distance
    )
    forest_bc = broadcast_with_code(spark, forest)
    metrics = build_forest_metrics(len(forest), max_distance)
    shards = materialize(
        nodes.rows.select("node").mapInArrow(
            lambda batches: _route_to_shards(batches, forest_bc.value),
            "tree bigint, shard bigint, node bigint, resident boolean",
        )
    )
    tile_cols = ["tree", "shard", "low", "high"]
    return (
        replicate_to_tiles(
            shards, ["tree", "shard"], "node", BLOCK_ROWS.get(spark) // 2
        )
        .repartition(SHUFFLE_PARTITIONS.get(spark), *tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda rows: _search(rows, metrics, max_distance), "u bigint, v bigint"
        )
    )


def fit_forest(sample: np.ndarray, max_distance: int) -> list[VantageTree]:
    """Fit the trees' top levels, with one leaf per shard. Any number of trees finds every pair."""

    def fit_trees(num_trees: int) -> list[VantageTree]:
        metrics = build_forest_metrics(num_trees, max_distance)
        return [
            VantageTree.fit(sample, _SAMPLES_PER_SHARD, tree_metrics)
            for tree_metrics in metrics
        ]

    forest = fit_trees(_MIN_TREES)
    probes = sample[:: len(sample) // 1024 + 1]
    num_assignments = sum(
        len(tree.route(probes, np.ones(len(probes), bool))[0]) for tree in forest
    )
    return (
        forest
        if num_assignments <= _SHARDS_PER_FINGERPRINT * len(probes)
        else fit_trees(max_distance + 1)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(key, node, leader)``: each row's key, fingerprint and cluster's smallest key."""
    if not 0 <= max_distance <= 64:
        raise ValueError(f"max_distance must be from 0 to 64, not {max_distance}")
    simhash = fingerprint(text_or_empty(), shingle_words)
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash.alias("node"))
    )
    with temporary_tables() as keep:
        node_stats = fingerprints.groupBy("node").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
        nodes = store(node_stats)
        edges = materialize(find_spanning_edges(nodes, max_distance))
        clusters = keep(
            store(with_cluster_representatives(nodes.rows, edges).drop("first"))
        ).rows
    hot_keys = HotKeys(clusters.select("node", "copies"))
    return lookup_join(
        fingerprints, clusters.select("node", "leader"), ["node"], hot_keys
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(texts)
    buffer, offsets = unpack_binary_array(add_affixes(words.values, after=b" "))
    doc_idx = offsets_to_segment_ids(words.bounds)
    starts = np.arange(len(doc_idx))
    doc_ends = words.bounds[doc_idx + 1]
    is_start = (starts + shingle_words <= doc_ends) | (starts == words.bounds[doc_idx])
    doc_idx, starts, ends = (
        doc_idx[is_start],
        starts[is_start],
        np.minimum(starts + shingle_words, doc_ends),
    )
    slices = map(
        slice, offsets[starts].tolist(), (offsets[ends[is_start]] - 1).tolist()
    )
    digests = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, slices), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(doc_idx))

    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
    bit_counts = np.hstack(
        [
            np.bincount(256 * doc_idx + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority = 2 * bit_counts > np.bincount(doc_idx, minlength=len(texts))[:, None]
    return pa.record_batch(
        {"bits": np.packbits(majority, bitorder="little").view("<i8")}
    )


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], forest: Sequence[VantageTree]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for tree_id, tree in enumerate(forest):
            shard_ids, indices, is_primary = tree.route(
                nodes.view(np.uint64), np.ones(len(nodes), bool)
            )
            columns = [
                np.full(len(shard_ids), tree_id),
                shard_ids,
                nodes[indices],
                is_primary,
            ]
            yield pa.record_batch(columns, ["tree", "shard", "node", "resident"])


def _search(
    shard: pa.Table, metrics: Sequence[Sequence[MaskedMetric]], max_distance: int
) -> pa.Table:
    """Match a shard's primary (``resident``) fingerprints against each other and the replicas."""
    nodes = shard["node"].to_numpy()
    is_primary = shard["resident"].to_numpy()
    points = nodes.view(np.uint64)
    tree = VantageTree.fit(
        points[is_primary], _LEAF_SIZE, metrics[shard["tree"][0].as_py()]
    )
    primary_idx = np.flatnonzero(is_primary)
    members_by_leaf = dict(
        _group_by_leaf(tree.leaves(points[primary_idx]), primary_idx)
    )
    roots = np.arange(len(points))
    for start in range(0, len(points), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        leaves, indices, _ = tree.route(points[batch_slice], is_primary[batch_slice])
        for leaf, queries in _group_by_leaf(leaves, start + indices):
            members = members_by_leaf.get(leaf, primary_idx[:0])
            is_match = (
                np.bitwise_count(points[members, None] ^ points[queries])
                <= max_distance
            )
            row, column = np.divmod(np.flatnonzero(is_match), len(queries))
            roots = merge_roots(roots, np.stack([members[row], queries[column]]))
    has_parent = roots != np.arange(len(points))
    return pa.table({"u": nodes[has_parent], "v": nodes[roots[has_parent]]})


def _group_by_leaf(
    leaves: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves)
    leaves, indices = leaves[order], indices[order]
    return ((leaves[run.start], indices[run]) for run in iter_run_slices(leaves))
