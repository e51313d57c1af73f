"""Triangle-weighted PageRank over edges that belong to at least one triangle.

Edges are partitioned into *blocks* once and materialized. Each vertex has a *home* partition that
aggregates its score. An iteration exchanges one value in each direction between a vertex's home
and every block containing one of its edges. Vertices connected by high-weight edges form a *group*
whose edges are co-located, so most vertices are replicated to few blocks, and a hub appears at most
once per block (Gonzalez et al., "PowerGraph", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.operators import ranking_blocks
from tricorn.operators.graph import Graph
from tricorn.operators.ranking_blocks import ARRAYS_SCHEMA
from tricorn.operators.triangles import supported_edges
from tricorn.plans.scratch import bucket_keys, materialize_bucketed, materialize, store
from tricorn.session import get_num_edge_blocks, get_edges_per_block

# Checkpoint after this many iterations to truncate the lineage.
_ITERATIONS_PER_JOB = 5

# Pointer jumping rounds used to group vertices. Each doubles the path length, starting at one hop.
_POINTER_JUMPING_ROUNDS = 3

# Split any vertex group that would exceed this fraction of a block.
_GROUP_SHARE = 1 / 8


def triangle_weighted_rank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``(vertex, score)``, weighting each edge by its triangle count.

    Only vertices in a triangle are ranked, so there are no dangling nodes and scores sum to 1.
    """
    num_blocks = get_num_edge_blocks(graph.spark, graph.edge_count)
    edges = supported_edges(graph, by_rank=True).repartition(num_blocks, "u")
    edges = materialize_bucketed(edges, "u", num_blocks, ordered=True)
    keys = bucket_keys(graph.spark, num_blocks)
    id_type = edges.schema["u"].dataType.simpleString()
    blocks, homes = _build_bucketed_arrays(
        _assign_blocks(graph, edges, num_blocks), keys, id_type
    )
    [vertex_count] = homes.agg(total(F.size("ids"))).first()

    rank_params = {"even_share": 1 / max(vertex_count, 1), "damping": damping}
    send_scores = partial(ranking_blocks.offer, keys=keys, **rank_params)
    compute_contributions = partial(ranking_blocks.spread, keys=keys)
    checkpoint = None
    contributions = graph.spark.createDataFrame([], ARRAYS_SCHEMA).limit(0)
    for iteration in range(1, iterations + 1):
        contributions = _apply_messages(
            blocks,
            _apply_messages(homes.drop("ids"), contributions, send_scores),
            compute_contributions,
        )
        if iteration % _ITERATIONS_PER_JOB == 0:
            previous = checkpoint
            checkpoint = store(contributions)
            if previous:
                previous.release()
            contributions = checkpoint.rows
    compute_scores = partial(ranking_blocks.scores, **rank_params)
    return _apply_messages(
        homes, contributions, compute_scores, f"vertex {id_type}, score double"
    )


def _assign_blocks(graph: Graph, edges: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each edge a ``block`` based on the group of its lower-ranked endpoint ``u``."""
    if num_blocks == 1:
        return edges.withColumn("block", F.lit(0))
    roots = _find_group_roots(graph, edges).toDF("u", "leader").hint("shuffle_hash")
    members = edges.groupBy("u").count().join(roots, "u", "left")
    members = members.withColumn("leader", F.coalesce("leader", "u"))
    members = materialize_bucketed(members, "u", num_blocks)
    max_group_edges = math.ceil(_GROUP_SHARE * get_edges_per_block(graph.spark))
    split_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("count") / max_group_edges).alias("pieces")
    )
    # Safe to broadcast: there are only a few oversized groups per block.
    oversized_groups = F.broadcast(split_counts.filter("pieces > 1"))
    block_sql = (
        f"int(pmod(xxhash64(leader, pmod(xxhash64(u), pieces)), {num_blocks})) AS block"
    )
    assignments = members.join(oversized_groups, "leader", "left").selectExpr(
        "u", block_sql
    )
    return edges.join(assignments.hint("shuffle_hash"), "u")


def _find_group_roots(graph: Graph, edges: DataFrame) -> DataFrame:
    """Materialize ``(vertex, leader)`` by following the heaviest edges to higher-ranked vertices.

    Edges to hubs are excluded because they do not indicate which group a vertex belongs to.
    """
    hubs = graph.degrees.filter(F.col("degree") > math.isqrt(2 * graph.edge_count))
    non_hub_edges = edges.join(
        F.broadcast(hubs.selectExpr("vertex AS v")), "v", "left_anti"
    )
    pointers = (
        non_hub_edges.groupBy("u")
        .agg(F.expr("max((support, v)).v"))
        .toDF("vertex", "leader")
    )
    for _ in range(_POINTER_JUMPING_ROUNDS):
        next_pointers = pointers.toDF("leader", "further").hint("merge")
        joined = pointers.join(next_pointers, "leader", "left")
        pointers = materialize(
            joined.selectExpr("vertex", "coalesce(further, leader) AS leader")
        )
    return pointers


def _build_bucketed_arrays(
    assigned_edges: DataFrame, keys: list[int], id_type: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the static arrays for edge blocks and vertex homes, with one bucket per key."""
    num_buckets = len(keys)
    schema = f"{ARRAYS_SCHEMA}, ids array<{id_type}>"
    build_block = partial(ranking_blocks.lay_out_block, keys=keys)
    build_home = partial(ranking_blocks.lay_out_home, keys=keys)
    blocks = (
        assigned_edges.repartitionById(num_buckets, "block")
        .withColumns(
            {
                f"home_{endpoint}": F.pmod(F.xxhash64(endpoint), num_buckets)
                for endpoint in ("u", "v")
            }
        )
        .groupBy("block")
        .applyInArrow(lambda edges: build_block(edges), f"{schema}, stored_at int")
    )
    blocks = materialize_bucketed(blocks, "stored_at", num_buckets)
    homes = (
        blocks.filter("part >= 0")
        .repartition(num_buckets, "key")
        .groupBy("key")
        .applyInArrow(lambda messages: build_home(messages), schema)
    )
    block_arrays = blocks.filter("part < 0").selectExpr(
        "stored_at AS key", "part", "data"
    )
    return block_arrays, materialize_bucketed(homes, "key", num_buckets)


def _apply_messages(
    bucketed_arrays: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = ARRAYS_SCHEMA,
) -> DataFrame:
    """Cogroup each bucket with its messages and apply ``func``. Only the messages are shuffled."""
    cogrouped = bucketed_arrays.groupBy("key").cogroup(messages.groupBy("key"))
    return cogrouped.applyInArrow(
        lambda arrays, bucket_messages: func(arrays, bucket_messages), schema
    )
