"""Triadic closure: the probability that two vertices form a link, by common neighbour count.

Based on Kossinets and Watts, "Empirical Analysis of an Evolving Social Network", 2006. The counts
are exact over all vertex pairs, although most pairs are never enumerated:

1. Build a histogram of all pairs by common *hubs* only, using the sizes of vertex equivalence
   classes.
2. Enumerate the pairs that need a correction and apply it as a histogram delta: pairs with a
   non-hub common neighbour, an existing edge or a new link.

These pairs are enumerated only inside the task that counts them. Each vertex is assigned a
*colour*, and each pair of colours defines a *tile*, a partition that receives the vertices of those
colours from each neighbourhood. An edge endpoint is therefore replicated at most once per colour,
regardless of how many wedges contain it.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import pair_count, total
from tricorn.operators import closure_tiles
from tricorn.operators.closure_tiles import JOINED, LINKED, LISTS_SCHEMA, DELTAS_SCHEMA
from tricorn.operators.edges import (
    filter_ascending_edges,
    symmetrize_edges,
    canonicalize_edges,
)
from tricorn.operators.graph import Graph
from tricorn.plans.scratch import materialize, store
from tricorn.plans.summaries import create_counts_row, union_by_name
from tricorn.plans.tiles import generate_tiled_pairs
from tricorn.session import BLOCK_ROWS, SHUFFLE_PARTITIONS, get_num_edge_blocks


def closure_rates(
    graph: Graph, later_edges: DataFrame, hub_threshold: int | None = None
) -> DataFrame:
    """Return ``(common_neighbors, open_pairs, linked_pairs, closure_rate)`` for non-adjacent pairs.

    A pair counts as linked if ``later_edges`` has a ``(src, dst)`` row between its vertices, in
    either direction. Rows with an endpoint outside the graph are ignored.

    A hub is a vertex with degree above ``hub_threshold``, which affects performance but not the
    result. With the default of ``sqrt(2m)`` for ``m`` edges, there are fewer than ``sqrt(2m)`` hubs
    and ``O(m^1.5)`` wedges centred on non-hub vertices.
    """
    if hub_threshold is None:
        hub_threshold = math.isqrt(2 * graph.edge_count)
    edges = graph.edges.select("u", "v")
    is_hub = F.col("degree") > hub_threshold
    links = graph.attach(
        symmetrize_edges(edges),
        _assign_unique_ids(graph.degrees.filter(is_hub)),
        "neighbor",
    )
    hub_links = links.dropna().selectExpr(
        "vertex", "(degree_neighbor, number_neighbor) AS link"
    )
    sorted_hubs = F.expr(
        "nullif(sort_array(collect_list(link)).number_neighbor, array()) AS hubs"
    )
    vertex_hubs = _assign_unique_ids(
        union_by_name(hub_links, graph.degrees)
        .groupBy("vertex")
        .agg(sorted_hubs, F.max(is_hub).alias("hub"))
    )

    new_links = store(
        filter_ascending_edges(canonicalize_edges(later_edges)).distinct()
    )
    marked_edges = union_by_name(
        edges.withColumn("mark", F.lit(JOINED)),
        new_links.rows.withColumn("mark", F.lit(LINKED)),
    )
    [num_wedges] = (
        graph.degrees.filter(~is_hub).agg(total(pair_count("degree"))).first()
    )
    valid_edges = graph.attach(marked_edges, vertex_hubs, "u", "v").dropna(
        subset=["number_u", "number_v"]
    )
    deltas = _compute_histogram_deltas(
        valid_edges, vertex_hubs, graph.edge_count + new_links.count, num_wedges
    )
    return (
        union_by_name(
            _count_pairs_by_common_hubs(vertex_hubs, graph.vertex_count), deltas
        )
        .groupBy("common_neighbors")
        .agg(F.sum("pairs").alias("open_pairs"), total("linked").alias("linked_pairs"))
        .filter("open_pairs > 0")
        .withColumn("closure_rate", F.try_divide("linked_pairs", "open_pairs"))
    )


def _assign_unique_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a small, unique ``number`` per row. The sequence may have gaps."""
    with_ids = df.withColumn("number", F.monotonically_increasing_id())
    stored = store(with_ids, last=F.max(F.shiftright("number", 33)))
    num_partitions = (stored.metrics["last"] or 0) + 1
    compact_id = F.col("number") % 2**33 * num_partitions + F.shiftright("number", 33)
    return stored.rows.withColumn("number", compact_id)


def _compute_histogram_deltas(
    marked_edges: DataFrame, vertex_hubs: DataFrame, max_edges: int, num_wedges: int
) -> DataFrame:
    """Return ``(common_neighbors, pairs, linked)`` histogram corrections for the enumerated pairs.

    ``marked_edges`` has at most ``max_edges`` existing edges and new links, joined to
    ``vertex_hubs`` on both endpoints. An edge's mark is stored on a *spoke*, its row in the
    adjacency list of a non-hub centre. All spokes of a centre go to the same block, so the centre's
    hub list is shuffled there once rather than with every spoke.
    """
    spark = marked_edges.sparkSession
    pairs_per_tile = 2 * BLOCK_ROWS.get(spark)
    num_pairs = max_edges + num_wedges
    target_tiles = max(
        num_pairs / pairs_per_tile,
        min(SHUFFLE_PARTITIONS.get(spark), get_num_edge_blocks(spark, num_pairs)),
    )
    num_colours = math.ceil((math.sqrt(8 * target_tiles + 1) - 1) / 2)
    num_blocks = get_num_edge_blocks(spark, 2 * max_edges)
    spoke_flags = [
        f"mark = {JOINED} AND NOT hub_{endpoint} AS at_{endpoint}" for endpoint in "uv"
    ]
    endpoints = marked_edges.selectExpr("*", *spoke_flags).selectExpr(
        """stack(2, number_u, number_v, hubs_v, at_u, if(at_v, 0, mark), if(at_u, NULL, hubs_u),
                    number_v, number_u, hubs_u, at_v, if(at_v, mark, 0), NULL)
           AS (centre, member, hubs, spoke, mark, centre_hubs)"""
    )
    centres = vertex_hubs.filter("hubs IS NOT NULL AND NOT hub").selectExpr(
        "number AS centre", "false AS spoke", "0 AS mark", "hubs AS centre_hubs"
    )
    block_id = F.expr(
        f"int(pmod(xxhash64(centre, if(spoke, NULL, member)), {num_blocks}))"
    )
    split_into_tiles = partial(closure_tiles.cut_up, colours=num_colours)
    count_pairs = partial(closure_tiles.count_pairs, at_once=pairs_per_tile)
    return (
        union_by_name(endpoints.filter("spoke OR mark > 0"), centres)
        .withColumn("block", block_id)
        .repartitionById(num_blocks, "block")
        # Null arrays are smaller to shuffle, but long runs of them are slow to write to Arrow.
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hubs", "centre_hubs")}
        )
        .groupBy("block")
        .applyInArrow(lambda block: split_into_tiles(block), LISTS_SCHEMA)
        .repartitionById(math.comb(num_colours + 1, 2), "tile")
        .groupBy("tile")
        .applyInArrow(lambda tile: count_pairs(tile), DELTAS_SCHEMA)
    )


def _count_pairs_by_common_hubs(vertex_hubs: DataFrame, num_vertices: int) -> DataFrame:
    """Return ``(common_neighbors, pairs)`` rows that sum to a histogram of pairs by common hubs.

    Every pair starts in bin 0. Each common hub moves it from bin ``k`` to ``k + 1``, where ``k`` is
    the number of higher-ranked hubs it shares. A hub's neighbours can therefore be grouped by their
    higher-ranked hubs: the top hub has one equivalence class, the next at most two, and so on.
    """
    classes = materialize(
        vertex_hubs.selectExpr("posexplode(hubs) AS (place, hub)", "hubs")
        .groupBy("hub", F.expr("slice(hubs, place + 2, size(hubs)) AS greater"))
        .count()
    )
    intra_class = classes.select(
        F.size("greater").alias("shared"), pair_count("count").alias("n")
    )
    class_pairs = generate_tiled_pairs(
        classes.selectExpr("hub", "(greater, count) AS member"), "hub", "member"
    )
    inter_class = class_pairs.select(
        _intersection_size("u.greater", "v.greater"), F.expr("u.count * v.count")
    )
    deltas = intra_class.union(inter_class).selectExpr(
        "stack(2, shared, -n, shared + 1, n)"
    )
    initial_counts = create_counts_row(
        vertex_hubs.sparkSession, common_neighbors=0, pairs=math.comb(num_vertices, 2)
    )
    return initial_counts.union(deltas)


def _intersection_size(left: str, right: str) -> Column:
    return F.size(F.array_intersect(left, right)).cast("bigint").alias("shared")
