"""Degrees of separation: the number of vertex pairs within each hop distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total, deterministic_uniform
from tricorn.operators.components import connected_components
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.plans.ordering import with_running_total
from tricorn.plans.scratch import (
    MaterializedTable,
    materialize,
    store,
    temporary_tables,
)
from tricorn.plans.skew import HotKeys, lookup_join

# Stop once estimated pair coverage reaches this fraction, which leaves a safe margin above 99%.
_COVERAGE_THRESHOLD = 0.9995

# Hops per query plan. Each plan shuffles the edges once and materializes one state.
_HOPS_PER_JOB = 4


def degrees_of_separation(
    graph: Graph, num_sources: int = 1024, seed: int = 0
) -> DataFrame:
    """Return ``(hops, pairs_within)`` from one hop until nearly all connected pairs are covered.

    The connected pair count and the one-hop (edge) count are exact. Intermediate values are
    estimated by multi-source BFS, using one bit per source, from ``num_sources`` vertices sampled in
    proportion to the connected pairs they belong to. The standard error is at most
    ``0.5 / sqrt(num_sources)`` of all pairs, and each hop takes one pass over the edges.
    """
    bitset_cols = [f"word_{i}" for i in range(-(-num_sources // 64))]
    pairs_within = []
    with temporary_tables():
        vertices = _count_reachable_vertices(graph)
        num_pairs = vertices.metrics["partners"] // 2
        gains = _iter_coverage_gains(
            graph, store(_sample_sources(vertices, bitset_cols, seed)), bitset_cols
        )
        for hops, coverage in enumerate(accumulate(takewhile(bool, gains)), 1):
            estimate = max(
                graph.edge_count, min(num_pairs, round(num_pairs * coverage))
            )
            pairs_within.append(graph.edge_count if hops == 1 else estimate)
            if coverage >= _COVERAGE_THRESHOLD:
                break
    columns = pa.array(range(1, len(pairs_within) + 1), pa.int32()), pa.array(
        pairs_within, pa.int64()
    )
    return graph.spark.createDataFrame(pa.table(columns, ["hops", "pairs_within"]))


def _count_reachable_vertices(graph: Graph) -> MaterializedTable:
    """Return ``(vertex, group, partners)``: each vertex's component and count of other members."""
    components = materialize(connected_components(graph.edges.select("u", "v"))).toDF(
        "vertex", "group"
    )
    sizes = materialize(
        components.groupBy("group").agg((F.count("*") - 1).alias("partners"))
    )
    return store(
        lookup_join(components, sizes, ["group"], HotKeys(sizes)),
        partners=total("partners"),
    )


def _sample_sources(
    vertices: MaterializedTable, bitset_cols: list[str], seed: int
) -> DataFrame:
    """Build the initial BFS state, assigning bits by systematic sampling weighted by ``partners``."""
    sort_keys = ["partners", "group", deterministic_uniform(seed, "vertex")]
    scale = 64 * len(bitset_cols) / max(vertices.metrics["partners"], 1)
    bit_ranges = with_running_total(
        vertices.rows, F.col("partners"), sort_keys, "so_far"
    ).select(
        "vertex",
        "partners",
        F.round((F.col("so_far") - F.col("partners")) * scale).cast("int").alias("low"),
        F.round(F.col("so_far") * scale).cast("int").alias("high"),
    )

    def build_mask_sql(bound_col: str, word_index: int) -> str:
        shift = f"greatest({bound_col} - {64 * word_index}, 0)"
        return f"if({shift} < 64, shiftleft(-1L, {shift}), 0L)"

    source_masks = [
        f"{build_mask_sql('low', i)} ^ {build_mask_sql('high', i)}"
        for i in range(len(bitset_cols))
    ]
    visited = bit_ranges.selectExpr("vertex", "partners", *source_masks).toDF(
        "vertex", "partners", *bitset_cols
    )
    return visited.selectExpr(
        "*", f"{_bit_count_sql(bitset_cols)} AS reached", "reached > 0 AS has_news"
    )


def _iter_coverage_gains(
    graph: Graph, state: MaterializedTable, bitset_cols: list[str]
) -> Iterator[float]:
    """Yield the estimated fraction of connected pairs first reached at each hop, indefinitely."""
    self_loops = graph.degrees.selectExpr("vertex", "vertex AS neighbor")
    edges = materialize(
        symmetrize_edges(graph.edges.select("u", "v")).union(self_loops)
    )
    gain_cols = [f"gained_{i}" for i in range(_HOPS_PER_JOB)]
    while True:
        state_df = state.rows.drop(*gain_cols)
        for gain_col in gain_cols:
            state_df = _expand_frontier(
                lookup_join(edges, state_df, ["vertex"], graph.hubs),
                bitset_cols,
                gain_col,
            )
        gain_metrics = {
            gain_col: total(F.col(gain_col) / F.col("partners"))
            for gain_col in gain_cols
        }
        previous, state = state, store(state_df, **gain_metrics)
        previous.release()
        yield from (
            state.metrics[gain_col] / (64 * len(bitset_cols)) for gain_col in gain_cols
        )


def _expand_frontier(
    messages: DataFrame, bitset_cols: list[str], gain_col: str
) -> DataFrame:
    """Compute the next BFS state from the edges joined to the current state on ``vertex``.

    Only frontier vertices propagate their bitsets, which are combined map-side before the shuffle.
    Each vertex receives its own state through a self-loop, so the previous state is read only once.
    """
    passthrough_cols = set(messages.columns) - {
        "vertex",
        "neighbor",
        "has_news",
        *bitset_cols,
    }
    bitset_aggs = [
        F.expr(f"bit_or({bitset_col}) AS {bitset_col}") for bitset_col in bitset_cols
    ]
    passthrough_aggs = [
        F.expr(f"max(if(vertex = neighbor, {name}, 0)) AS {name}")
        for name in sorted(passthrough_cols)
    ]
    return (
        messages.filter("vertex = neighbor OR has_news")
        .groupBy("neighbor")
        .agg(*bitset_aggs, *passthrough_aggs)
        .withColumnRenamed("neighbor", "vertex")
        .withColumn(gain_col, F.expr(f"{_bit_count_sql(bitset_cols)} - reached"))
        .withColumns(
            {
                "reached": F.expr(f"reached + {gain_col}"),
                "has_news": F.col(gain_col) > 0,
            }
        )
    )


def _bit_count_sql(bitset_cols: Sequence[str]) -> str:
    """Build SQL that counts set bits as a balanced sum. Long operator chains are very slow to plan."""
    if mid := len(bitset_cols) // 2:
        return f"({_bit_count_sql(bitset_cols[:mid])} + {_bit_count_sql(bitset_cols[mid:])})"
    return f"bit_count({bitset_cols[0]})"
