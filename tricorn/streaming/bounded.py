"""Approximate triangle counting over an unbounded edge stream, using bounded state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import deterministic_uniform
from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import triangle_count
from tricorn.plans.scratch import materialize
from tricorn.plans.summaries import union_by_name
from tricorn.sources.batches import BatchTable
from tricorn.sources.folders import locate
from tricorn.streaming.job import StreamJob

# An edge has level >= L with probability 2 ** (-L / 16). There are at most 849 levels.
_LEVELS_PER_HALVING = 16

# Sample folders written by this process, which are the only ones it may delete.
_written: set[str] = set()


class BoundedTriangleEstimator(StreamJob):
    """Maintains ``(edge_budget, estimate)`` for a stream of ``(src, dst)`` rows.

    Each edge is hashed to a sampling level. A budget's sample holds all edges at or above the
    lowest level that fits the budget, and its triangle count is scaled by the inverse sampling
    probability. A graph within the budget is counted exactly, and arrival order and duplicates
    have no effect. A restarted job keeps its original budgets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, budgets: Sequence[int], seed: int = 0
    ):
        super().__init__(spark, folder)
        self._first_levels = dict.fromkeys(budgets, 0)
        self._seed = seed
        # Each budget has one metadata row, with null edge columns, that stores its minimum level.
        sample_schema = (
            "edge_budget bigint, u bigint, v bigint, level bigint, lowest bigint"
        )
        self._samples = BatchTable(spark, f"{folder}/samples", sample_schema)
        self._estimates = BatchTable(
            spark, f"{folder}/estimates", "edge_budget bigint, estimate bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        level = F.floor(
            -_LEVELS_PER_HALVING
            * F.log2(1 - deterministic_uniform(self._seed, "u", "v"))
        )
        return filter_ascending_edges(canonicalize_edges(stream)).withColumn(
            "level", level
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._samples.has(batch_id):
            _written.add(self._samples.folder(batch_id))
            self._samples.append(batch_id, self._resampled(batch_df))
        for folder in _written.intersection(self.leftovers()):
            fs, hadoop_path = locate(self.spark, folder)
            fs.delete(hadoop_path, True)
            _written.remove(folder)

        sample_counts = triangle_count(Graph(self.samples(), ["edge_budget"]))
        scaled_count = F.sum("triangles") * F.pow(
            8.0, F.max("lowest") / _LEVELS_PER_HALVING
        )
        estimate = F.zeroifnull(F.floor(scaled_count)).alias("estimate")
        by_budget = union_by_name(self._levels(), sample_counts).groupBy("edge_budget")
        self._estimates.append(batch_id, by_budget.agg(estimate))

    def result(self) -> DataFrame:
        if (last_batch_id := self._estimates.last_batch) >= 0:
            return self._estimates.of(last_batch_id)
        budgets = self.spark.range(1).select(_explode_budget_levels(self._first_levels))
        return budgets.selectExpr("edge_budget", "0L AS estimate")

    def samples(self) -> DataFrame:
        """Return the sampled edges for each budget as ``(edge_budget, u, v, level)``."""
        return self._current().filter("lowest IS NULL").drop("lowest")

    def leftovers(self) -> list[str]:
        """Return the superseded sample folders, one per earlier process. They are safe to delete.

        A sample is deleted as soon as the next is committed, but only by the process that wrote it.
        """
        return [
            self._samples.folder(batch_id) for batch_id in self._samples.batches[:-1]
        ]

    def _current(self) -> DataFrame:
        return self._samples.of(self._samples.last_batch)

    def _levels(self) -> DataFrame:
        return self._current().select("edge_budget", "lowest").dropna()

    def _resampled(self, batch_df: DataFrame) -> DataFrame:
        levels = dict(self._levels().collect()) or dict(self._first_levels)
        incoming = (
            batch_df.select("*", _explode_budget_levels(levels))
            .filter("level >= lowest")
            .drop("lowest")
        )
        candidates = materialize(self.samples().unionByName(incoming).distinct())
        counts = candidates.groupBy("edge_budget", "level").count().collect()
        for budget, min_level in levels.items():
            level_counts = {
                level: n for edge_budget, level, n in counts if edge_budget == budget
            }
            levels[budget] = _find_min_level_within_budget(
                level_counts, budget, min_level
            )
        predicates = [
            f"edge_budget = {budget} AND level >= {level}"
            for budget, level in levels.items()
        ]
        thresholds = self.spark.range(1).select(_explode_budget_levels(levels))
        return union_by_name(candidates.filter(" OR ".join(predicates)), thresholds)


def _explode_budget_levels(levels: Mapping[int, int]) -> Column:
    """Generate one ``(edge_budget, lowest)`` row per budget."""
    values = ", ".join(f"{budget}L, {level}L" for budget, level in levels.items())
    return F.expr(f"stack({len(levels)}, {values}) AS (edge_budget, lowest)")


def _find_min_level_within_budget(
    level_counts: Mapping[int, int], budget: int, min_level: int
) -> int:
    """Return the lowest level >= ``min_level`` with at most ``budget`` edges at or above it."""
    cumulative_count = 0
    for level in sorted(level_counts, reverse=True):
        cumulative_count += level_counts[level]
        if cumulative_count > budget:
            return level + 1
    return min_level
