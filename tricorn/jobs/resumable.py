"""A resumable four-stage pipeline for exact triangle counting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.jobs import stages
from tricorn.plans.summaries import union_by_name
from tricorn.sources.folders import prepare_output_folders, is_write_complete
from tricorn.sources.formats import read_counts, read_keyed_values

STAGES = ("edges", "pairs", "subtotals", "result")


def run_stages(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    stop_after: str = "result",
) -> tuple[str, ...]:
    """Run the incomplete stages and return the names of the reused ones.

    Each stage writes to a subfolder of ``output``, which must be used for only one ``source``. A
    stage is reused only if it and all upstream stages are complete. The first incomplete folder and
    all downstream ones are moved aside up front, so that a later restart cannot read stale output.
    """
    edges_path, pairs_path, subtotals_path, result_path = folders = [
        f"{output}/{stage}" for stage in STAGES
    ]
    steps = [
        lambda: stages.clean_edges(
            spark, source, edges_path, quarantine=quarantine, replace=True
        ),
        lambda: stages.store_pairs(spark, edges_path, pairs_path, keep_loops=False),
        lambda: stages.store_subtotals(spark, pairs_path, subtotals_path),
        lambda: stages.store_totals(spark, subtotals_path, result_path),
    ]
    last_index = STAGES.index(stop_after)
    num_completed = 0
    while num_completed < len(STAGES) and is_write_complete(
        spark, folders[num_completed]
    ):
        num_completed += 1
    prepare_output_folders(spark, folders[num_completed:], replace=True, source=source)
    for step in steps[num_completed : last_index + 1]:
        step()
    return STAGES[:num_completed]


def build_stage_report(
    spark: SparkSession, output: str, reused_stages: Collection[str] = ()
) -> DataFrame:
    """Build a ``(stage, amount, reused)`` report from the output files of a completed run.

    ``amount`` is the line count for edges and pairs, and the sum of the counts for later stages.
    """
    stage_dfs = {
        "edges": spark.read.text(f"{output}/edges").selectExpr("1 AS value"),
        "pairs": spark.read.text(f"{output}/pairs").selectExpr("1 AS value"),
        "subtotals": read_keyed_values(spark, f"{output}/subtotals"),
        "result": read_counts(spark, f"{output}/result"),
    }
    summary_dfs = [
        stage_dfs[stage].select(
            F.lit(stage).alias("stage"),
            total("value").alias("amount"),
            F.lit(stage in reused_stages).alias("reused"),
        )
        for stage in STAGES
    ]
    return union_by_name(*summary_dfs)
