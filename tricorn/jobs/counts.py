"""End-to-end counting jobs that read text files and write a final count.

Each job writes its stages to subfolders of ``output`` and returns its counters. A count of 0 is
written as an empty result. A failed stage raises, so downstream stages never start. See
``tricorn.jobs.stages`` for the ``quarantine`` and ``replace`` options.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tricorn.jobs import stages
from tricorn.operators.edges import filter_ascending_edges
from tricorn.operators.graph import Graph
from tricorn.operators.pairs import sum_by_key
from tricorn.operators.triangles import triangle_count
from tricorn.plans.scratch import temporary_tables
from tricorn.sources.folders import prepare_output_folders
from tricorn.sources.formats import read_keyed_values, write_counts


def count_exact(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> dict[str, int]:
    """Deduplicate an edge list into ``edges`` and write its triangle count to ``result``.

    Wedges are generated in degree order and never stored, so this job suits large or skewed graphs.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    edges_result = stages.clean_edges(
        spark, source, f"{output}/edges", quarantine=quarantine
    )
    with temporary_tables():
        count_df = triangle_count(
            Graph(filter_ascending_edges(edges_result.rows))
        ).filter("triangles > 0")
        num_triangles = write_counts(count_df, "triangles", f"{output}/result")
    return {
        "stored_edges": edges_result.counters["stored_edges"],
        "self_loops": edges_result.counters["self_loops"],
        "triangles": num_triangles,
        "bad_lines": edges_result.counters["bad_lines"],
    }


def count_through_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> dict[str, int]:
    """Count closed wedges, writing the ``pairs``, ``subtotals`` and ``result`` stages.

    Self-loops are kept: each inflates the count by its vertex's number of higher-id neighbours.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    pairs_result = stages.store_pairs(
        spark, source, f"{output}/pairs", quarantine=quarantine
    )
    stages.store_subtotals(spark, f"{output}/pairs", f"{output}/subtotals")
    return {
        "edges": pairs_result.counters["edges"],
        "wedges": pairs_result.counters["wedges"],
        "triangles": _write_final_count(spark, output),
        "bad_lines": pairs_result.counters["bad_lines"],
    }


def count_consecutive(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> dict[str, int]:
    """Count the edges between consecutive neighbours via the ``pairs`` and ``subtotals`` stages.

    The pair files grow only linearly with the input. The result depends on line order and is
    not a triangle count; without self-loops it is a lower bound on that count.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    pairs_result = stages.store_consecutive_pairs(
        spark, source, f"{output}/pairs", quarantine=quarantine
    )
    stages.store_subtotals(
        spark, f"{output}/pairs", {"closed_pairs": f"{output}/subtotals"}
    )
    return {
        "edge_records": pairs_result.counters["edges"],
        "wedges": pairs_result.counters["wedges"],
        "closed_pairs": _write_final_count(spark, output),
        "bad_lines": pairs_result.counters["bad_lines"],
    }


def count_stored_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> dict[str, int]:
    """Compute final counts from existing tagged pair files without modifying them.

    ``triangles`` counts closed wedges and ``closed_pairs`` counts their distinct endpoint pairs.
    Each measure is written to a subfolder of that name, containing ``subtotals`` and ``result``.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    measures = ("triangles", "closed_pairs")
    folders = {measure: f"{output}/{measure}/subtotals" for measure in measures}
    subtotals_result = stages.store_subtotals(
        spark, source, folders, quarantine=quarantine
    )
    counts = {
        measure: _write_final_count(spark, f"{output}/{measure}")
        for measure in measures
    }
    return {**counts, **subtotals_result.counters}


def _write_final_count(spark: SparkSession, folder: str) -> int:
    totals_df = sum_by_key(read_keyed_values(spark, f"{folder}/subtotals"))
    return write_counts(totals_df, "total", f"{folder}/result")
