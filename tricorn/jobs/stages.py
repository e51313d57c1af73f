"""Individual counting stages. Each reads text from ``source`` and writes to the folder ``output``.

A stage parses its source once and releases its intermediate tables. All stages take two options:

``quarantine``
    A folder for malformed lines. If unset, the stage fails on the first one and reports it.
``replace``
    Whether existing output folders may be replaced. By default the stage fails if they exist.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.operators.edges import (
    filter_ascending_edges,
    canonicalize_edges,
    deduplicate_edges,
)
from tricorn.operators.pairs import (
    EDGE_TAG,
    closed_pairs,
    pair_support,
    partial_counts,
    sum_by_key,
    build_tagged_pairs,
)
from tricorn.operators.parsing import (
    BAD,
    RECORD,
    classify_edge_lines,
    classify_keyed_lines,
)
from tricorn.operators.wedges import consecutive_wedges, wedges
from tricorn.plans.counters import observe_metrics
from tricorn.plans.scratch import materialize, store, temporary_tables
from tricorn.sources import formats
from tricorn.sources.folders import prepare_output_folders
from tricorn.sources.lines import read_lines
from tricorn.sources.tables import write_table


@dataclass(frozen=True)
class StageResult:
    """A stage's output as a lazy DataFrame, with the counters collected during the write."""

    rows: DataFrame
    counters: dict[str, int]


@temporary_tables()
def load_edge_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Load raw edges into a Parquet table of ``(file_name, src, dst)``, without deduplication."""
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    raw_edges_df, num_bad_lines = _read_valid_edges(
        spark, source, quarantine, keep=["file_name"]
    )
    written_df = write_table(raw_edges_df.select("file_name", "src", "dst"), output)
    return StageResult(written_df, {"bad_lines": num_bad_lines})


@temporary_tables()
def clean_edges(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Deduplicate undirected edges and write them with the smaller id first, keeping self-loops."""
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    raw_edges_df, num_bad_lines = _read_valid_edges(spark, source, quarantine)
    edges_df, observation = observe_metrics(
        deduplicate_edges(raw_edges_df), loops=F.expr("count_if(u = v)")
    )
    num_edges = formats.write_edge_list(edges_df, output)
    return StageResult(
        formats.read_edge_list(spark, output).selectExpr("src AS u", "dst AS v"),
        {
            "stored_edges": num_edges,
            "self_loops": observation.get["loops"],
            "bad_lines": num_bad_lines,
        },
    )


@temporary_tables()
def store_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    keep_loops: bool = True,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Write the deduplicated edges and their wedges as tagged pairs."""
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    raw_edges_df, num_bad_lines = _read_valid_edges(spark, source, quarantine)
    edges_df = deduplicate_edges(raw_edges_df)
    edges_df = materialize(edges_df if keep_loops else filter_ascending_edges(edges_df))
    return _write_pairs(edges_df, wedges(edges_df), output, num_bad_lines)


@temporary_tables()
def store_consecutive_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Write each edge record and each wedge of consecutive neighbours as a tagged pair.

    Neighbours are ordered by file name, then by line position within the file.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    order_columns = ["file_name", "position"]
    raw_edges_df, num_bad_lines = _read_valid_edges(
        spark, source, quarantine, keep=order_columns
    )
    edges_df = materialize(canonicalize_edges(raw_edges_df, keep=order_columns))
    return _write_pairs(
        edges_df, consecutive_wedges(edges_df, order_columns), output, num_bad_lines
    )


@temporary_tables()
def store_subtotals(
    spark: SparkSession,
    source: str,
    output: str | Mapping[str, str],
    *,
    buckets: int = 1,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Count the closed wedges in tagged pair files and write each bucket's subtotal if positive.

    ``output`` is the folder for the closed wedge counts. It may instead map the measures
    ``triangles`` and ``closed_pairs`` to separate folders, which are written from a single pass
    over the pairs. The result contains the rows of the first folder.
    """
    folders = {"triangles": output} if isinstance(output, str) else output
    prepare_output_folders(
        spark, [*folders.values(), quarantine], replace=replace, source=source
    )
    records_df, num_bad_lines = _read_valid_records(spark, source, quarantine)
    subtotals_df = partial_counts(closed_pairs(pair_support(records_df)), buckets)
    if len(folders) > 1:
        subtotals_df = materialize(subtotals_df)
    for measure, folder in folders.items():
        formats.write_keyed_values(
            subtotals_df.select("key", F.col(measure).alias("value")), folder
        )
    first_folder = next(iter(folders.values()))
    return StageResult(
        formats.read_keyed_values(spark, first_folder), {"bad_lines": num_bad_lines}
    )


def store_totals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> StageResult:
    """Sum the subtotal files by key and write one total per line.

    Keys are omitted from the files but included in the returned ``(key, total)`` rows.
    """
    prepare_output_folders(spark, [output, quarantine], replace=replace, source=source)
    with temporary_tables() as keep:
        records_df, num_bad_lines = _read_valid_records(spark, source, quarantine)
        totals_df = keep(store(sum_by_key(records_df))).rows
    grand_total = formats.write_counts(totals_df, "total", output)
    return StageResult(totals_df, {"total": grand_total, "bad_lines": num_bad_lines})


def _read_valid_edges(
    spark: SparkSession, source: str, quarantine: str | None, keep: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the valid edges from ``source`` and the number of quarantined lines."""
    if quarantine is None:
        return formats.read_edge_list(spark, source), 0
    classified_df = classify_edge_lines(read_lines(spark, source))
    return _quarantine_bad_lines(classified_df, [*keep, "src", "dst"], quarantine)


def _read_valid_records(
    spark: SparkSession, source: str, quarantine: str | None
) -> tuple[DataFrame, int]:
    """Return the valid key-value records from ``source`` and the number of quarantined lines."""
    if quarantine is None:
        return formats.read_keyed_values(spark, source), 0
    classified_df = classify_keyed_lines(read_lines(spark, source))
    return _quarantine_bad_lines(classified_df, ["key", "value"], quarantine)


def _quarantine_bad_lines(
    classified_df: DataFrame, columns: Sequence[str], quarantine: str
) -> tuple[DataFrame, int]:
    """Quarantine malformed lines, and return the valid records and the quarantined line count.

    Parsed lines are materialized once for both outputs, keeping raw text only for malformed lines.
    """
    rejected_col = F.when(F.col("kind") == BAD, F.struct("file_name", "line")).alias(
        "rejected"
    )
    parsed_df = materialize(classified_df.select(*columns, "kind", rejected_col))
    invalid_df = parsed_df.filter(F.col("kind") == BAD).select("rejected.*")
    valid_df = parsed_df.filter(F.col("kind") == RECORD).select(*columns)
    return valid_df, formats.write_quarantine(invalid_df, quarantine)


def _write_pairs(
    edges_df: DataFrame, wedges_df: DataFrame, output: str, num_bad_lines: int
) -> StageResult:
    pairs_df, observation = observe_metrics(
        build_tagged_pairs(edges_df, wedges_df),
        edges=F.count_if(F.col("tag") == EDGE_TAG),
    )
    num_pairs = formats.write_tagged_pairs(pairs_df, output)
    num_edges = observation.get["edges"]
    return StageResult(
        formats.read_keyed_values(edges_df.sparkSession, output),
        {
            "edges": num_edges,
            "wedges": num_pairs - num_edges,
            "bad_lines": num_bad_lines,
        },
    )
