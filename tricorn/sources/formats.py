"""Readers and writers for the four line-based text formats.

=============  ================  ======================================
edge list      ``u<TAB>v``       any whitespace is accepted on input
tagged pairs   ``u,v<TAB>tag``   tag 0 marks an edge, tag 1 a wedge
keyed values   ``key<TAB>n``     subtotals; also parses tagged pairs
counts         ``n``             one integer per line
=============  ================  ======================================

Readers fail on malformed lines unless ``strict`` is false. Writers fail if the folder exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.functions.text import format_pair_key, escape_leading_bom, format_tsv_line
from tricorn.operators.parsing import parse_edges, parse_keyed_values
from tricorn.plans.counters import observe_metrics
from tricorn.sources.folders import SUCCESS_MARKER_OPTION
from tricorn.sources.lines import read_lines


def read_edge_list(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read an edge list as ``(file_name, position, src, dst)``, without normalizing edges."""
    return parse_edges(read_lines(spark, path), strict=strict)


def read_keyed_values(
    spark: SparkSession, path: str, *, strict: bool = True
) -> DataFrame:
    """Read tagged pairs or subtotals as ``(key, value)``. Keys remain strings."""
    return parse_keyed_values(read_lines(spark, path), strict=strict).select(
        "key", "value"
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read one integer per line into a ``value`` column."""
    return spark.read.text(path).select(F.col("value").cast("bigint"))


def write_edge_list(edges: DataFrame, folder: str) -> int:
    """Write ``(u, v)`` rows as an edge list and return the row count."""
    return _write_lines(edges, format_tsv_line("u", "v"), folder)


def write_tagged_pairs(pairs: DataFrame, folder: str) -> int:
    """Write ``(u, v, tag)`` rows as tagged pairs and return the row count."""
    return _write_lines(
        pairs, format_tsv_line(format_pair_key("u", "v"), "tag"), folder
    )


def write_keyed_values(records: DataFrame, folder: str) -> int:
    """Write ``(key, value)`` rows as keyed values and return the row count."""
    return _write_lines(
        records, escape_leading_bom(format_tsv_line("key", "value")), folder
    )


def write_counts(counts: DataFrame, column: str, folder: str) -> int:
    """Write the non-null values of ``column``, one per line, and return their sum."""
    count = F.col(column)
    non_null, observation = observe_metrics(
        counts.dropna(subset=column), sum=total(count.cast("decimal(38, 0)"))
    )
    _write_lines(non_null, count.cast("string"), folder)
    return int(observation.get["sum"])


def write_quarantine(rejected: DataFrame, folder: str) -> int:
    """Write malformed lines to a ``(file_name, line)`` Parquet table and return the row count."""
    lines, observation = observe_metrics(rejected.select("file_name", "line"))
    lines.write.option(SUCCESS_MARKER_OPTION, True).parquet(folder)
    return observation.get["rows"]


def _write_lines(df: DataFrame, line: Column, folder: str) -> int:
    lines, observation = observe_metrics(df.select(line.alias("line")))
    lines.write.option(SUCCESS_MARKER_OPTION, True).text(folder)
    return observation.get["rows"]
