"""Queries for individual triangle counting stages, their file formats and file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.functions.text import parse_pair_key
from tricorn.jobs import stages
from tricorn.operators import audits, pairs
from tricorn.operators.parsing import parse_keyed_values
from tricorn.operators.triangles import count_triangles
from tricorn.plans.scratch import new_scratch_path
from tricorn.queries.inputs import (
    EDGE_LINES_CTE,
    PAIR_LINES_CTE,
    integer_sql,
    prepare_job_paths,
    keyed_lines_cte,
    load_valid_edges,
    load_pair_records,
    export_text_folder,
)
from tricorn.sources import formats
from tricorn.sources.tables import read_table, write_table


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge files into a typed table, preserving direction, duplicates and self-loops."""
    paths = prepare_job_paths(spark, data_dir, "edge_lines", by_file=True)
    return stages.load_edge_table(spark, **paths).rows


READ_EDGE_LIST_SQL = f"WITH {EDGE_LINES_CTE} SELECT file_name, src, dst FROM listed"


def write_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated, undirected edge list from the edge files, and read it back."""
    return stages.clean_edges(
        spark, **prepare_job_paths(spark, data_dir, "edge_lines")
    ).rows


WRITE_EDGE_LIST_SQL = f"WITH {EDGE_LINES_CTE} SELECT u, v FROM cleaned"


def write_tagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge files' edges and wedges as tagged pairs, and count records by pair and tag."""
    stored_pairs = stages.store_pairs(
        spark, **prepare_job_paths(spark, data_dir, "edge_lines")
    ).rows
    u, v = parse_pair_key("key")
    return (
        stored_pairs.groupBy("key", F.col("value").alias("tag"))
        .agg(F.count("*").alias("records"))
        .select(u.alias("u"), v.alias("v"), "tag", "records")
    )


WRITE_TAGGED_PAIRS_SQL = f"""
WITH {EDGE_LINES_CTE} SELECT u, v, tag, count(*) AS records FROM tagged GROUP BY ALL"""


def partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the closed wedges in the pair files and write the subtotals in 16 buckets."""
    paths = prepare_job_paths(spark, data_dir, "pair_lines")
    return stages.store_subtotals(spark, **paths, buckets=16).rows


PARTIAL_COUNTS_SQL = f"""
WITH {PAIR_LINES_CTE},
firsts AS (
  SELECT wedges, if(contains(key, ','), {integer_sql("split_part(key, ',', 1)")}, NULL) AS id
  FROM closed)
SELECT coalesce((id % 16 + 16) % 16, 0)::VARCHAR AS key, sum(wedges)::BIGINT AS value
FROM firsts GROUP BY ALL"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the subtotals by key and write the totals without their keys."""
    return stages.store_totals(
        spark, **prepare_job_paths(spark, data_dir, "subtotal_lines")
    ).rows


SUM_BY_KEY_SQL = f"""
WITH {keyed_lines_cte("subtotal_lines")}
SELECT key, try_cast(sum(value) AS BIGINT) AS total FROM records GROUP BY key"""


def read_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subtotal files as ``(key, value)`` records, dropping invalid lines."""
    input_dir = export_text_folder(spark, data_dir, "subtotal_lines")
    return formats.read_keyed_values(spark, input_dir, strict=False)


READ_KEYED_VALUES_SQL = (
    f"WITH {keyed_lines_cte('subtotal_lines')} SELECT key, value FROM records"
)


def write_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid subtotal records as key-value text, and read them back in strict mode."""
    output_dir = new_scratch_path(spark, "subtotals")
    records = parse_keyed_values(
        read_table(spark, data_dir, "subtotal_lines"), strict=False
    )
    formats.write_keyed_values(records, output_dir)
    return formats.read_keyed_values(spark, output_dir)


WRITE_KEYED_VALUES_SQL = READ_KEYED_VALUES_SQL


def write_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the ``edge_lines`` triangle count (self-loops kept, no pair files)."""
    output_dir = new_scratch_path(spark, "result")
    triangle_count = count_triangles(load_valid_edges(spark, data_dir), keep_loops=True)
    formats.write_counts(
        triangle_count.filter("triangles > 0"), "triangles", output_dir
    )
    return formats.read_counts(spark, output_dir).agg(total("value").alias("triangles"))


WRITE_COUNT_SQL = f"WITH {EDGE_LINES_CTE} SELECT count(*) AS triangles FROM closed"


def stage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record, key and byte counts for each stage of the pair-file counting pipeline."""
    report = audits.stage_counters(read_table(spark, data_dir, "edge_lines"))
    return write_table(report, new_scratch_path(spark, "stage-counters"))


STAGE_COUNTERS_SQL = f"""
WITH {EDGE_LINES_CTE},
result AS (SELECT length(count(*)::VARCHAR) AS digits FROM closed HAVING count(*) > 0)
SELECT 1 AS stage, (SELECT count(*) FROM edge_lines) AS input_records,
       (SELECT count(DISTINCT u) FROM cleaned) AS input_keys, count(*) AS output_records,
       coalesce(sum(length(u || ',' || v) + 3), 0)::BIGINT AS output_bytes
FROM tagged
UNION ALL
SELECT 2, (SELECT count(*) FROM tagged), (SELECT count(DISTINCT (u, v)) FROM tagged), count(*),
       coalesce(max(digits) + 3, 0)
FROM result
UNION ALL
SELECT 3, count(*), count(*), count(*), coalesce(max(digits) + 1, 0) FROM result"""


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each edge file's valid lines, silently skipped lines and lines that would fail a job."""
    return audits.validate_edge_files(read_table(spark, data_dir, "edge_lines"))


VALIDATE_EDGE_FILES_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_edge) AS edge_count,
       count(*) FILTER (is_edge AND src = dst) AS self_loops,
       count(*) FILTER (tokens = 0) AS blank_lines,
       count(*) FILTER (tokens NOT IN (0, 2)) AS other_skipped,
       count(*) FILTER (is_bad) AS bad_lines, min(byte_offset) FILTER (is_bad) AS first_bad_offset,
       arg_min(line, byte_offset) FILTER (is_bad) AS first_bad_line, NOT bool_or(is_bad) AS passes
FROM parsed GROUP BY file_name"""


def reconcile_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose stored wedge count differs from the count derived from the stored edges."""
    return audits.reconcile_pairs(load_pair_records(spark, data_dir))


RECONCILE_STORED_PAIRS_SQL = f"""
WITH {PAIR_LINES_CTE},
stored AS (
  SELECT * FROM (SELECT *, {integer_sql("split_part(key, ',', 1)")} AS u,
                        {integer_sql("split_part(key, ',', 2)")} AS v FROM support)
  WHERE u <= v AND key = u || ',' || v),
expected AS (
  SELECT x.v AS u, y.v AS v, count(*) AS due
  FROM stored x JOIN stored y ON x.u = y.u AND x.v < y.v
  WHERE x.has_edge AND y.has_edge GROUP BY ALL)
SELECT u, v, coalesce(wedges, 0) AS stored_wedges, coalesce(due, 0) AS expected_wedges
FROM stored FULL JOIN expected USING (u, v) WHERE stored_wedges <> expected_wedges"""


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pair files: records, distinct pairs, unexpected tags and max records per key."""
    return audits.pair_profile(read_table(spark, data_dir, "pair_lines"))


PAIR_PROFILE_SQL = f"""
WITH {PAIR_LINES_CTE}
SELECT count(*) AS records, count(DISTINCT key) AS pairs,
       count(*) FILTER (value = 0) AS edge_records,
       count(*) FILTER (value NOT IN (0, 1)) AS odd_tags,
       coalesce(max(on_key), 0) AS max_key_records, (FROM bad) AS bad_lines
FROM (SELECT *, count(*) OVER (PARTITION BY key) AS on_key FROM records)"""


def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored pair's wedge count and whether the pair is an edge."""
    return pairs.pair_support(load_pair_records(spark, data_dir)).withColumnRenamed(
        "key", "pair"
    )


PAIR_SUPPORT_SQL = (
    f"WITH {PAIR_LINES_CTE} SELECT key AS pair, has_edge, wedges FROM support"
)
