"""Spark input loaders for the queries, and their DuckDB SQL equivalents.

The SQL constants here are common table expressions (CTEs). Each query module combines them into
reference SQL, which the tests run to verify the Spark results independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.operators.graph import Graph
from tricorn.operators.parsing import parse_edges, parse_keyed_values
from tricorn.plans.scratch import new_scratch_path
from tricorn.sources.lines import export_lines, restore_files
from tricorn.sources.tables import read_table


def load_follower_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load ``follow_edges`` as a simple undirected graph."""
    return Graph.from_rows(read_table(spark, data_dir, "follow_edges"))


def load_valid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``edge_lines`` into edges, dropping invalid lines."""
    return parse_edges(read_table(spark, data_dir, "edge_lines"), strict=False)


def load_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``pair_lines`` into key-value records, dropping invalid lines."""
    return parse_keyed_values(read_table(spark, data_dir, "pair_lines"), strict=False)


def export_text_folder(
    spark: SparkSession, data_dir: str, table: str, *, by_file: bool = False
) -> str:
    """Export a table of lines to a text folder; ``by_file`` preserves file names and line order."""
    output_dir = new_scratch_path(spark, table)
    export_fn = restore_files if by_file else export_lines
    export_fn(read_table(spark, data_dir, table), output_dir)
    return output_dir


def prepare_job_paths(
    spark: SparkSession, data_dir: str, table: str, *, by_file: bool = False
) -> dict[str, str]:
    """Export ``table`` as text and return a job's ``source``, ``output`` and ``quarantine`` paths."""
    return {
        "source": export_text_folder(spark, data_dir, table, by_file=by_file),
        "output": new_scratch_path(spark, "output"),
        "quarantine": new_scratch_path(spark, "quarantine"),
    }


def integer_sql(token: str) -> str:
    """Build a SQL expression that parses a token as a 64-bit integer, or null if invalid."""
    return f"if(regexp_full_match({token}, '[+-]?[0-9]+'), try_cast({token} AS BIGINT), NULL)"


def keyed_lines_cte(table: str) -> str:
    """Build CTEs for a table of key-value lines: ``parsed`` (non-blank) and ``records`` (valid)."""
    return f"""
parsed AS (
  SELECT t[1] AS key, {integer_sql("t[2]")} AS value
  FROM (SELECT {TOKENS_SQL} AS t FROM {table}) WHERE len(t) > 0),
records AS (SELECT * FROM parsed WHERE value IS NOT NULL),
bad AS (SELECT count(*) AS bad_lines FROM parsed WHERE value IS NULL)"""


def triangles_cte(cte_name: str, edges_table: str) -> str:
    """Build a CTE of triangles ``a < b < c`` from distinct edges ``u < v``, using degree ordering."""
    return f"""
{cte_name} AS (
  WITH arcs AS (SELECT unnest([u, v]) AS s, unnest([v, u]) AS t FROM {edges_table}),
  sizes AS (SELECT s AS id, count(*) AS n FROM arcs GROUP BY s),
  rising AS (
    SELECT s, t FROM arcs JOIN sizes p ON p.id = s JOIN sizes q ON q.id = t
    WHERE (p.n, s) < (q.n, t))
  SELECT ids[1] AS a, ids[2] AS b, ids[3] AS c
  FROM (SELECT list_sort([x.s, x.t, y.t]) AS ids
        FROM rising x JOIN rising y ON y.s = x.t SEMI JOIN rising z ON z.s = x.s AND z.t = y.t))"""


TOKENS_SQL = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

EDGE_LINES_CTE = f"""
parsed AS (
  SELECT *, len(t) AS tokens, {integer_sql("t[1]")} AS src, {integer_sql("t[2]")} AS dst,
         tokens = 2 AND src IS NOT NULL AND dst IS NOT NULL AS is_edge,
         tokens = 2 AND NOT is_edge AS is_bad
  FROM (SELECT *, {TOKENS_SQL} AS t FROM edge_lines)),
bad AS (SELECT count(*) AS bad_lines FROM parsed WHERE is_bad),
listed AS (SELECT *, least(src, dst) AS u, greatest(src, dst) AS v FROM parsed WHERE is_edge),
cleaned AS (SELECT DISTINCT u, v FROM listed),
edges AS (SELECT * FROM cleaned WHERE u < v),
wedges AS (
  SELECT x.u AS apex, x.v AS u, y.v AS v FROM cleaned x JOIN cleaned y ON x.u = y.u AND x.v < y.v),
tagged AS (SELECT u, v, 0::BIGINT AS tag FROM cleaned UNION ALL SELECT u, v, 1 FROM wedges),
closed AS (SELECT * FROM wedges SEMI JOIN cleaned USING (u, v)),
{triangles_cte("triangles", "edges")}"""

PAIR_LINES_CTE = f"""{keyed_lines_cte("pair_lines")},
support AS (
  SELECT key, bool_or(value = 0) AS has_edge, count(*) FILTER (value <> 0) AS wedges
  FROM records GROUP BY key),
closed AS (SELECT key, wedges FROM support WHERE has_edge AND wedges > 0)"""

FOLLOWER_GRAPH_CTE = f"""
listed AS (
  SELECT *, least(src, dst) AS u, greatest(src, dst) AS v
  FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
follows AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
edges AS (SELECT u, v, min(followed_at) AS since FROM listed WHERE u < v GROUP BY u, v),
links AS (SELECT u AS vertex, v AS neighbor FROM edges UNION ALL SELECT v, u FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM links GROUP BY vertex),
{triangles_cte("triangles", "edges")},
vertices AS (
  SELECT vertex, degree, coalesce(n, 0) AS triangles,
         if(degree > 1, coalesce(n, 0) / (degree * (degree - 1) / 2), 0) AS clustering
  FROM degrees LEFT JOIN (
    SELECT vertex, count(*) AS n
    FROM (SELECT unnest([a, b, c]) AS vertex FROM triangles) GROUP BY vertex) USING (vertex)),
supports AS (
  SELECT u, v, coalesce(n, 0) AS support
  FROM edges LEFT JOIN (
    SELECT u, v, count(*) AS n
    FROM (SELECT unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles)
    GROUP BY u, v) USING (u, v))"""
