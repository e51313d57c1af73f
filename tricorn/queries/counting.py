"""Global triangle counts from text files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs import counts
from tricorn.operators import baskets
from tricorn.operators.audits import compare_variants
from tricorn.operators.pairs import aggregate_closed_pairs
from tricorn.operators.triangles import count_triangles, graph_size
from tricorn.operators.uploads import count_per_file
from tricorn.operators.wedges import find_closing_edges
from tricorn.plans.scratch import new_scratch_path
from tricorn.plans.summaries import create_counts_row
from tricorn.queries.inputs import (
    EDGE_LINES_CTE,
    FOLLOWER_GRAPH_CTE,
    PAIR_LINES_CTE,
    TOKENS_SQL,
    load_follower_graph,
    integer_sql,
    prepare_job_paths,
    triangles_cte,
)
from tricorn.sources.tables import read_table, write_table

_BASKET_COLUMNS = {"basket": "l_orderkey", "item": "l_partkey", "line": "l_linenumber"}


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned edge list from the edge files and compute the exact triangle count."""
    return create_counts_row(
        spark,
        **counts.count_exact(spark, **prepare_job_paths(spark, data_dir, "edge_lines")),
    )


TRIANGLE_COUNT_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT (SELECT count(*) FROM cleaned) AS stored_edges,
       (SELECT count(*) FROM cleaned WHERE u = v) AS self_loops,
       (SELECT count(*) FROM triangles) AS triangles, bad_lines
FROM bad"""


def triangle_count_keep_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed wedges in the edge files via stored pairs and subtotals, keeping self-loops."""
    paths = prepare_job_paths(spark, data_dir, "edge_lines")
    return create_counts_row(spark, **counts.count_through_pairs(spark, **paths))


TRIANGLE_COUNT_KEEP_LOOPS_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT (SELECT count(*) FROM cleaned) AS edges, (SELECT count(*) FROM wedges) AS wedges,
       (SELECT count(*) FROM closed) AS triangles, bad_lines
FROM bad"""


def count_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed wedges and distinct closed pairs from the stored pair files."""
    paths = prepare_job_paths(spark, data_dir, "pair_lines")
    return create_counts_row(spark, **counts.count_stored_pairs(spark, **paths))


COUNT_FROM_PAIRS_SQL = f"""
WITH {PAIR_LINES_CTE}
SELECT coalesce(sum(wedges), 0)::BIGINT AS triangles, count(*) AS closed_pairs,
       (FROM bad) AS bad_lines
FROM closed"""


def consecutive_closed_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges that connect two consecutive neighbours of a vertex, in edge file order."""
    paths = prepare_job_paths(spark, data_dir, "edge_lines", by_file=True)
    return create_counts_row(spark, **counts.count_consecutive(spark, **paths))


CONSECUTIVE_CLOSED_PAIR_COUNT_SQL = f"""
WITH {EDGE_LINES_CTE},
steps AS (
  SELECT least(previous, v) AS u, greatest(previous, v) AS v
  FROM (SELECT v, lag(v) OVER (PARTITION BY u ORDER BY file_name, byte_offset) AS previous
        FROM listed)
  WHERE previous <> v)
SELECT (SELECT count(*) FROM listed) AS edge_records, (SELECT count(*) FROM steps) AS wedges,
       (SELECT count(*) FROM cleaned SEMI JOIN steps USING (u, v)) AS closed_pairs, bad_lines
FROM bad"""


def strict_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per uploaded edge list. An invalid number fails only its own file."""
    results = count_per_file(read_table(spark, data_dir, "graph_files"))
    return write_table(results, new_scratch_path(spark, "counts-per-file"))


STRICT_COUNT_PER_FILE_SQL = rf"""
WITH lines AS (
  SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT file_name, regexp_split_to_array(content, '\r\n|\n|\r') AS parts FROM graph_files)),
parsed AS (
  SELECT *, {integer_sql("t[1]")} AS src, {integer_sql("t[2]")} AS dst
  FROM (SELECT *, {TOKENS_SQL} AS t FROM lines) WHERE len(t) = 2),
failures AS (
  SELECT file_name, min(number) AS bad_line_number
  FROM parsed WHERE src IS NULL OR dst IS NULL GROUP BY file_name),
edges AS (SELECT DISTINCT file_name, least(src, dst) AS u, greatest(src, dst) AS v FROM parsed),
closed AS (
  SELECT x.file_name, count(*) FILTER (x.u < x.v) AS proper, count(*) AS with_loops
  FROM edges x JOIN edges y ON y.file_name = x.file_name AND y.u = x.u AND x.v < y.v
  SEMI JOIN edges z ON z.file_name = x.file_name AND z.u = x.v AND z.v = y.v
  GROUP BY x.file_name)
SELECT file_name, if(content IS NULL OR bad_line_number IS NOT NULL, 'failed', 'ok') AS status,
       bad_line_number, if(status = 'ok', coalesce(proper, 0), NULL) AS triangles,
       if(status = 'ok', coalesce(with_loops, 0), NULL) AS triangles_keep_loops
FROM graph_files LEFT JOIN failures USING (file_name) LEFT JOIN closed USING (file_name)"""


def triangle_count_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of the follower table."""
    return count_triangles(read_table(spark, data_dir, "follow_edges"), "src", "dst")


TRIANGLE_COUNT_FROM_TABLE_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT (SELECT count(*) FROM degrees) AS vertices, (SELECT count(*) FROM edges) AS edges,
       count(*) AS triangles
FROM triangles"""


def closed_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct follower edges that close at least one wedge."""
    return aggregate_closed_pairs(
        find_closing_edges(load_follower_graph(spark, data_dir))
    ).select("closed_pairs")


CLOSED_PAIR_COUNT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT count(DISTINCT (b, c)) AS closed_pairs FROM triangles"""


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four counting variants on the follower table."""
    return compare_variants(
        read_table(spark, data_dir, "follow_edges"), order=["followed_at"]
    )


VARIANT_COMPARISON_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
steps AS (
  SELECT least(previous, v) AS u, greatest(previous, v) AS v
  FROM (SELECT v, lag(v) OVER (PARTITION BY u ORDER BY followed_at NULLS FIRST, v) AS previous
        FROM listed)
  WHERE previous <> v)
SELECT count(*) AS triangles,
       count(*) + (SELECT count(*) FROM edges WHERE u IN (SELECT u FROM listed WHERE u = v))
         AS triangles_keep_loops,
       count(DISTINCT (b, c)) AS closed_pairs,
       (SELECT count(*) FROM edges SEMI JOIN steps USING (u, v)) AS consecutive_closed_pairs
FROM triangles"""


def copurchase_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-purchase triangles: triples of parts in which every pair was ordered together."""
    line_items = read_table(spark, data_dir, "lineitem")
    return graph_size(baskets.build_copurchase_graph(line_items, **_BASKET_COLUMNS))


_COPURCHASE_CTE = f"""
edges AS (
  SELECT x.l_partkey AS u, y.l_partkey AS v, count(DISTINCT l_orderkey) AS weight
  FROM lineitem x JOIN lineitem y USING (l_orderkey)
  WHERE x.l_partkey < y.l_partkey AND x.l_linenumber <> y.l_linenumber GROUP BY ALL),
{triangles_cte("triangles", "edges")}"""

COPURCHASE_TRIANGLE_COUNT_SQL = f"""
WITH {_COPURCHASE_CTE}
SELECT (SELECT count(*) FROM (SELECT u FROM edges UNION SELECT v FROM edges)) AS vertices,
       (SELECT count(*) FROM edges) AS edges, count(*) AS triangles
FROM triangles"""


def heaviest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 triangles of parts, ranked by total pairwise co-purchase count."""
    line_items = read_table(spark, data_dir, "lineitem")
    graph = baskets.build_copurchase_graph(line_items, **_BASKET_COLUMNS, weighted=True)
    return baskets.top_triangles_by_weight(graph, limit=100)


HEAVIEST_TRIANGLES_SQL = f"""
WITH {_COPURCHASE_CTE},
weighed AS (
  SELECT a, b, c, sum(weight)::BIGINT AS total_weight, min(weight) AS min_weight
  FROM (SELECT *, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles)
  JOIN edges USING (u, v) GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY total_weight DESC, a, b, c))::INTEGER AS place, *
FROM weighed QUALIFY place <= 100"""
