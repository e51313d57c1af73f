"""Row-level triangle counting queries: edges, adjacency lists, wedges and closed wedges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.jobs.derived_graphs import write_relabelled_graph
from tricorn.operators import edges as edge_ops
from tricorn.operators import pairs, relabelling
from tricorn.operators import wedges as wedge_ops
from tricorn.plans.scratch import materialize, new_scratch_path
from tricorn.queries.inputs import (
    EDGE_LINES_CTE,
    FOLLOWER_GRAPH_CTE,
    load_follower_graph,
    load_valid_edges,
)
from tricorn.sources.tables import read_table, write_table


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into edges, each with its source file name and byte offset."""
    return load_valid_edges(spark, data_dir)


PARSE_EDGES_SQL = (
    f"WITH {EDGE_LINES_CTE} SELECT file_name, byte_offset, src, dst FROM listed"
)


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize follow edges to put the smaller id first, keeping duplicates and self-loops."""
    return edge_ops.canonicalize_edges(read_table(spark, data_dir, "follow_edges"))


CANONICAL_EDGES_SQL = f"WITH {FOLLOWER_GRAPH_CTE} SELECT u, v FROM listed"


def ascending_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter parsed edges to those with ``src < dst``, without canonicalizing them first."""
    edges = load_valid_edges(spark, data_dir).selectExpr("src AS u", "dst AS v")
    return edge_ops.filter_ascending_edges(edges)


ASCENDING_EDGES_SQL = f"WITH {EDGE_LINES_CTE} SELECT u, v FROM listed WHERE src < dst"


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate follows by undirected edge: row count, mutual flag and earliest follow time."""
    return edge_ops.aggregate_follows_by_edge(
        read_table(spark, data_dir, "follow_edges")
    )


DISTINCT_EDGES_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT u, v, count(*) AS row_count, count(DISTINCT src) = 2 AS mutual,
       min(followed_at) AS first_followed_at
FROM listed GROUP BY u, v"""


def forward_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's forward neighbours with their page number, at 4,096 per page."""
    edges = materialize(
        edge_ops.deduplicate_edges(read_table(spark, data_dir, "follow_edges"))
    )
    pages = edge_ops.forward_adjacency(edges, page_size=4096)
    return pages.selectExpr("u", "page", "explode(neighbors) AS neighbor")


FORWARD_ADJACENCY_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT u, (row_number() OVER (PARTITION BY u ORDER BY v) - 1) // 4096 AS page, v AS neighbor
FROM (SELECT DISTINCT u, v FROM listed)"""


def sorted_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's sorted forward adjacency list from ``edge_lines``."""
    return edge_ops.sorted_adjacency(_load_distinct_edges(spark, data_dir))


SORTED_ADJACENCY_SQL = f"""
WITH {EDGE_LINES_CTE}
SELECT u, count(*) AS forward_degree, string_agg(v, ',' ORDER BY v) AS neighbors
FROM cleaned GROUP BY u"""


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all wedges (candidate triangles) in ``edge_lines``, both open and closed."""
    return wedge_ops.wedges(_load_distinct_edges(spark, data_dir))


WEDGES_SQL = f"WITH {EDGE_LINES_CTE} SELECT apex, u, v FROM wedges"


def tagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the edges (tag 0) and wedges (tag 1) from ``edge_lines`` into one typed table."""
    edges = _load_distinct_edges(spark, data_dir)
    return pairs.build_tagged_pairs(edges, wedge_ops.wedges(edges))


TAGGED_PAIRS_SQL = f"WITH {EDGE_LINES_CTE} SELECT u, v, tag FROM tagged"


def consecutive_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wedges from each account's consecutive forward neighbours, ordered by follow time."""
    follows = read_table(spark, data_dir, "follow_edges")
    order_cols = ["followed_at"]
    return wedge_ops.consecutive_wedges(
        edge_ops.canonicalize_edges(follows, keep=order_cols), order_cols
    )


CONSECUTIVE_WEDGES_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT apex, least(previous, latest) AS u, greatest(previous, latest) AS v
FROM (SELECT u AS apex, v AS latest,
             lag(v) OVER (PARTITION BY u ORDER BY followed_at NULLS FIRST, v) AS previous
      FROM listed)
WHERE previous <> latest"""


def closed_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one row per triangle in the follower graph."""
    triangles = wedge_ops.find_closed_wedges(load_follower_graph(spark, data_dir))
    return write_table(triangles, new_scratch_path(spark, "triangles"))


CLOSED_WEDGES_SQL = (
    f"WITH {FOLLOWER_GRAPH_CTE} SELECT a AS apex, b AS u, c AS v FROM triangles"
)


def closed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the follower edges that close a wedge, with the number of wedges each closes."""
    return wedge_ops.find_closing_edges(load_follower_graph(spark, data_dir))


CLOSED_PAIRS_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE} SELECT b AS u, c AS v, count(*) AS wedges FROM triangles GROUP BY ALL"""


def wedge_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the follower graph's wedge counts under id ordering and degree ordering."""
    return relabelling.forecast_wedge_load(load_follower_graph(spark, data_dir))


_RELABELLED_CTE = f"""{FOLLOWER_GRAPH_CTE},
ids AS (SELECT vertex, row_number() OVER (ORDER BY degree, vertex) - 1 AS id FROM degrees),
relabelled AS (
  SELECT x.id AS u, y.id AS v, x.vertex AS old_u, y.vertex AS old_v
  FROM links JOIN ids x USING (vertex) JOIN ids y ON y.vertex = neighbor WHERE x.id < y.id)"""

WEDGE_LOAD_FORECAST_SQL = f"""
WITH {_RELABELLED_CTE},
later AS (
  SELECT 'id' AS ordering, vertex, count(v) AS d
  FROM degrees LEFT JOIN edges ON u = vertex GROUP BY vertex
  UNION ALL
  SELECT 'degree', vertex, count(v)
  FROM degrees LEFT JOIN relabelled ON old_u = vertex GROUP BY vertex),
loads AS (SELECT ordering, vertex, d * (d - 1) // 2 AS n FROM later)
SELECT ordering, coalesce(sum(n), 0)::BIGINT AS wedges,
       coalesce(sum(n), 0)::BIGINT + (SELECT count(*) FROM edges) AS pair_records,
       first(vertex ORDER BY n DESC, vertex) AS heaviest_vertex,
       coalesce(max(n), 0) AS heaviest_wedges
FROM (VALUES ('id'), ('degree')) AS orderings(ordering) LEFT JOIN loads USING (ordering)
GROUP BY ordering"""


def relabel_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous account ids by ascending degree and write the id mapping and new edges."""
    return write_relabelled_graph(
        load_follower_graph(spark, data_dir), new_scratch_path(spark, "relabelled")
    )


RELABEL_BY_DEGREE_SQL = f"WITH {_RELABELLED_CTE} SELECT * FROM relabelled"


def _load_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(edge_ops.deduplicate_edges(load_valid_edges(spark, data_dir)))
