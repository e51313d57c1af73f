"""Streaming queries. Each replays a full table in three batches, restarting before each batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tricorn.queries.changing import FOLLOW_LOG_CTE
from tricorn.queries.inputs import EDGE_LINES_CTE, FOLLOWER_GRAPH_CTE, PAIR_LINES_CTE
from tricorn.sources.tables import read_table
from tricorn.streaming.bounded import BoundedTriangleEstimator
from tricorn.streaming.bursts import BurstAlerts
from tricorn.streaming.growing import DailyFollowTriangles, RunningTriangleCount
from tricorn.streaming.lines import ClosedPairStream, EdgeIngest
from tricorn.streaming.live import LiveVertexTriangles
from tricorn.streaming.replay import split_by_hash, split_by_time, replay


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw edge lines into a table of distinct undirected edges."""
    return replay(EdgeIngest, split_by_hash(read_table(spark, data_dir, "edge_lines")))


STREAM_EDGE_INGEST_SQL = f"""
WITH {EDGE_LINES_CTE} SELECT u, v, count(*) AS occurrences FROM listed GROUP BY u, v"""


def stream_closed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count closed wedges per pair from a stream of pair lines."""
    return replay(
        ClosedPairStream, split_by_hash(read_table(spark, data_dir, "pair_lines"))
    )


STREAM_CLOSED_PAIRS_SQL = (
    f"WITH {PAIR_LINES_CTE} SELECT key AS pair, wedges FROM closed"
)


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact running triangle count over a stream of follows."""
    return replay(
        RunningTriangleCount, split_by_hash(read_table(spark, data_dir, "follow_edges"))
    )


STREAM_TRIANGLE_COUNT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS triangles FROM triangles"""


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a follow stream's triangle count from samples of up to 20,000 and 2,000,000 edges."""
    job_factory = partial(BoundedTriangleEstimator, budgets=[20_000, 2_000_000])
    return replay(
        job_factory, split_by_hash(read_table(spark, data_dir, "follow_edges"))
    )


def stream_live_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-account triangle counts, handling out-of-order follow and unfollow events."""
    follows = read_table(spark, data_dir, "follow_edges")
    job_factory = partial(LiveVertexTriangles, follows=follows)
    return replay(job_factory, _load_event_batches(spark, data_dir))


STREAM_LIVE_VERTEX_TRIANGLES_SQL = f"""
WITH {FOLLOW_LOG_CTE}
SELECT vertex, degree, triangles
FROM (SELECT vertex, count(*) AS degree
      FROM (SELECT unnest([u, v]) AS vertex FROM live_edges) GROUP BY vertex)
JOIN (SELECT vertex, count(*) AS triangles
      FROM (SELECT unnest([a, b, c]) AS vertex FROM live_triangles) GROUP BY vertex)
USING (vertex)"""


def stream_window_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles among each day's new follows; late events are excluded but reported."""
    return replay(DailyFollowTriangles, _load_event_batches(spark, data_dir))


_TIMED_FOLLOWS_CTE = """
timed AS (
  SELECT DISTINCT event_id, least(src, dst) AS u, greatest(src, dst) AS v, event_at,
         event_at::DATE AS day, received_at > event_at + INTERVAL 24 HOURS AS is_late
  FROM follow_events WHERE op = 'follow' AND event_at IS NOT NULL AND src <> dst)"""

STREAM_WINDOW_TRIANGLES_SQL = f"""
WITH {_TIMED_FOLLOWS_CTE},
daily AS (SELECT DISTINCT day, u, v FROM timed WHERE NOT is_late),
closed AS (
  SELECT x.day FROM daily x JOIN daily y ON y.day = x.day AND y.u = x.v
  SEMI JOIN daily z ON z.day = x.day AND z.u = x.u AND z.v = y.v)
SELECT day, (SELECT count(*) FROM daily WHERE day = days.day) AS edges,
       (SELECT count(*) FROM closed WHERE day = days.day) AS triangles, late_events
FROM (SELECT day, count(*) FILTER (is_late) AS late_events FROM timed GROUP BY day) days"""


def stream_burst_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when follow events form a triangle within one hour."""
    job_factory = partial(BurstAlerts, minutes=60)
    return replay(job_factory, _load_event_batches(spark, data_dir))


STREAM_BURST_TRIANGLES_SQL = f"""
WITH {_TIMED_FOLLOWS_CTE},
choices AS (
  SELECT x.u AS a, x.v AS b, y.v AS c, least(x.event_at, y.event_at, z.event_at) AS opened,
         greatest(x.event_at, y.event_at, z.event_at) AS closed
  FROM timed x JOIN timed y ON y.u = x.v JOIN timed z ON z.u = x.u AND z.v = y.v)
SELECT a, b, c, min(closed) AS closed_at
FROM choices WHERE closed <= opened + INTERVAL 1 HOUR GROUP BY a, b, c"""


def _load_event_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_time(read_table(spark, data_dir, "follow_events"), "received_at")
