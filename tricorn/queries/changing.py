"""Incremental batch queries that update counts as new events and files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.jobs.follow_tables import FollowTable, VertexTriangleTable
from tricorn.operators.changes import daily_counts
from tricorn.plans.scratch import new_scratch_path
from tricorn.queries.inputs import EDGE_LINES_CTE, FOLLOWER_GRAPH_CTE, triangles_cte
from tricorn.sources.lines import restore_files
from tricorn.sources.tables import read_table
from tricorn.streaming.growing import CountByFile
from tricorn.streaming.replay import split_by_time

FOLLOW_LOG_CTE = f"""{FOLLOWER_GRAPH_CTE},
log AS (
  SELECT src, dst, op = 'follow' AS is_live, event_at, event_id, event_at AS updated_at
  FROM follow_events WHERE src <> dst AND event_at IS NOT NULL AND op IN ('follow', 'unfollow')
  UNION ALL
  SELECT src, dst, true, NULL, NULL, min(followed_at) FROM follow_edges WHERE src <> dst
  GROUP BY src, dst),
live AS (
  SELECT src, dst, updated_at FROM log
  QUALIFY is_live AND row_number() OVER (
    PARTITION BY src, dst ORDER BY event_at DESC NULLS LAST, event_id DESC) = 1),
live_edges AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM live),
{triangles_cte("live_triangles", "live_edges")}"""


def merge_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the follows snapshot, merge in the event log in batches, and return active follows."""
    table = FollowTable(spark, new_scratch_path(spark, "follows"))
    table.load(read_table(spark, data_dir, "follow_edges"))
    for batch in split_by_time(
        read_table(spark, data_dir, "follow_events"), "received_at"
    ):
        table.merge(batch)
    return table.live()


MERGE_FOLLOW_EVENTS_SQL = f"WITH {FOLLOW_LOG_CTE} SELECT * FROM live"


def incremental_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored per-account counts from the event log and report triangles gained and lost."""
    table = VertexTriangleTable(spark, new_scratch_path(spark, "vertex-triangles"))
    table.load(read_table(spark, data_dir, "follow_edges"))
    return table.apply(read_table(spark, data_dir, "follow_events"))


INCREMENTAL_VERTEX_TRIANGLES_SQL = f"""
WITH {FOLLOW_LOG_CTE},
compared AS (
  SELECT unnest([a, b, c]) AS vertex, earlier, later
  FROM (SELECT *, 1 AS earlier FROM triangles)
  FULL JOIN (SELECT *, 1 AS later FROM live_triangles) USING (a, b, c))
SELECT vertex, count(earlier) AS triangles_before, count(*) - count(earlier) AS gained,
       count(*) - count(later) AS lost, count(later) AS triangles_after
FROM compared GROUP BY vertex HAVING gained + lost > 0"""


def incremental_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new edges and triangles per file in two runs: a backfill, then the latest file."""
    lines = read_table(spark, data_dir, "edge_lines")
    is_latest = F.col("file_name") == lines.agg(F.max("file_name")).first()[0]
    landing_dir = new_scratch_path(spark, "landing")
    job = CountByFile(spark, new_scratch_path(spark, "count-by-file"), quarantine=True)
    for batch in (lines.filter(~is_latest), lines.filter(is_latest)):
        restore_files(batch, landing_dir)
        job.update(landing_dir)
    return job.result()


INCREMENTAL_FILE_COUNT_SQL = f"""
WITH {EDGE_LINES_CTE},
firsts AS (SELECT u, v, min(file_name) AS file_name FROM listed WHERE u < v GROUP BY u, v),
lasts AS (
  SELECT max(file_name) AS file_name
  FROM (SELECT *, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles)
  JOIN firsts USING (u, v) GROUP BY a, b, c),
files AS (
  SELECT file_name, (SELECT count(*) FROM firsts WHERE file_name = f.file_name) AS new_edges,
         (SELECT count(*) FROM lasts WHERE file_name = f.file_name) AS new_triangles
  FROM (SELECT DISTINCT file_name FROM edge_lines) f)
SELECT *, (sum(new_triangles) OVER (ORDER BY file_name))::BIGINT AS total_triangles FROM files"""


def daily_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follower graph's edge and triangle counts as of the end of each day."""
    follows = read_table(spark, data_dir, "follow_edges")
    return daily_counts(follows, read_table(spark, data_dir, "follow_events"))


DAILY_TRIANGLE_COUNTS_SQL = f"""
WITH {FOLLOW_LOG_CTE},
days AS (SELECT DISTINCT event_at::DATE AS day FROM log WHERE event_at IS NOT NULL),
daily AS (
  SELECT DISTINCT day, least(src, dst) AS u, greatest(src, dst) AS v
  FROM days JOIN log ON coalesce(event_at::DATE, DATE '-infinity') <= day
  QUALIFY is_live AND row_number() OVER (
    PARTITION BY day, src, dst ORDER BY event_at DESC NULLS LAST, event_id DESC) = 1),
closed AS (
  SELECT x.day FROM daily x JOIN daily y ON y.day = x.day AND y.u = x.v
  SEMI JOIN daily z ON z.day = x.day AND z.u = x.u AND z.v = y.v)
SELECT day, (SELECT count(*) FROM daily WHERE day = days.day) AS edges,
       (SELECT count(*) FROM closed WHERE day = days.day) AS triangles
FROM days"""
