"""Incremental graph updates: the follow event log, and the triangles that changes add and remove.

An event is ``(event_id, src, dst, op, event_at, received_at)``. It is *valid* if it follows or
unfollows another account at a known time. A directed pair is *live* if its latest valid event, by
``event_at`` and then ``event_id``, is a follow. An edge exists while either direction is live.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import corners, triangles
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import lookup_join, lookup_join_each
from tricorn.plans.summaries import union_by_name
from tricorn.session import get_num_partitions

# Edge label bit flags: the edge exists before a change, and after it.
_BEFORE, _AFTER = 1, 2

# Below this ratio of stored to changed edges, much of the graph is adjacent to some change.
_STORED_ROWS_PER_CHANGE = 32


def get_latest_events(
    events: DataFrame, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Return each pair's latest valid event: ``(src, dst, *extra_keys, updated_at, event_id, live)``."""
    valid_events = events.filter(
        "src <> dst AND event_at IS NOT NULL AND op IN ('follow', 'unfollow')"
    )
    latest = F.expr(
        "max((event_at AS updated_at, event_id, op = 'follow' AS live)) AS last"
    )
    return (
        valid_events.groupBy("src", "dst", *extra_keys)
        .agg(latest)
        .select("*", "last.*")
        .drop("last")
    )


def select_follow_events(events: DataFrame) -> DataFrame:
    """Return the valid follow events, with their canonical edge ``(u, v)`` as the first columns."""
    follows = events.filter("op = 'follow' AND event_at IS NOT NULL")
    return filter_ascending_edges(canonicalize_edges(follows, keep=events.columns))


def build_period_filter(batch: DataFrame, period_col: str) -> Column:
    """Build a partition pruning predicate for the calendar periods in a batch."""
    return F.col(period_col).isin(
        [value for (value,) in batch.select(period_col).distinct().collect()]
    )


def is_small_change(rows: DataFrame, changed: DataFrame) -> bool:
    """Return whether filtering ``rows`` with ``touching`` is cheaper than searching them all."""
    return changed.count() * _STORED_ROWS_PER_CHANGE < rows.count()


def touching(
    rows: DataFrame,
    changed: DataFrame,
    ends: Sequence[str] = ("u", "v"),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the edge ``rows`` that may duplicate a ``changed`` edge or form a triangle with one.

    These are the rows incident to each changed edge's lower-degree endpoint, and those connecting
    its higher-degree endpoint to a neighbour of a lower-degree one. A new follower of a hub thus
    costs only its own few edges. The stored rows are scanned three times and are never shuffled if
    the batch is small enough to broadcast.
    """
    u_col, v_col = ends
    changed_pairs = materialize(changed.select(*scope, *ends).distinct())

    def explode_endpoints(edges: DataFrame) -> DataFrame:
        return edges.select(*scope, F.explode(F.array(*ends)).alias("vertex"))

    def filter_incident_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
        flags = materialize(vertices.distinct().withColumn("chosen", F.lit(True)))
        flagged_edges = lookup_join_each(
            edges.select(*scope, *ends), flags, "vertex", ends, scope
        )
        return flagged_edges.filter(f"chosen_{u_col} OR chosen_{v_col}")

    changed_vertices = materialize(
        explode_endpoints(changed_pairs).distinct().withColumn("involved", F.lit(True))
    )
    endpoints = lookup_join(
        explode_endpoints(rows), changed_vertices, [*scope, "vertex"]
    ).filter("involved")
    degrees = materialize(endpoints.groupBy(*scope, "vertex").count())
    in_degree_order = f"zeroifnull(count_{u_col}) <= zeroifnull(count_{v_col})"
    pair_degrees = lookup_join_each(changed_pairs, degrees, "vertex", ends, scope)
    low_degree = pair_degrees.selectExpr(
        *scope, f"if({in_degree_order}, {u_col}, {v_col}) AS vertex"
    )
    high_degree = pair_degrees.selectExpr(
        *scope, f"if({in_degree_order}, {v_col}, {u_col}) AS vertex"
    )
    neighbors = explode_endpoints(
        filter_incident_edges(union_by_name(rows, changed_pairs), low_degree)
    )

    vertices_by_role = {"small": low_degree, "large": high_degree, "near": neighbors}
    role_flags = union_by_name(
        *[df.withColumn(role, F.lit(True)) for role, df in vertices_by_role.items()]
    )
    roles = role_flags.groupBy(*scope, "vertex").agg(
        *[F.bool_or(role).alias(role) for role in vertices_by_role]
    )
    predicate = " OR ".join(
        f"small_{a} OR large_{a} AND near_{b}" for a, b in (ends, ends[::-1])
    )
    flagged_rows = lookup_join_each(rows, materialize(roles), "vertex", ends, scope)
    return flagged_rows.filter(predicate).select(*rows.columns)


def compute_vertex_changes(
    previous: DataFrame, changed: DataFrame, version: str | None = None
) -> DataFrame:
    """Return ``(vertex, degree_change, gained, lost)`` for vertices whose edges or triangles change.

    Both inputs are ``(src, dst, live)``. ``previous`` must hold at least the pairs ``touching`` the
    ``changed`` ones. The old and the new graph are searched together, in one pass.

    If ``previous`` has several rows for a pair, the one with the highest integer ``version`` is used.
    """
    row_version = F.col(version) if version else F.lit(0)
    history = previous.select(
        "src", "dst", (2 * row_version + F.col("live").cast("int")).alias("was")
    )
    states = canonicalize_edges(
        union_by_name(history, changed), keep=[F.expr("src < dst AS up"), "was", "live"]
    )
    old_forward, old_reverse = (
        f"(pmod(max(was) FILTER (WHERE {cond}), 2) = 1)" for cond in ("up", "NOT up")
    )
    new_forward = f"nvl(bool_or(live) FILTER (WHERE up), {old_forward})"
    new_reverse = f"nvl(bool_or(live) FILTER (WHERE NOT up), {old_reverse})"
    label = f"if({old_forward} OR {old_reverse}, {_BEFORE}, 0) + if({new_forward} OR {new_reverse}, {_AFTER}, 0)"
    graph = Graph(
        states.groupBy("u", "v").agg(F.expr(label).alias("label")).filter("label > 0")
    )

    endpoints = graph.edges.selectExpr(
        "explode(array(u, v)) AS vertex", "label", "true AS is_edge"
    )
    triangle_vertices = corners(triangles(graph)).selectExpr(
        "vertex", "ab & ac & bc AS label", "false AS is_edge"
    )
    return (
        endpoints.unionByName(triangle_vertices)
        .filter(F.col("label").isin(_BEFORE, _AFTER))
        .groupBy("vertex")
        .agg(
            F.expr(f"sum(int(is_edge) * if(label = {_AFTER}, 1, -1)) AS degree_change"),
            F.expr(f"count_if(NOT is_edge AND label = {_AFTER}) AS gained"),
            F.expr(f"count_if(NOT is_edge AND label = {_BEFORE}) AS lost"),
        )
    )


def daily_counts(follows: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(day, edges, triangles)`` as of the end of each day with a valid event.

    One triangle search covers all days. Each edge carries its validity intervals, a triangle exists
    where the intervals of its edges overlap, and the counts are running sums over interval starts
    and ends. A null start means valid from the beginning, and a null end means still valid.
    """
    daily_states = materialize(
        get_latest_events(events, [F.to_date("event_at").alias("day")])
    )
    graph = Graph(
        _build_validity_intervals(
            union_by_name(
                follows.selectExpr("src", "dst", "true AS live"), daily_states
            )
        )
    )
    intervals = triangles(graph).selectExpr("inline(ab)", "ac", "bc")
    overlap = {
        "since": F.greatest("since", "span.since"),
        "until": F.least("until", "span.until"),
    }
    for edge_col in ("ac", "bc"):
        intersections = intervals.withColumn("span", F.explode(edge_col)).withColumns(
            overlap
        )
        intervals = intersections.filter("(since < until) IS NOT FALSE")

    def intervals_to_deltas(rows: DataFrame, metric: str) -> DataFrame:
        deltas = rows.selectExpr(f"stack(2, since, 1, until, -1) AS (day, {metric})")
        return deltas.filter(f"day IS NOT NULL OR {metric} = 1")

    daily_deltas = (
        union_by_name(
            daily_states.select("day"),
            intervals_to_deltas(graph.edges.select(F.inline("label")), "edges"),
            intervals_to_deltas(intervals, "triangles"),
        )
        .groupBy("day")
        .agg(total("edges").alias("edges"), total("triangles").alias("triangles"))
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    running_totals = {
        metric: F.sum(metric).over(Window.orderBy("day"))
        for metric in ("edges", "triangles")
    }
    return daily_deltas.withColumns(running_totals).filter("day IS NOT NULL")


def _build_validity_intervals(states: DataFrame) -> DataFrame:
    """Convert ``(src, dst, day, live)`` to edges labelled with their ``(since, until)`` intervals."""
    edge_window = Window.partitionBy("u", "v").orderBy("day")
    forward_live, reverse_live = (
        F.last(name, ignorenulls=True).over(edge_window) for name in ("up", "down")
    )
    edges = canonicalize_edges(
        states, keep=[F.expr("src < dst AS rising"), "day", "live"]
    )
    return (
        filter_ascending_edges(edges)
        # Few rows share a key, so map-side aggregation would hold a whole file split in memory.
        .repartition(get_num_partitions(states.sparkSession, states.count()), "u", "v")
        .groupBy("u", "v", "day")
        .agg(
            F.expr("bool_or(live) FILTER (WHERE rising) AS up"),
            F.expr("bool_or(live) FILTER (WHERE NOT rising) AS down"),
        )
        .withColumn("joined", (forward_live | reverse_live).eqNullSafe(True))
        .withColumn("was_joined", F.lag("joined", default=False).over(edge_window))
        .filter("joined <> was_joined")
        .withColumn("until", F.lead("day").over(edge_window))
        .filter("joined")
        .groupBy("u", "v")
        .agg(F.expr("collect_list((day AS since, until)) AS label"))
    )
