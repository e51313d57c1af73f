"""Alerts for three accounts forming a triangle within a short window, a sign of a follow ring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_triple
from tricorn.operators.changes import (
    build_period_filter,
    select_follow_events,
    touching,
)
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import triangles
from tricorn.plans.scratch import materialize
from tricorn.sources.batches import BatchTable, get_latest_records
from tricorn.streaming.job import StreamJob

_LINKS = "period int, slot bigint, u bigint, v bigint, first_at timestamp_ntz, last_at timestamp_ntz"
_ALERTS = "a bigint, b bigint, c bigint, closed_at timestamp_ntz"
_TRIPLE = ["a", "b", "c"]
_SIDES = ("ab", "ac", "bc")

# Links are partitioned by period, so a batch reads only the partitions near its event times.
_SLOTS_PER_PERIOD = 24


class BurstAlerts(StreamJob):
    """Maintains ``(a, b, c, closed_at)``: when each triangle first formed within ``minutes``.

    Event time is split into tumbling windows (slots) of that length, so a burst starts in the slot
    where it closes or in the previous one. Only a pair's first follow in the closing slot and its
    last follow in the previous slot matter, so two timestamps per pair and slot give exact results
    regardless of repeated follows. A late event can raise an alert or move one earlier.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 60):
        super().__init__(spark, folder)
        self._span = f"INTERVAL {minutes:d} MINUTES"
        self._links = BatchTable(spark, f"{folder}/links", _LINKS, ["period"])
        self._alerts = BatchTable(spark, f"{folder}/alerts", _ALERTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        slot = f"(event_at - TIMESTAMP_NTZ '0001-01-01') div {self._span} AS slot"
        return select_follow_events(stream).selectExpr(slot, "u", "v", "event_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_aggs = [
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
        ]
        period = F.expr(f"int(slot div {_SLOTS_PER_PERIOD}) AS period")
        self._links.append(
            batch_id, batch_df.groupBy(period, "slot", "u", "v").agg(*time_aggs)
        )

        incoming = self._links.of(batch_id)
        affected_periods = incoming.selectExpr(
            "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).select(period)
        existing = self._links.read().filter(
            build_period_filter(affected_periods, "period")
        )
        candidates = touching(
            _assign_closing_slots(existing),
            _assign_closing_slots(incoming),
            scope=["slot"],
        )
        label = F.expr("(min(within) AS within, max(earlier) AS earlier) AS label")
        graph = Graph(candidates.groupBy("slot", "u", "v").agg(label), ["slot"])
        bursts = materialize(
            triangles(graph)
            .groupBy(*ordered_triple(*_TRIPLE))
            .agg(F.min(self._closing_time()).alias("closed_at"))
            .filter("closed_at IS NOT NULL")
        )
        prior_alerts = self._alerts.read(before=batch_id).join(
            bursts, _TRIPLE, "left_semi"
        )
        latest_alerts = get_latest_records(prior_alerts, _TRIPLE).toDF(
            *_TRIPLE, "known_at"
        )
        upserts = bursts.join(latest_alerts, _TRIPLE, "left").filter(
            "known_at IS NULL OR closed_at < known_at"
        )
        self._alerts.append(batch_id, upserts)

    def result(self) -> DataFrame:
        return get_latest_records(self._alerts.read(), _TRIPLE)

    def _closing_time(self) -> Column:
        """Return the slot's earliest follow time whose lookback window covers all three edges."""

        def closing_time_or_null(time_col: str) -> Column:
            conditions = [
                f"({side}.within <= {time_col} OR {time_col} - {side}.earlier <= {self._span})"
                for side in _SIDES
            ]
            return F.expr(f"if({' AND '.join(conditions)}, {time_col}, NULL)")

        return F.least(*[closing_time_or_null(f"{side}.within") for side in _SIDES])


def _assign_closing_slots(links: DataFrame) -> DataFrame:
    """Emit each link for both slots in which its burst could close: its own and the next."""
    stack_expr = "stack(2, slot, first_at, NULL, slot + 1, NULL, last_at) AS (slot, within, earlier)"
    return links.selectExpr("u", "v", stack_expr)
