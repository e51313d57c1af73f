"""The triangle count broken down by hubs, by a vertex attribute and by time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricorn.functions.numbers import median_of_three, ordered_triple
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import find_closed_fans, triangles
from tricorn.plans.ordering import top_n
from tricorn.plans.scratch import materialize
from tricorn.plans.summaries import union_by_name, count_by_class

UNKNOWN_REGION = "unknown"

# Exclusive upper bound of each closure delay band after "instant".
DELAY_LIMITS = {"hour": "1 HOUR", "day": "1 DAY", "week": "7 DAYS", "month": "30 DAYS"}
DELAY_BANDS = ("undated", "instant", *DELAY_LIMITS, "longer")


def hub_removal_impact(
    graph: Graph, top_k_values: Sequence[int] = (0, 1, 10, 100, 1000)
) -> DataFrame:
    """Return ``(top_k, edges, triangles)`` after removing the ``top_k`` highest-degree vertices.

    One search covers every ``top_k``: an edge or triangle is removed with its top-ranked vertex.
    """
    hubs = materialize(
        top_n(graph.degrees, [F.desc("degree"), "vertex"], max(top_k_values)).drop(
            "degree"
        )
    )
    edge_ranks = graph.attach(graph.edges, hubs, "u", "v").selectExpr(
        "true AS is_edge", "least(place_u, place_v) AS place"
    )
    triangle_ranks = graph.attach(triangles(graph), hubs, "a", "b", "c").selectExpr(
        "false AS is_edge", "least(place_a, place_b, place_c) AS place"
    )

    def count_remaining(top_k: int) -> Column:
        is_retained = f"(place IS NULL OR place > {top_k})"
        return F.struct(
            F.lit(top_k).alias("top_k"),
            F.expr(f"count_if(is_edge AND {is_retained})").alias("edges"),
            F.expr(f"count_if(NOT is_edge AND {is_retained})").alias("triangles"),
        )

    report = edge_ranks.unionByName(triangle_ranks).agg(
        F.array(*map(count_remaining, top_k_values)).alias("cuts")
    )
    return report.select(F.inline("cuts"))


def triangles_by_region(graph: Graph, accounts: DataFrame) -> DataFrame:
    """Count triangles per sorted triple of regions, looked up in ``(account_id, region)``.

    Regions are trimmed and lowercased; a missing or empty region becomes ``unknown``.
    """
    regions = materialize(
        accounts.selectExpr(
            "account_id AS vertex", "lower(trim(region)) AS region"
        ).filter("region <> ''")
    )
    # Look up two regions per edge and the third per group, rather than three per triangle.
    partial_counts = (
        graph.attach(find_closed_fans(graph), regions, "a", "b")
        .selectExpr("region_a", "region_b", "explode(thirds) AS c")
        .groupBy("region_a", "region_b", "c")
        .count()
    )
    return (
        graph.attach(partial_counts, regions, "c")
        .fillna(UNKNOWN_REGION)
        .groupBy(*ordered_triple("region_a", "region_b", "region_c"))
        .agg(F.sum("count").alias("triangles"))
    )


def growth_by_month(graph: Graph) -> DataFrame:
    """Count new edges, new triangles and cumulative triangles per month from timestamp edge labels.

    A triangle takes the latest non-null timestamp of its edges. The ``undated`` row comes first.
    """
    additions = union_by_name(
        graph.edges.selectExpr("label AS time", "1 AS edge"),
        triangles(graph).selectExpr("greatest(ab, ac, bc) AS time", "1 AS triangle"),
    )
    monthly_counts = additions.groupBy(
        F.expr("trunc(date(time), 'month') AS month")
    ).agg(
        F.count("edge").alias("new_edges"), F.count("triangle").alias("new_triangles")
    )
    # The unpartitioned window is safe: there is only one row per calendar month.
    return monthly_counts.select(
        F.expr("coalesce(date_format(month, 'yyyy-MM'), 'undated') AS year_month"),
        "new_edges",
        "new_triangles",
        F.sum("new_triangles").over(Window.orderBy("month")).alias("total_triangles"),
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Return ``(band, triangles)``, binned by the delay between the two latest edge timestamps."""
    delay = F.greatest("ab", "ac", "bc") - median_of_three("ab", "ac", "bc")
    band = F.when(F.expr("ab IS NULL OR ac IS NULL OR bc IS NULL"), "undated")
    band = band.when(delay == F.expr("INTERVAL 0 SECONDS"), "instant")
    for name, upper_bound in DELAY_LIMITS.items():
        band = band.when(delay < F.expr(f"INTERVAL {upper_bound}"), name)
    triangle_bands = triangles(graph).select(band.otherwise("longer").alias("band"))
    return count_by_class(triangle_bands, "band", DELAY_BANDS, "triangles")
