"""The co-purchase graph of items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import ordered_pair, ordered_triple
from tricorn.operators.edges import symmetrize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.triangles import triangles
from tricorn.plans.ordering import top_n
from tricorn.plans.scratch import materialize, store
from tricorn.plans.skew import skew_join, lookup_join
from tricorn.plans.tiles import generate_tiled_pairs


def build_copurchase_graph(
    line_items: DataFrame, basket: str, item: str, line: str, *, weighted: bool = False
) -> Graph:
    """Build a graph that connects items appearing in the same basket with different line numbers.

    With ``weighted``, an edge's label is the number of such baskets. Rows with a null basket, item
    or line are dropped, and items are deduplicated within each basket before pairing.
    """
    # An item on several lines always differs in line number from any other item; null marks this.
    basket_items = materialize(
        line_items.dropna(subset=[basket, item, line])
        .groupBy(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .agg(F.when(F.min(line) == F.max(line), F.min(line)).alias("only_line"))
    )
    item_pairs = (
        generate_tiled_pairs(
            basket_items.selectExpr("basket", "(item, only_line) AS entry"),
            "basket",
            "entry",
        )
        .filter("(u.only_line = v.only_line) IS NOT TRUE")
        .selectExpr("u.item AS u", "v.item AS v")
    )
    if weighted:
        return Graph(item_pairs.groupBy("u", "v").agg(F.count("*").alias("label")))
    return Graph(item_pairs.distinct())


def top_triangles_by_weight(graph: Graph, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` triangles by sum of edge labels, breaking ties by ascending ids.

    Triangles on the heaviest 1% of edges are searched first. Any other triangle weighs at most
    three times the cutoff, so if enough candidates weigh more, they are the exact answer and the
    full search is skipped (Kumar et al., "Retrieving Top Weighted Triangles in Graphs", 2020).
    """

    def select_top_by_weight(weighted_triangles: DataFrame) -> DataFrame:
        return top_n(weighted_triangles, [F.desc("total_weight"), "a", "b", "c"], limit)

    [cutoff] = graph.edges.approxQuantile("label", [0.99], 0.002) or [0]
    candidates = _with_triangle_weights(
        _find_triangles_above_cutoff(graph, cutoff)
    ).distinct()
    top = store(
        select_top_by_weight(candidates),
        certain=F.count_if(F.col("total_weight") > 3 * cutoff),
    )
    if top.metrics["certain"] == limit:
        return top.rows
    return select_top_by_weight(_with_triangle_weights(triangles(graph)))


def _find_triangles_above_cutoff(graph: Graph, cutoff: float) -> DataFrame:
    """Return each triangle once per edge above ``cutoff``, searching from its lower-ranked endpoint."""
    heavy_edges = graph.oriented().filter(F.col("label") > cutoff)
    heavy_edges = materialize(
        heavy_edges.selectExpr("low AS vertex", "high AS b", "label AS ab")
    )
    wedges = (
        skew_join(
            heavy_edges,
            materialize(symmetrize_edges(graph.edges)),
            ["vertex"],
            graph.hubs,
        )
        .withColumnsRenamed({"vertex": "a", "neighbor": "c", "label": "ac"})
        .select("*", *ordered_pair("b", "c"))
    )
    return lookup_join(
        wedges, graph.edges.withColumnRenamed("label", "bc"), ["u", "v"]
    ).dropna()


def _with_triangle_weights(triangles_df: DataFrame) -> DataFrame:
    return triangles_df.select(
        *ordered_triple("a", "b", "c"),
        F.expr("ab + ac + bc AS total_weight"),
        F.expr("least(ab, ac, bc) AS min_weight"),
    )
