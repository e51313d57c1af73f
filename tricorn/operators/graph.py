"""The simple undirected graph used by the triangle operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.plans.scratch import MaterializedTable, materialize, store
from tricorn.plans.skew import (
    HotKeys,
    broadcastable_fraction,
    fits_broadcast,
    lookup_join_each,
)

# Vertices up to this degree have short adjacency lists regardless of how they are ranked.
_SMALL_DEGREE = 32


class Graph:
    """Distinct edges ``(u, v)`` with ``u < v``, and the tables derived from them.

    Edges, degrees and adjacency lists are materialized on first use and reused across analyses of
    the same ``Graph``.

    An optional edge ``label`` column is propagated to the triangles. ``scope`` columns partition
    the edges into independent graphs, one per value, which ``tricorn.operators.triangles``
    processes together. The other operators expect a single graph.
    """

    def __init__(
        self,
        edges: DataFrame,
        scope: Sequence[str] = (),
        listed: DataFrame | None = None,
    ):
        self.spark = edges.sparkSession
        self.scope = list(scope)
        self.labelled = "label" in edges.columns
        self._source = edges
        self._listed = listed

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        src: str = "src",
        dst: str = "dst",
        *,
        scope: Sequence[str] = (),
        label: Column | None = None,
    ) -> Graph:
        """Build a graph from raw edges, ignoring direction, duplicates, self-loops and null ids.

        ``label`` is an aggregate expression evaluated over all rows of the same edge.
        """
        extra_cols = [name for name in df.columns if name not in ("u", "v")]
        edges = filter_ascending_edges(
            canonicalize_edges(df, src, dst, scope if label is None else extra_cols)
        )
        if label is None:
            return cls(edges.distinct(), scope, listed=edges)
        return cls(edges.groupBy(*scope, "u", "v").agg(label.alias("label")), scope)

    def with_edge_ids(self) -> Graph:
        """Return a copy with a unique id as each edge's label. Ids are stable once materialized."""
        edges = self.edges if "_edges" in vars(self) else self._source
        return Graph(
            edges.withColumn("label", F.monotonically_increasing_id()), self.scope
        )

    @property
    def listed(self) -> DataFrame:
        """All edges as ``(u, v)``. Raw rows keep their duplicates, which avoids a shuffle."""
        return (
            self.edges.select(*self.scope, "u", "v")
            if self._listed is None
            else self._listed
        )

    @property
    def edges(self) -> DataFrame:
        return self._edges.rows

    @property
    def edge_count(self) -> int:
        return self._edges.count

    @property
    def degrees(self) -> DataFrame:
        """``(scope..., vertex, degree)`` for every vertex with at least one edge."""
        return self._degrees.rows

    @property
    def vertex_count(self) -> int:
        return self._degrees.count

    @cached_property
    def hubs(self) -> HotKeys:
        """The hot keys: vertices with too many edges for a single task."""
        return HotKeys(self.degrees)

    @cached_property
    def listing(self) -> tuple[DataFrame, DataFrame]:
        """The ``listed`` edges and the degrees computed from them, including any duplicates."""
        if self._listed is None:
            return self.listed, self.degrees
        return self.listed, self._count_ends(self.listed).rows

    def attach(self, df: DataFrame, lookup: DataFrame, *vertex_cols: str) -> DataFrame:
        """Left join a materialized per-vertex ``lookup`` table on each of ``vertex_cols``.

        Lookup column ``x`` is added as ``x_<vertex_col>`` and is null for unmatched vertices.
        """
        return lookup_join_each(
            df, lookup, "vertex", vertex_cols, self.scope, self.hubs
        )

    def oriented(self) -> DataFrame:
        """Return edges oriented by rank from ``low`` to ``high``, with both endpoint degrees.

        Vertices are ranked by degree and then by id, so edges point towards the hubs.
        """
        return self._oriented_by(self.degrees)

    @cached_property
    def adjacency(self) -> DataFrame:
        """Higher-ranked neighbors in rank order, as ``(scope..., vertex, above[, labels])``.

        A vertex with ``k`` higher-ranked neighbors has ``k`` neighbors of degree at least ``k``, so
        with ``m`` edges no list is longer than ``sqrt(2m)``, and hubs have the shortest lists.
        Vertices of degree 1 cannot be part of a cycle and may be omitted.

        When it avoids a shuffle join between edges and degrees, the lowest-degree vertices (degree
        32 at most) are ranked below all others and ordered by id only.
        """
        fields = ["degree_high", "high", *(["label"] if self.labelled else [])]
        array_exprs = [
            "ranked.high AS above",
            *(["ranked.label AS labels"] if self.labelled else []),
        ]
        ranked = (
            self._oriented_by(self._ranking_degrees())
            .filter("degree_low <> 1")
            # Partial aggregation does not shrink lists, so plain rows are cheaper to shuffle.
            .repartition(*self.scope, "low")
            .groupBy(*self.scope, "low")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("ranked"))
        )
        return materialize(
            ranked.selectExpr(*self.scope, "low AS vertex", *array_exprs)
        )

    def _oriented_by(self, degrees: DataFrame) -> DataFrame:
        """Orient edges as in ``oriented``, using degree 0 for vertices missing from ``degrees``."""
        edges_with_degrees = self.attach(self.edges, degrees, "u", "v").fillna(
            0, ["degree_u", "degree_v"]
        )
        return edges_with_degrees.selectExpr(
            *self.scope,
            "if(degree_u <= degree_v, u, v) AS low",
            "if(degree_u <= degree_v, v, u) AS high",
            "least(degree_u, degree_v) AS degree_low",
            "greatest(degree_u, degree_v) AS degree_high",
            *(["label"] if self.labelled else []),
        )

    def _ranking_degrees(self) -> DataFrame:
        """Return the degrees, dropping low-degree vertices only if that enables a broadcast."""
        fraction = broadcastable_fraction(self.degrees)
        if not 0 < fraction < 1:
            return self.degrees
        low_degree_counts = (
            self.degrees.filter(F.col("degree") <= _SMALL_DEGREE)
            .groupBy("degree")
            .count()
        )
        # Leave headroom because a subset compresses less well than the full table.
        excess_rows = self.vertex_count * (1 - 0.75 * fraction)
        for degree, vertex_count in sorted(low_degree_counts.collect()):
            if (excess_rows := excess_rows - vertex_count) <= 0:
                pruned_degrees = materialize(
                    self.degrees.filter(F.col("degree") > degree)
                )
                return (
                    pruned_degrees if fits_broadcast(pruned_degrees) else self.degrees
                )
        return self.degrees

    @cached_property
    def _edges(self) -> MaterializedTable:
        return store(self._source)

    @cached_property
    def _degrees(self) -> MaterializedTable:
        return self._count_ends(self.edges)

    def _count_ends(self, edges: DataFrame) -> MaterializedTable:
        endpoints = edges.selectExpr(*self.scope, "explode(array(u, v)) AS vertex")
        return store(
            endpoints.groupBy(*self.scope, "vertex").agg(F.count("*").alias("degree"))
        )
