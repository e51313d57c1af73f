"""Brute-force reference implementations of the graph metrics, written from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations, count
from operator import or_


class ReferenceGraph:
    def __init__(self, rows: Iterable[Sequence]):
        endpoints = (row[:2] for row in rows)
        self.edges = {
            (min(e), max(e)) for e in endpoints if None not in e and e[0] != e[1]
        }
        self.around: dict = {}
        for u, v in self.edges:
            self.around.setdefault(u, set()).add(v)
            self.around.setdefault(v, set()).add(u)
        self.degree = {
            vertex: len(neighbours) for vertex, neighbours in self.around.items()
        }
        common_neighbours = {
            (u, v): self.around[u] & self.around[v] for u, v in self.edges
        }
        self.support = {edge: len(common) for edge, common in common_neighbours.items()}
        self.triangles = {
            (u, v, w)
            for (u, v), common in common_neighbours.items()
            for w in common
            if w > v
        }
        self.corners = Counter(
            vertex for triangle in self.triangles for vertex in triangle
        )

    def clustering(self, vertex: int) -> float:
        degree = self.degree[vertex]
        return 2 * self.corners[vertex] / (degree * (degree - 1)) if degree > 1 else 0.0

    def within(self, vertices: set) -> ReferenceGraph:
        return ReferenceGraph(edge for edge in self.edges if set(edge) <= vertices)

    def k_truss(self, k: int) -> ReferenceGraph:
        graph = self
        while any(support < k - 2 for support in graph.support.values()):
            graph = ReferenceGraph(
                edge for edge in graph.edges if graph.support[edge] >= k - 2
            )
        return graph

    def trussness(self) -> dict:
        levels, graph = {}, self
        for k in count(2):
            graph = graph.k_truss(k)
            if not graph.edges:
                return levels
            levels.update(dict.fromkeys(graph.edges, k))

    def core_numbers(self) -> dict:
        levels, graph = {}, self
        for k in count(1):
            while any(degree < k for degree in graph.degree.values()):
                graph = graph.within(
                    {v for v, degree in graph.degree.items() if degree >= k}
                )
            if not graph.edges:
                return levels
            levels.update(dict.fromkeys(graph.degree, k))

    def components(self) -> dict:
        component_ids = {}
        for start in sorted(self.around):
            stack = [start]
            while stack:
                if (vertex := stack.pop()) not in component_ids:
                    component_ids[vertex] = start
                    stack.extend(self.around[vertex])
        return component_ids

    def component_sizes(self) -> list[tuple]:
        component_ids = self.components()
        edge_counts = Counter(component_ids[u] for u, _ in self.edges)
        triangle_counts = Counter(component_ids[a] for a, _, _ in self.triangles)
        return [
            (c, size, edge_counts[c], triangle_counts[c])
            for c, size in Counter(component_ids.values()).items()
        ]

    def maximal_cliques(self) -> list[tuple]:
        cliques, maximal = {frozenset(triangle) for triangle in self.triangles}, []
        while cliques:
            extensions = {
                c: set.intersection(*(self.around[v] for v in c)) for c in cliques
            }
            maximal += [sorted(clique) for clique in cliques if not extensions[clique]]
            cliques = {c | {v} for c in cliques for v in extensions[c] if v > max(c)}
        return [(",".join(map(str, members)), len(members)) for members in maximal]

    def pairs_within(self) -> list[int]:
        """Count the vertex pairs within 1, 2, … hops, up to the largest finite distance."""
        reachable, totals = {v: 1 << n for n, v in enumerate(self.around)}, [0]
        while True:
            reachable = {
                v: reduce(or_, (reachable[n] for n in self.around[v]), reachable[v])
                for v in reachable
            }
            totals.append(sum(bits.bit_count() - 1 for bits in reachable.values()) // 2)
            if totals[-1] == totals[-2]:
                return totals[1:-1]

    def triangle_communities(self) -> list[tuple]:
        edge_pairs = (
            pair for t in self.triangles for pair in combinations(combinations(t, 2), 2)
        )
        community_ids = ReferenceGraph(edge_pairs).components()
        triangle_counts = Counter(
            (*community_ids[t[:2]], vertex) for t in self.triangles for vertex in t
        )
        return [
            (*member, n_triangles) for member, n_triangles in triangle_counts.items()
        ]

    def social_circles(self) -> list[tuple]:
        rows = []
        for vertex, neighbours in self.around.items():
            subgraph = ReferenceGraph(
                (u, v) for u in neighbours for v in self.around[u] & neighbours
            )
            circle_ids = dict(zip(neighbours, neighbours)) | subgraph.components()
            sizes = Counter(circle_ids.values())
            rows += [
                (vertex, neighbour, circle_id, sizes[circle_id])
                for neighbour, circle_id in circle_ids.items()
            ]
        return rows

    def closure_rates(self, later_graph: ReferenceGraph) -> list[tuple]:
        non_edges = set(combinations(sorted(self.around), 2)) - self.edges
        common_counts = {
            (u, v): len(self.around[u] & self.around[v]) for u, v in non_edges
        }
        closed_counts = Counter(
            common_counts[pair] for pair in non_edges & later_graph.edges
        )
        return [
            (k, n, closed_counts[k], closed_counts[k] / n)
            for k, n in Counter(common_counts.values()).items()
        ]

    def structural_clusters(self) -> list[tuple]:
        similarity_graph = ReferenceGraph(
            (u, v)
            for (u, v), support in self.support.items()
            if 4 * (support + 2) ** 2 >= (self.degree[u] + 1) * (self.degree[v] + 1)
        )
        cores = {
            vertex: vertex
            for vertex, degree in similarity_graph.degree.items()
            if degree >= 3
        }
        cores.update(similarity_graph.within(set(cores)).components())
        borders = {
            vertex: min(
                cores[neighbour] for neighbour in neighbours if neighbour in cores
            )
            for vertex, neighbours in similarity_graph.around.items()
            if vertex not in cores and neighbours & cores.keys()
        }
        clusters = cores | borders
        rows = [
            (v, "core" if v in cores else "border", cluster_id)
            for v, cluster_id in clusters.items()
        ]
        for vertex in self.around.keys() - clusters.keys():
            adjacent_clusters = {
                clusters[neighbour]
                for neighbour in self.around[vertex]
                if neighbour in clusters
            }
            rows.append(
                (vertex, "bridge" if len(adjacent_clusters) > 1 else "outlier", None)
            )
        return rows

    def densest_subgraph(self) -> list[tuple]:
        members, best_density, rows = set(self.around), 0, []
        while members:
            graph = self.within(members)
            density = Fraction(len(graph.triangles), len(members))
            if density > best_density:
                best_density = density
                rows = [(v, graph.corners[v], float(density)) for v in members]
            members = {
                v for v in members if graph.corners[v] > Fraction(33, 10) * density
            }
        return rows

    def triangle_rank(self) -> dict:
        scores = {vertex: 1 / len(self.corners) for vertex in self.corners}
        for _ in range(20):
            contributions = defaultdict(float)
            for (u, v), weight in self.support.items():
                if weight:
                    contributions[v] += scores[u] * weight / (2 * self.corners[u])
                    contributions[u] += scores[v] * weight / (2 * self.corners[v])
            scores = {
                vertex: 0.15 / len(scores) + 0.85 * contributions[vertex]
                for vertex in scores
            }
        return scores


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
