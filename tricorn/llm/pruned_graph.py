"""A flat proximity graph over one shard of unit vectors, built and searched in batches.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a
Single Node", 2019. Adjacency lists are stored as matrix rows. The padding value is the number of
vectors, which is never a valid node ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tricorn.llm.batches import offsets_to_segment_ids, run_starts
from tricorn.llm.vectors import find_nearest_centroids, fit_spherical_kmeans

_INSERT_BATCH_SIZE = 256
_SEARCH_BATCH_SIZE = 768
_NUM_MEDOIDS = 8

# Sentinel for an empty beam slot. It sorts after every node and is never expanded.
_NO_ENTRY = np.int32(np.iinfo(np.int32).max)


def build_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_rows: int, pad_value: int
) -> np.ndarray:
    """Convert an edge list to a padded matrix with one row of targets per source."""
    order = np.argsort(sources, kind="stable")
    offsets = np.append(run_starts(sources[order]), len(order))
    column = np.arange(len(order)) - offsets[offsets_to_segment_ids(offsets)]
    adjacency = np.full((num_rows, column.max(initial=0) + 1), pad_value)
    adjacency[sources[order], column] = targets[order]
    return adjacency


class PrunedGraph:
    """A proximity graph over randomly ordered unit vectors, with a few medoids as entry points."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray):
        self.none = len(vectors)
        self.vectors = np.vstack([vectors, np.zeros_like(vectors[:1])]).astype(
            np.float32
        )
        self.neighbours = neighbours
        self.medoids = np.unique(
            find_nearest_centroids(
                fit_spherical_kmeans(vectors, _NUM_MEDOIDS), vectors, 1
            )
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> PrunedGraph:
        """Insert vectors in growing batches: search for each, prune its path and add reverse edges."""
        graph = cls(vectors, np.full((len(vectors), 2 * degree), len(vectors)))
        start = 0
        while start < len(vectors):
            nodes = start + np.arange(
                min(start // 2 + 4, _INSERT_BATCH_SIZE, len(vectors) - start)
            )
            paths = graph.greedy_search(graph.vectors[nodes], beam)[0]
            graph._prune(
                nodes, np.hstack([paths, graph.neighbours[nodes]]), degree, alpha
            )
            graph._link_back(nodes, degree, alpha)
            start += len(nodes)
        overfull_nodes = np.flatnonzero(graph.neighbours[:, degree] < graph.none)
        graph._prune(overfull_nodes, graph.neighbours[overfull_nodes], degree, alpha)
        graph.neighbours = graph.neighbours[:, :degree]
        return graph

    def greedy_search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search per query and return the expanded nodes and their similarities, padded.

        Each beam entry is packed into a 32-bit integer so that a plain sort orders the beam. From
        high to low, the bits hold the distance (quantised to fit), the node ID and an expanded flag.
        """
        shift = self.none.bit_length() + 1
        quantisation_scale = np.float32(2 ** (31 - shift) / 2.5)
        visited = np.zeros((len(queries), self.none + 1), dtype=bool)
        visited[:, self.none] = True
        rows, beam_entries = np.arange(len(queries)), np.full(
            (len(queries), beam), _NO_ENTRY
        )
        candidates = np.tile(self.medoids, (len(rows), 1))
        steps = []
        scaled_queries = queries.astype(np.float32) * -quantisation_scale
        while rows.size:
            new_entries = (
                self._similarities(candidates, scaled_queries).astype(np.int32) << shift
            )
            new_entries |= candidates.astype(np.int32) << 1
            flat_indices = rows[:, None] * visited.shape[1] + candidates
            np.putmask(new_entries, visited.take(flat_indices), _NO_ENTRY)
            visited.ravel()[flat_indices] = True
            beam_entries = np.concatenate([beam_entries, new_entries], axis=1)
            beam_entries.sort()
            beam_entries = beam_entries[:, :beam]

            selected_index = np.arange(len(rows)), (beam_entries & 1).argmin(axis=1)
            selected = beam_entries[selected_index]
            beam_entries[selected_index] = selected | 1
            if not (is_active := selected & 1 == 0).all():
                rows, beam_entries, selected, scaled_queries = (
                    array[is_active]
                    for array in (rows, beam_entries, selected, scaled_queries)
                )
            nodes = (selected & (1 << shift) - 1) >> 1
            steps.append((rows, nodes, selected))
            candidates = self.neighbours.take(nodes, axis=0)

        paths = np.full((len(visited), len(steps)), self.none)
        similarities = np.full(paths.shape, -np.inf)
        step_ids = np.repeat(
            np.arange(len(steps)), [len(expansion[0]) for expansion in steps]
        )
        rows, nodes, selected = map(np.concatenate, zip(*steps))
        paths[rows, step_ids] = nodes
        similarities[rows, step_ids] = (1 - (selected >> shift)) / quantisation_scale
        return paths, similarities

    def range_search(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """For each query, yield the nodes found with a similarity of at least ``min_similarity``.

        A greedy search finds the initial in-range nodes. Starting from these and the query's own
        node in ``query_nodes``, every in-range node is expanded along both incoming and outgoing
        edges, with no limit on the number of results.
        """
        sources, column = np.nonzero(self.neighbours < self.none)
        edges = np.stack([sources, self.neighbours[sources, column]])
        adjacency_bits = np.zeros((self.none, self.none), dtype=bool)
        adjacency_bits[edges, edges[::-1]] = True
        adjacency_bits = np.packbits(adjacency_bits, axis=1)
        # If a query's only starting point is its own node, it needs an in-range edge to expand.
        is_short_edge = (
            self._similarities(self.neighbours, self.vectors[:-1])[sources, column]
            >= min_similarity
        )
        has_short_edge = np.isin(np.arange(self.none), edges[:, is_short_edge])
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE].astype(np.float32)
            paths, similarities = self.greedy_search(batch, beam)
            in_range = similarities >= min_similarity
            is_isolated = np.zeros(len(batch), dtype=bool)
            batch_nodes = (
                paths[:, :0]
                if query_nodes is None
                else query_nodes[start : start + len(batch), None]
            )
            if query_nodes is not None:
                in_range &= paths != batch_nodes
                is_isolated = ~in_range.any(axis=1) & ~has_short_edge[batch_nodes[:, 0]]
            for query_index, matches in enumerate(batch_nodes):
                if not is_isolated[query_index]:
                    matches = np.append(
                        paths[query_index, in_range[query_index]], matches
                    )
                    matches = self._expand(
                        batch[query_index], matches, min_similarity, adjacency_bits
                    )
                yield matches

    def _expand(
        self,
        query: np.ndarray,
        frontier: np.ndarray,
        min_similarity: float,
        adjacency_bits: np.ndarray,
    ) -> np.ndarray:
        unvisited = np.ones(self.none, dtype=bool)
        matches = [frontier]
        unvisited[frontier] = False
        while frontier.size:
            neighbour_mask = np.unpackbits(
                np.bitwise_or.reduce(adjacency_bits[frontier]), count=self.none
            )
            candidates = np.flatnonzero(neighbour_mask.view(bool) & unvisited)
            unvisited[candidates] = False
            frontier = candidates[self.vectors[candidates] @ query >= min_similarity]
            matches.append(frontier)
        return np.concatenate(matches)

    def _similarities(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for ``nodes``, pruning adjacency lists that exceed ``2 * degree``."""
        row, column = np.nonzero(self.neighbours[nodes] < self.none)
        targets, target_indices = np.unique(
            self.neighbours[nodes[row], column], return_inverse=True
        )
        incoming = build_padded_adjacency(
            target_indices, nodes[row], len(targets), self.none
        )
        adjacency = self._distinct(
            targets, np.hstack([self.neighbours[targets], incoming])
        )
        self.neighbours[targets] = adjacency[:, : 2 * degree]
        is_overfull = adjacency[:, 2 * degree] < self.none
        self._prune(targets[is_overfull], adjacency[is_overfull], degree, alpha)

    def _distinct(self, nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
        """Return the adjacency lists without duplicates or self-loops, padded at the end."""
        adjacency = np.sort(adjacency)
        adjacency[
            (np.diff(adjacency, prepend=-1) == 0) | (adjacency == nodes[:, None])
        ] = self.none
        return np.sort(adjacency)

    def _prune(
        self, nodes: np.ndarray, adjacency: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Apply robust pruning, keeping each node's nearest candidates that are not occluded.

        A candidate is occluded if it is ``alpha`` times closer to a selected neighbour than to the
        node. Candidates that also pass with a factor of 1 are selected first, which preserves edges
        out of dense clusters.
        """
        adjacency = self._distinct(nodes, adjacency)
        adjacency = adjacency[
            :, : max(degree, (adjacency < self.none).sum(axis=1).max(initial=0))
        ]
        batch_size = max(1, (1 << 20) // adjacency.shape[1] ** 2)
        for start in range(0, len(nodes), batch_size):
            batch_nodes = nodes[start : start + batch_size]
            candidates = adjacency[start : start + batch_size]
            # For unit vectors, one minus the similarity is half the squared distance.
            distances = 1 - self._similarities(candidates, self.vectors[batch_nodes])
            candidates = np.take_along_axis(candidates, np.argsort(distances), axis=1)
            distances = np.sort(distances)
            vectors = self.vectors[candidates]
            pairwise_similarities = vectors @ vectors.swapaxes(1, 2)
            rows = np.arange(len(batch_nodes))
            distance_to_selected = np.where(
                candidates < self.none, np.float32(np.inf), np.float32(-np.inf)
            )
            selected = np.full((len(batch_nodes), self.neighbours.shape[1]), self.none)
            for slot in range(degree):
                priority = (distance_to_selected > distances).view(np.int8) + (
                    alpha**2 * distance_to_selected > distances
                )
                column = priority.argmax(axis=1)
                selected[:, slot] = np.where(
                    priority[rows, column], candidates[rows, column], self.none
                )
                np.minimum(
                    distance_to_selected,
                    1 - pairwise_similarities[rows, column],
                    out=distance_to_selected,
                )
                distance_to_selected[rows, column] = -np.inf
            self.neighbours[batch_nodes] = np.sort(selected)
