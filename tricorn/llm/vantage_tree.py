"""A vantage-point tree over 64-bit fingerprints, built and traversed one level at a time.

Each node partitions fingerprints by Hamming distance from its vantage point: those within its
radius go to the inner child and the rest to the outer child (Yianilos, "Data Structures and
Algorithms for Nearest Neighbor Search in General Metric Spaces", 1993). By the triangle inequality,
if two fingerprints differ in ``reach`` bits, their distances to the vantage point differ by at most
``reach``. A fingerprint further than that from the boundary cannot have a match on the other side,
so that branch is pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_DISTANCES = np.arange(65)
_NUM_VANTAGE_CANDIDATES = 4

MaskedMetric = tuple[int, int]
"""A bit mask and the maximum Hamming distance of a matching pair over the masked bits."""


def build_forest_metrics(num_trees: int, max_distance: int) -> list[list[MaskedMetric]]:
    """Build per-tree metrics so every pair within ``max_distance`` shares a leaf in some tree.

    Distances over all 64 bits concentrate around 32, which makes pruning ineffective. By the
    pigeonhole principle, a close pair is closer still on one of ``num_trees`` disjoint bit ranges,
    so each tree can also split on its own range with a much tighter bound.
    """
    bit_offsets = [64 * tree // num_trees for tree in range(num_trees + 1)]
    return [
        [
            ((1 << high) - (1 << low), max_distance // num_trees),
            ((1 << 64) - 1, max_distance),
        ]
        for low, high in zip(bit_offsets, bit_offsets[1:])
    ]


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth. Node ``i`` has inner child ``2i`` and outer child ``2i + 1``."""

    vantage: np.ndarray
    mask: np.ndarray
    radius: np.ndarray
    reach: np.ndarray

    def beyond_radius(self, points: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count(
            (points ^ self.vantage[node_ids]) & self.mask[node_ids]
        )
        return distance - self.radius[node_ids]


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Its shape affects the number of comparisons, but not the results."""

    levels: list[_TreeLevel]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_size: int, metrics: Sequence[MaskedMetric]
    ) -> VantageTree:
        """Build a tree over ``uint64`` points with about ``leaf_size`` points per leaf."""
        rng = np.random.default_rng(0)
        node_ids = np.zeros(len(points), dtype=np.int64)
        levels = []
        while len(points) > leaf_size << len(levels):
            levels.append(
                _find_best_splits(points, node_ids, 1 << len(levels), metrics, rng)
            )
            node_ids = 2 * node_ids + (levels[-1].beyond_radius(points, node_ids) > 0)
        return cls(levels)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the id of each point's primary leaf."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        for level in self.levels:
            node_ids = 2 * node_ids + (level.beyond_radius(points, node_ids) > 0)
        return node_ids

    def route(
        self, points: np.ndarray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(leaf id, point index, is_indexed)`` arrays, one entry per leaf assignment.

        A point marked ``is_indexed`` is indexed in exactly one leaf and replicated as a probe
        across boundaries within ``reach``. Every matching pair that includes an indexed point
        shares a leaf in which one of the two is indexed.
        """
        node_ids = np.zeros(len(points), dtype=np.int64)
        point_indices = np.arange(len(points))
        for level in self.levels:
            margin = level.beyond_radius(points[point_indices], node_ids)
            max_distance = level.reach[node_ids]
            inside = margin <= max_distance
            # Indexed pairs need only one comparison, so inner indexed points skip the outer child.
            outside = margin > np.where(is_indexed, 0, -max_distance)
            node_ids = np.concatenate([2 * node_ids[inside], 2 * node_ids[outside] + 1])
            point_indices = np.concatenate(
                [point_indices[inside], point_indices[outside]]
            )
            is_indexed = np.concatenate(
                [(is_indexed & (margin <= 0))[inside], is_indexed[outside]]
            )
        return node_ids, point_indices, is_indexed


def _find_best_splits(
    points: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    metrics: Sequence[MaskedMetric],
    rng: np.random.Generator,
) -> _TreeLevel:
    """Sample vantage points for each node and choose the split with the fewest candidate pairs."""
    best = _TreeLevel(
        *(
            np.zeros(num_nodes, dtype)
            for dtype in (np.uint64, np.uint64, np.int16, np.int16)
        )
    )
    min_pair_counts = np.full(num_nodes, np.inf)
    for mask, max_distance in list(metrics) * _NUM_VANTAGE_CANDIDATES:
        vantage = np.zeros(num_nodes, np.uint64)
        shuffled = rng.permutation(len(points))
        vantage[node_ids[shuffled]] = points[shuffled]
        distance = np.bitwise_count((points ^ vantage[node_ids]) & np.uint64(mask))
        histogram = np.bincount(
            node_ids * len(_DISTANCES) + distance, minlength=num_nodes * len(_DISTANCES)
        )
        inner_counts = histogram.reshape(num_nodes, -1).cumsum(axis=1)
        outer_counts = inner_counts[:, -1:] - inner_counts
        pair_counts = inner_counts * inner_counts.take(
            _DISTANCES + max_distance, axis=1, mode="clip"
        )
        pair_counts += outer_counts * outer_counts.take(
            _DISTANCES - max_distance, axis=1, mode="clip"
        )
        improved = pair_counts.min(axis=1) < min_pair_counts
        min_pair_counts[improved] = pair_counts.min(axis=1)[improved]
        best.vantage[improved], best.radius[improved] = (
            vantage[improved],
            pair_counts.argmin(axis=1)[improved],
        )
        best.mask[improved], best.reach[improved] = mask, max_distance
    return best
