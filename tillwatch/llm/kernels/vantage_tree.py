"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality, two points that
are ``r`` apart differ by at most ``r`` in that distance, so a search only visits subtrees within ``r`` of the
query's distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1

_VANTAGE_TRIALS = 2
_LEAF_POINTS = 96
_QUERIES_PER_COMPARISON = 4096


class HammingBall(NamedTuple):
    """The set of points within Hamming distance ``radius`` of a query, counting only the bits in ``mask``."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        """Return the masked Hamming distance from each point to ``vantage``."""
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).view(np.int8)


def covering_balls(radius: int) -> list[HammingBall]:
    """Return balls of radius 1 or 0 on disjoint bit ranges that together cover every point within ``radius``.

    Fingerprint distances are so concentrated that the triangle inequality prunes poorly at radius 4, but it prunes
    well at radius 1. Any point outside all of these balls is more than ``radius`` away.
    """
    radii = [1] * ((radius + 1) // 2) + [0] * ((radius + 1) % 2)
    # An exact match (radius 0) is more selective for the same number of bits, so allocate it fewer.
    cum_weights = np.cumsum([0, *(3 + r for r in radii)])
    bounds = (64 * cum_weights // cum_weights[-1]).tolist()
    return [
        HammingBall((1 << high) - (1 << low), r)
        for low, high, r in zip(bounds, bounds[1:], radii)
    ]


class _Node(NamedTuple):
    ball: HammingBall
    vantage: np.uint64
    boundary: int
    inner: _Node | int
    outer: _Node | int


class VantagePointTree:
    """An index of distinct ``points`` in numbered ``leaves``, for finding points in the intersection of ``balls``.

    Each node measures distance using the mask of the ball that prunes best at that node. One ball must span all
    bits so that even a dense cluster can be split.
    """

    def __init__(
        self, points: np.ndarray, balls: Sequence[HammingBall], leaf_size: int
    ):
        self._balls = balls
        self._leaf_size = leaf_size
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points)

    def search(
        self, queries: np.ndarray, own_leaf_only: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf index, query indexes)`` for each leaf that may contain matches for those queries.

        With ``own_leaf_only``, each query is routed only to the leaf it falls in.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indexes = stack.pop()
            if not len(indexes):
                continue
            if isinstance(node, int):
                yield node, indexes
                continue
            distances = node.ball.distances(queries.take(indexes), node.vantage)
            radius = 0 if own_leaf_only else node.ball.radius
            stack.append(
                (node.inner, indexes.compress(distances <= node.boundary + radius))
            )
            stack.append(
                (node.outer, indexes.compress(distances > node.boundary - radius))
            )

    def _grow(self, points: np.ndarray) -> _Node | int:
        if len(points) <= self._leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        candidates = points[
            np.random.default_rng(len(points)).integers(
                len(points), size=_VANTAGE_TRIALS
            )
        ]
        _, boundary, ball, vantage = min(
            (
                *_find_best_split(ball.distances(points, vantage), ball.radius),
                ball,
                vantage,
            )
            for ball in self._balls
            for vantage in candidates
        )
        is_inner = ball.distances(points, vantage) <= boundary
        return _Node(
            ball,
            vantage,
            boundary,
            self._grow(points[is_inner]),
            self._grow(points[~is_inner]),
        )


def _find_best_split(distances: np.ndarray, radius: int) -> tuple[float, int]:
    """Return the cost (pairs left to compare) and the boundary of the most balanced split."""
    total = len(distances)
    cum_counts = np.cumsum(np.bincount(distances, minlength=65 + radius))
    boundary = int(np.abs(2 * cum_counts - total).argmin())
    n_inner = int(cum_counts[boundary])
    if n_inner in (0, total):
        return np.inf, boundary
    n_inner_only = int(cum_counts[boundary - radius]) if boundary >= radius else 0
    return (
        n_inner * int(cum_counts[boundary + radius])
        + (total - n_inner) * (total - n_inner_only),
        boundary,
    )


def find_connected_components(
    points: np.ndarray, is_indexed: np.ndarray, ball: HammingBall, radius: int
) -> np.ndarray:
    """Label each of the sorted, distinct ``points`` with the smallest point in its connected component.

    Two points share an edge if they are at most ``radius`` apart. The search finds every edge that lies within
    ``ball`` and has an endpoint flagged in ``is_indexed``. Edges are merged as they are found, so the pairs of a
    dense cluster are never all in memory at once.
    """
    tree = VantagePointTree(
        points[is_indexed], [ball, HammingBall(ALL_BITS, radius)], _LEAF_POINTS
    )
    components = _DisjointSets(len(points))
    for leaf, query_indexes in tree.search(points):
        leaf_points = tree.leaves[leaf]
        point_indexes = np.searchsorted(points, leaf_points)
        for start in range(0, len(query_indexes), _QUERIES_PER_COMPARISON):
            batch = query_indexes[start : start + _QUERIES_PER_COMPARISON]
            matches = np.flatnonzero(
                np.bitwise_count(points[batch, None] ^ leaf_points) <= radius
            )
            if len(matches):
                components.unite(
                    batch[matches // len(leaf_points)],
                    point_indexes[matches % len(leaf_points)],
                )
    return points[components.roots(np.arange(len(points)))]


class _DisjointSets:
    """Vectorized union-find. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        parents = self._parents
        while ((grandparents := parents[parents[members]]) != members).any():
            parents[members] = grandparents
            members = grandparents
        return members

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
