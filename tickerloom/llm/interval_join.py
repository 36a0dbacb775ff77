"""Similarity-join two sorted blocks of vectors within a task, without materializing all pairs."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Tolerance for bounds checks, so that floating-point error in a bound never misclassifies a pair.
MARGIN = 1e-9

# Up to this interval size, brute-force comparison is faster than splitting further.
_LEAF_VECTORS = 512


class Interval:
    """Consecutive unit ``vectors`` with their grid ``points`` and accumulator indices (``places``)."""

    def __init__(self, vectors: np.ndarray, points: np.ndarray, places: np.ndarray):
        self.vectors = vectors
        self.points = points
        self.places = places
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.centre = vectors.mean(axis=0)
        max_squared_distance = (
            1 + self.centre @ self.centre - 2 * (vectors @ self.centre).min()
        )
        self.radius = np.sqrt(max_squared_distance + MARGIN)

    def __len__(self) -> int:
        return len(self.places)

    @cached_property
    def halves(self) -> list[Interval]:
        arrays = (self.vectors, self.points, self.places)
        return list(map(Interval, *(np.array_split(array, 2) for array in arrays)))


class LinkAccumulator:
    """Track each vector's link count (``links``) and union-find component root (``roots``)."""

    def __init__(self, copies: np.ndarray, threshold: float):
        self.links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))
        self.comparisons = 0
        self._copies = copies
        self._threshold = threshold
        self._epsilon = np.sqrt(2 - 2 * threshold)

    def join(self, one: Interval, other: Interval) -> None:
        """Accumulate the links between two intervals. Pass the same one twice for a self-join."""
        gaps = np.maximum(one.low - other.high, other.low - one.high).clip(0)
        centre_distance = np.linalg.norm(one.centre - other.centre)
        radius_sum = one.radius + other.radius
        # Grid coordinates are in units of epsilon, the maximum distance between linked vectors.
        if (
            gaps @ gaps > 1 + MARGIN
            or centre_distance - radius_sum > self._epsilon + MARGIN
        ):
            return
        if centre_distance + radius_sum < self._epsilon - MARGIN:
            self._link_all(one, other)
        elif max(len(one), len(other)) <= _LEAF_VECTORS:
            self._compare(one, other)
        elif one is other:
            first, second = one.halves
            for pair in ((first, first), (first, second), (second, second)):
                self.join(*pair)
        else:
            shorter, longer = sorted((one, other), key=len)
            for half in longer.halves:
                self.join(shorter, half)

    def _link_all(self, one: Interval, other: Interval) -> None:
        self.links[one.places] += self._copies[other.places].sum()
        if one is other:
            self.links[one.places] -= self._copies[one.places]
        else:
            self.links[other.places] += self._copies[one.places].sum()
        indices = np.concatenate([one.places, other.places])
        self._unite(indices, np.full_like(indices, indices[0]))

    def _compare(self, one: Interval, other: Interval) -> None:
        is_link = one.vectors @ other.vectors.T >= self._threshold
        self.comparisons += is_link.size
        rows, columns = np.divmod(np.flatnonzero(is_link), len(other))
        if one is other:
            rows, columns = rows[rows < columns], columns[rows < columns]
        src, dst = one.places[rows], other.places[columns]
        np.add.at(self.links, src, self._copies[dst])
        np.add.at(self.links, dst, self._copies[src])
        self._unite(src, dst)

    def _unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union the endpoints of each link under the smaller root, with path compression."""
        while (roots_differ := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[roots_differ]]
            dst = self.roots[dst[roots_differ]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents
