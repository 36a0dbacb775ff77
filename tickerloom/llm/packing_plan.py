"""Compute a bin-packing plan for training sequences from a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Large pieces are
sorted into equal-count groups and rounded up to each group's maximum length. A linear program finds
the best mix of configurations for this reduced set of sizes. The actual lengths then replace the
rounded ones, and best-fit decreasing packs the small pieces into the remaining capacity.

Every step operates on runs of identical sequences, so its cost depends on the sequence capacity
rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

# A piece is large if its length exceeds this fraction of the sequence capacity.
_LARGE_PIECE_FRACTION = 1 / 16
# The linear program stops within one sequence, or this relative gap, of the lower bound.
_OPTIMALITY_GAP = 2e-4
_TOLERANCE = 1e-9

# Unassigned pieces as (length, count) pairs, sorted by ascending length.
_Pool = list[tuple[int, int]]


class SequenceRun(NamedTuple):
    """A run of ``sequences`` identical sequences, with ``contents`` as (length, repeats) pairs."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, repeats: int, num_sequences: int) -> SequenceRun:
        """Return a run of ``num_sequences`` with ``repeats`` more pieces of ``length`` in each."""
        return SequenceRun(
            num_sequences,
            self.room - length * repeats,
            (*self.contents, (length, repeats)),
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, num_groups: int
) -> list[SequenceRun]:
    """Return runs that together contain exactly ``histogram[length]`` pieces of each length."""
    large_pieces = sorted(
        item
        for item in histogram.items()
        if _LARGE_PIECE_FRACTION < item[0] / capacity < 1
    )
    runs = []
    if large_pieces:
        sizes, demand = _group_and_round_up(large_pieces, num_groups)
        solution = _solve_configuration_lp(sizes, demand, capacity)
        layouts = (
            (np.repeat(sizes, config)[::-1].tolist(), count)
            for config, count in solution
        )
        for slots, count in sorted(layouts, reverse=True):
            runs += _fill_slots(SequenceRun(count, capacity), slots, large_pieces)
    unassigned = Counter(histogram)
    for run in runs:
        for length, repeats in run.contents:
            unassigned[length] -= repeats * run.sequences
    return _best_fit_decreasing(runs, +unassigned, capacity)


def _group_and_round_up(
    large_pieces: _Pool, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's maximum length and piece count, merging groups with the same maximum."""
    lengths, counts = np.array(large_pieces).T
    group_ends = np.unique(
        -(-counts.sum() * np.arange(1, num_groups + 1) // num_groups)
    )
    sizes = lengths[np.searchsorted(counts.cumsum(), group_ends)]
    is_last = np.append(np.diff(sizes) > 0, True)
    return sizes[is_last], np.diff(group_ends[is_last], prepend=0)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (piece counts per size) and their sequence counts, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Starting from one
    size per sequence, it generates better configurations from the dual prices until the solution
    is within the optimality gap of a lower bound.
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands so that ties do not stall the simplex method on degenerate pivots.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    counts, lower_bound = (
        basis_inverse @ perturbed_demand,
        sizes @ perturbed_demand / capacity,
    )
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, counts.sum() / candidate_values.max())
        if counts.sum() - lower_bound <= max(1, _OPTIMALITY_GAP * lower_bound):
            return [
                (config, int(count))
                for config, count in zip(configurations, counts)
                if count >= 1
            ]
        pivot_threshold = 1 + (candidate_values.max() - 1) / 2
        while candidate_values.max() > pivot_threshold:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(counts[eligible_rows] / direction[eligible_rows])
            ]
            multipliers = direction / direction[leaving]
            multipliers[leaving] -= 1 / direction[leaving]
            counts -= multipliers * counts[leaving]
            basis_inverse -= np.outer(multipliers, basis_inverse[leaving])
            configurations[leaving] = entering
            candidate_values = candidates @ basis_inverse.sum(axis=0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_values = np.zeros(capacity + 1)
    best_configs = np.zeros((capacity + 1, len(sizes)))
    # Capacities that differ by less than the smallest size are independent, so batch them.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_values[residuals] + dual_prices, 0
        )
        best_values[capacities] = candidate_values.max(axis=1).clip(0)
        is_positive = best_values[capacities] > 0
        capacities = capacities[is_positive]
        best_items = candidate_values.argmax(axis=1)[is_positive]
        best_configs[capacities] = best_configs[capacities - sizes[best_items]]
        best_configs[capacities, best_items] += 1
    return best_configs[capacity - sizes] + np.eye(len(sizes))


def _fill_slots(
    run: SequenceRun, slots: list[int], pool: _Pool
) -> Iterator[SequenceRun]:
    """Fill each slot with the longest unassigned piece that fits, carrying unused space forward.

    Every piece with a reserved slot is assigned. Leftover space takes extra pieces where they fit,
    so trailing sequences may stay empty. A run is split when a length is exhausted.
    """
    num_unfilled = run.sequences
    max_length = run.room - sum(slots[1:])
    while num_unfilled and (index := bisect_right(pool, max_length, key=itemgetter(0))):
        length, num_pieces = pool.pop(index - 1)
        if num_pieces > num_unfilled:
            pool.insert(index - 1, (length, num_pieces - num_unfilled))
        yield from _fill_slots(
            run.adding(length, 1, min(num_pieces, num_unfilled)), slots[1:], pool
        )
        num_unfilled -= min(num_pieces, num_unfilled)
    if num_unfilled and run.contents:
        yield run._replace(sequences=num_unfilled)


def _best_fit_decreasing(
    runs: list[SequenceRun], unassigned: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    by_free_capacity = attrgetter("room")
    runs = sorted(runs, key=by_free_capacity)
    for length, num_pieces in sorted(unassigned.items(), reverse=True):
        while num_pieces:
            index = bisect_left(runs, length, key=by_free_capacity)
            run = (
                runs.pop(index)
                if index < len(runs)
                else SequenceRun(num_pieces, capacity)
            )
            repeats = min(run.room // length, num_pieces)
            num_filled = min(run.sequences, num_pieces // repeats)
            insort(runs, run.adding(length, repeats, num_filled), key=by_free_capacity)
            if run.contents and num_filled < run.sequences:
                insort(
                    runs,
                    run._replace(sequences=run.sequences - num_filled),
                    key=by_free_capacity,
                )
            num_pieces -= repeats * num_filled
    return runs
