"""Bin packing of pieces with known lengths, using the linear grouping of Fernandez de la Vega and Lueker (1981).

The plan is computed from a length histogram, so its cost and size depend on the capacity rather than the corpus size.
"""

from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_REPACKINGS = 5
_FULL_SHARE = 0.999
_MAX_PASSES = 200
_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 2e-4
"""Allowed gap between the fractional solution and its proven lower bound, relative to the total sequence count."""


@dataclass(frozen=True)
class Layout:
    """A run of ``count`` sequences with identical ``contents``: (length, number of pieces) pairs in offset order."""

    count: int
    contents: tuple[tuple[int, int], ...]
    free: int

    def adding(self, count: int, length: int, n_pieces: int) -> "Layout":
        """Return a layout for ``count`` of these sequences, each extended with ``n_pieces`` pieces of ``length``."""
        return Layout(
            count, (*self.contents, (length, n_pieces)), self.free - length * n_pieces
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    """Return layouts that hold exactly the pieces in ``histogram``, which maps length to piece count.

    Pieces longer than ``small_fraction`` of the capacity are large. They are split into ``n_groups`` groups of equal
    cardinality and rounded up to the longest length in their group. A linear programme finds the best configurations
    of the rounded sizes, which are then filled with the actual pieces. Best fit adds the small pieces, and the few
    large ones left over from rounding down the fractional solution.

    Rounding leaves unused space, so pieces in underfilled sequences are repacked. There are fewer of them, so the
    grouping is finer. The plan with the fewest sequences is returned.
    """
    plans = [_plan_by_linear_grouping(histogram, capacity, n_groups, small_fraction)]
    for _ in range(_REPACKINGS):
        full_layouts = [
            layout
            for layout in plans[-1]
            if capacity - layout.free >= _FULL_SHARE * capacity
        ]
        remaining = Counter(histogram) - _count_piece_lengths(full_layouts)
        plans.append(
            full_layouts
            + _plan_by_linear_grouping(remaining, capacity, n_groups, small_fraction)
        )
    return min(plans, key=lambda layouts: sum(layout.count for layout in layouts))


def _plan_by_linear_grouping(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    groups = _build_linear_groups(large_counts, n_groups)
    demands = {size: sum(count for _, count in queue) for size, queue in groups.items()}
    layouts = [
        layout
        for sizes, count in _solve_configuration_lp(demands, capacity)
        for layout in _fill_configuration(sizes, count, groups, capacity)
    ]
    remaining = Counter(histogram) - _count_piece_lengths(layouts)
    for length in sorted(remaining, reverse=True):
        _pack_best_fit(layouts, length, remaining[length], capacity)
    return layouts


def _count_piece_lengths(layouts: list[Layout]) -> Counter[int]:
    """Return the histogram of piece lengths in ``layouts``."""
    histogram = Counter()
    for layout in layouts:
        for length, n_pieces in layout.contents:
            histogram[length] += layout.count * n_pieces
    return histogram


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) pairs of the pieces rounded up to it, longest first."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queue = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(count, free_slots)
            queue.append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return each configuration's sizes and integer sequence count, using simplex with column generation."""
    if not demands:
        return []
    sizes = np.array(list(demands))
    # Equal demands make the LP degenerate. A small random perturbation keeps the simplex from stalling.
    rhs = np.array(list(demands.values())) + np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(sizes)
    )
    basis = np.diag(capacity // sizes).astype(float)
    pool = basis.copy()
    inverse = np.diag(1 / basis.diagonal())
    # Every basis is feasible, so the iteration limit can only affect optimality.
    for _ in range(_MAX_PASSES):
        _pivot_to_optimum(basis, inverse, pool, rhs)
        dual_prices = inverse.sum(axis=0)
        counts = inverse @ rhs
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        values = candidates @ dual_prices
        if counts.sum() * (1 - 1 / values.max()) <= max(
            0.5, _OPTIMALITY_GAP * counts.sum()
        ):
            break
        pool = np.vstack(
            [pool[pool @ dual_prices > 0.98], candidates[values > 1 + _TOLERANCE]]
        )
    rounded_solution = zip(
        basis.astype(int), np.floor(counts + 0.01).astype(int).tolist()
    )
    return [
        (np.repeat(sizes, piece_counts).tolist(), count)
        for piece_counts, count in rounded_solution
        if count > 0
    ]


def _pivot_to_optimum(
    basis: np.ndarray, inverse: np.ndarray, pool: np.ndarray, rhs: np.ndarray
) -> None:
    """Pivot configurations from the pool into the basis, in place, until none improves the objective."""
    while (values := pool @ inverse.sum(axis=0)).max() > 1 + _TOLERANCE:
        entering = pool[values.argmax()]
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            ((inverse[eligible_rows] @ rhs) / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    max_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    step = int(sizes.min())
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        remaining = capacities[:, None] - sizes
        choices = np.where(
            remaining >= 0, max_value[np.maximum(remaining, 0)] + dual_prices, -np.inf
        )
        best = choices.max(axis=1)
        max_value[capacities], last_added[capacities] = np.maximum(best, 0), np.where(
            best > 0, choices.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfinished := np.flatnonzero(last_added[capacities] >= 0)):
        added = last_added[capacities[unfinished]]
        configurations[unfinished, added] += 1
        capacities[unfinished] -= sizes[added]
    return configurations


def _fill_configuration(
    sizes: list[int], count: int, groups: Mapping[int, deque], capacity: int
) -> Iterator[Layout]:
    """Fill ``count`` sequences of one configuration with actual pieces, removing them from ``groups``."""
    runs = [((), count)]
    for size in sizes:
        runs = [
            ((*lengths, *taken), n_sequences)
            for lengths, demand in runs
            for taken, n_sequences in _take_pieces(groups[size], demand)
        ]
    for lengths, n_sequences in runs:
        if lengths:
            yield Layout(
                n_sequences, tuple(Counter(lengths).items()), capacity - sum(lengths)
            )


def _take_pieces(
    queue: deque[tuple[int, int]], demand: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Dequeue one piece for each of ``demand`` sequences, yielding runs of equal piece length.

    If the queue is exhausted, the remaining sequences get no piece.
    """
    while demand and queue:
        length, count = queue.popleft()
        if count > demand:
            queue.appendleft((length, count - demand))
        yield (length,), min(count, demand)
        demand -= min(count, demand)
    if demand:
        yield (), demand


def _pack_best_fit(
    layouts: list[Layout], length: int, count: int, capacity: int
) -> None:
    """Add pieces of one length to ``layouts`` in place using best fit, one run of identical sequences at a time."""
    while count:
        candidates = [
            (layout.free, index)
            for index, layout in enumerate(layouts)
            if layout.free >= length
        ]
        target = (
            layouts.pop(min(candidates)[1])
            if candidates
            else Layout(count, (), capacity)
        )
        per_sequence = min(target.free // length, count)
        n_sequences = min(target.count, count // per_sequence)
        layouts.append(target.adding(n_sequences, length, per_sequence))
        if candidates and n_sequences < target.count:
            layouts.append(
                Layout(target.count - n_sequences, target.contents, target.free)
            )
        count -= n_sequences * per_sequence
