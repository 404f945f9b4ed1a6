"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A pattern is a list of item lengths that fit in one sequence. The linear program chooses how often to use each pattern
so that all items are packed into the fewest sequences. It has one constraint per length, so its size depends on the
capacity and not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np

Pattern = tuple[int, ...]

MAX_ROUNDS = 100

_EPSILON = 1e-7
_PATTERNS_PER_PRICING = 128
_SMOOTHING = 0.8


def first_fit(
    demand: Mapping[int, float], capacity: int, whole: bool
) -> list[tuple[Pattern, float]]:
    """Build patterns and their usage counts with first-fit decreasing.

    Each pattern takes the longest items that fit and is used as often as the remaining demand allows. ``whole``
    requires integer usage counts. Without it, each pattern exhausts one length, so the patterns form a basis.
    """
    remaining, plan = dict(demand), []
    lengths = sorted(length for length in remaining if remaining[length] > 0)
    while lengths:
        item_counts, space, index = Counter(), capacity, len(lengths)
        while index := min(index, bisect_right(lengths, space)):
            index -= 1
            length = lengths[index]
            item_counts[length] = (
                min(space // length, remaining[length]) if whole else space // length
            )
            space -= length * item_counts[length]
        limiting_length = min(
            item_counts, key=lambda length: remaining[length] / item_counts[length]
        )
        usage = (
            remaining[limiting_length] // item_counts[limiting_length]
            if whole
            else remaining[limiting_length] / item_counts[limiting_length]
        )
        for length, count in item_counts.items():
            remaining[length] -= usage * count
            if remaining[length] == 0 if whole else length == limiting_length:
                lengths.remove(length)
        plan.append((tuple(item_counts.elements()), usage))
    return plan


def price_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve the unbounded knapsack pricing problem. Returns the optimum and the best patterns with value above 1.

    The same DP table gives the best pattern containing each length, so one pass yields many new columns.
    """
    item_values = np.zeros(capacity + 1)
    item_values[lengths] = np.maximum(duals, 0)
    best_values = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = item_values[space:0:-1] + best_values[:space]
        remaining_space = int(candidates.argmax())
        best_values[space], last_item[space] = (
            candidates[remaining_space],
            space - remaining_space,
        )

    pattern_values = duals + best_values[capacity - lengths]
    patterns = []
    for row in np.argsort(-pattern_values)[:_PATTERNS_PER_PRICING]:
        if pattern_values[row] > 1 + _EPSILON:
            pattern = [int(lengths[row])]
            space = capacity - pattern[0]
            while space:
                if item_values[last_item[space]] > 0:
                    pattern.append(last_item[space])
                space -= last_item[space]
            patterns.append(tuple(sorted(pattern, reverse=True)))
    return float(best_values[capacity]), patterns


def _invert_basis(
    basis: Sequence[Pattern], row_by_length: Mapping[int, int]
) -> np.ndarray:
    """Invert a first-fit basis. Each pattern is the last to use one length, so forward substitution is enough."""
    last_use = {
        length: index for index, pattern in enumerate(basis) for length in pattern
    }
    residual = np.eye(len(basis))
    inverse = np.empty((len(basis), len(basis)))
    for pivot_length, index in sorted(last_use.items(), key=lambda item: item[1]):
        inverse[index] = residual[row_by_length[pivot_length]] / basis[index].count(
            pivot_length
        )
        for length, count in Counter(basis[index]).items():
            residual[row_by_length[length]] -= count * inverse[index]
    return inverse


def solve_relaxation(
    demand: Mapping[int, int], capacity: int, max_rounds: int
) -> tuple[dict[Pattern, float], float]:
    """Solve the LP relaxation with the revised simplex method.

    Returns fractional pattern usage counts and a proven lower bound on the number of sequences. Stops once the
    objective is within half a sequence of that bound, or after ``max_rounds`` of pricing. Every intermediate basis
    is feasible, so stopping early can only add padding.
    """
    lengths = np.array(sorted(demand))
    row_by_length = {length: row for row, length in enumerate(lengths.tolist())}
    exact_demand = np.array([demand[length] for length in row_by_length], float)
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    perturbed_demand = exact_demand + np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(lengths)
    )
    basis = [
        pattern
        for pattern, _ in first_fit(
            dict(zip(row_by_length, perturbed_demand.tolist())), capacity, whole=False
        )
    ]
    inverse = _invert_basis(basis, row_by_length)
    usage = (inverse * perturbed_demand).sum(axis=1)
    duals = inverse.sum(axis=0)
    best_duals = lengths / capacity
    for _ in range(max_rounds):
        # Smooth the duals toward those of the best bound so far to limit oscillation (Wentges, 1997).
        smoothed_duals = np.maximum(
            _SMOOTHING * best_duals + (1 - _SMOOTHING) * duals, 0
        )
        max_value, patterns = price_patterns(lengths, smoothed_duals, capacity)
        best_duals = max(best_duals, smoothed_duals / max_value, key=exact_demand.dot)
        if usage.sum() - best_duals @ exact_demand < 0.5:
            break
        for pattern in patterns:
            rows = [row_by_length[length] for length in pattern]
            gain = duals[rows].sum() - 1
            if gain > _EPSILON / 2:
                direction = inverse[:, rows].sum(axis=1)
                candidate_rows = np.flatnonzero(direction > _EPSILON)
                leaving = candidate_rows[
                    (usage[candidate_rows] / direction[candidate_rows]).argmin()
                ]
                step = usage[leaving] / direction[leaving]
                pivot = inverse[leaving] / direction[leaving]
                nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
                inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot
                usage = np.maximum(usage - step * direction, 0)
                duals -= gain * pivot
                inverse[leaving], usage[leaving], basis[leaving] = pivot, step, pattern
    return dict(zip(basis, usage.tolist())), float(best_duals @ exact_demand)


def plan_patterns(
    demand: Mapping[int, int], capacity: int, max_rounds: int = MAX_ROUNDS
) -> list[tuple[Pattern, int]]:
    """Return patterns and usage counts that pack exactly ``demand[length]`` items of each length.

    The solution to the LP relaxation is rounded down, and the few remaining items are packed with first fit.
    """
    if not all(1 <= length <= capacity for length in demand):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    remaining, plan = dict(demand), Counter()
    for pattern, fractional_usage in (
        solve_relaxation(demand, capacity, max_rounds)[0].items() if demand else ()
    ):
        item_counts = Counter(pattern)
        plan[pattern] = min(
            int(fractional_usage + 1e-3),
            *(remaining[length] // count for length, count in item_counts.items()),
        )
        for length, count in item_counts.items():
            remaining[length] -= plan[pattern] * count
    for pattern, usage in first_fit(remaining, capacity, whole=True):
        plan[pattern] += usage
    return sorted((+plan).items(), reverse=True)
