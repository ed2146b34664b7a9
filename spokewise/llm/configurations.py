"""Plan sequence packing from a histogram of piece lengths.

A configuration specifies how many pieces of each length share a sequence. The cutting-stock LP relaxation
minimizes the number of sequences whose configurations cover the histogram (Gilmore and Gomory, 1961). It
is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995) and then rounded. The running time
depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

# (length, piece count) pairs.
Configuration = tuple[tuple[int, int], ...]

# Exponential decay rate of a length's weight as its pieces are covered.
_LEARNING_RATE = 0.3
# Maximum fraction of any length's pieces covered in one step.
_STEP = 0.25
# Configurations from a pricing round are used while their value is at least this fraction of the best.
_PRICING_THRESHOLD = 0.9


def price_knapsack(weights: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack: for each capacity, return the best total weight and one length used (0 if none)."""
    best = np.maximum.accumulate(weights)
    choice = np.maximum.accumulate(
        np.where((weights == best) & (weights > 0), np.arange(len(weights)), 0)
    )
    for capacity in range(2, len(weights)):
        # With two or more pieces, the shortest takes at most half the capacity.
        totals = (
            weights[1 : capacity // 2 + 1]
            + best[capacity - 1 : (capacity - 1) // 2 : -1]
        )
        shortest = totals.argmax()
        if totals[shortest] > best[capacity] * (1 + 1e-12):
            best[capacity], choice[capacity] = totals[shortest], shortest + 1
    return best, choice.tolist()


def solve_lp_relaxation(
    histogram: np.ndarray, *, tolerance: float = 1e-3, max_pricings: int = 500
) -> Counter[Configuration]:
    """Return fractional sequence counts that cover all but a ``tolerance`` fraction of tokens, and no piece twice.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the capacity. Each length is weighted by
    its token count, decayed exponentially by the fraction already covered. One knapsack table prices the best
    configuration containing each length, and each gets an update step if its weight still meets the threshold.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(len(histogram))
    uncovered = histogram.astype(float)
    weights = np.where(histogram > 0, lengths, 0.0)
    solution: Counter[Configuration] = Counter()
    for _ in range(max_pricings):
        if uncovered @ lengths <= tolerance * (histogram @ lengths):
            break
        best, choice = price_knapsack(weights)
        values = np.where(weights > 0, weights + best[::-1], 0)
        threshold = _PRICING_THRESHOLD * best[capacity]
        for first_length in np.argsort(-values, kind="stable")[
            : np.count_nonzero(values >= threshold)
        ].tolist():
            pieces = [first_length]
            free_space = capacity - first_length
            while choice[free_space]:
                pieces.append(choice[free_space])
                free_space -= choice[free_space]
            if not weights[pieces].all() or weights[pieces].sum() < threshold:
                continue
            configuration = tuple(sorted(Counter(pieces).items(), reverse=True))
            amount = min(
                min(_STEP * histogram[n], uncovered[n]) / copies
                for n, copies in configuration
            )
            solution[configuration] += amount
            for n, copies in configuration:
                uncovered[n] -= amount * copies
                uncovered_ratio = uncovered[n] / histogram[n]
                weights[n] = (
                    n * math.exp(_LEARNING_RATE * (uncovered_ratio - 1))
                    if uncovered_ratio > 1e-9
                    else 0
                )
    return solution


def round_solution(
    solution: Counter[Configuration], histogram: np.ndarray
) -> list[tuple[Configuration, int]]:
    """Round a fractional solution to integer sequence counts that pack every piece exactly once.

    Each count is rounded to the nearest integer that the remaining pieces allow. Leftover pieces are
    packed best-fit decreasing, opening new sequences as needed.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    by_free_space: defaultdict[int, list[tuple[Configuration, int]]] = defaultdict(list)

    def add_sequences(configuration: Configuration, count: int) -> None:
        if count:
            by_free_space[
                capacity - sum(n * copies for n, copies in configuration)
            ].append((configuration, count))

    for configuration, amount in solution.most_common():
        num_sequences = min(
            int(amount + 0.5), *(remaining[n] // copies for n, copies in configuration)
        )
        add_sequences(configuration, num_sequences)
        for n, copies in configuration:
            remaining[n] -= num_sequences * copies

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, available = (
                by_free_space[space].pop()
                if space < capacity
                else ((), remaining[length])
            )
            copies = min(space // length, remaining[length])
            num_sequences = min(available, remaining[length] // copies)
            add_sequences((*configuration, (length, copies)), num_sequences)
            if configuration:
                add_sequences(configuration, available - num_sequences)
            remaining[length] -= num_sequences * copies
    return [group for space in sorted(by_free_space) for group in by_free_space[space]]


def plan_sequences(histogram: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that pack exactly the pieces in the histogram."""
    return round_solution(solve_lp_relaxation(histogram), histogram)
