"""The cutting-stock problem by column generation.

How many stock lengths are needed to cut a demanded number of pieces of each
size? A column is a pattern: how many pieces of each size one stock length
yields. The linear program starts from the patterns of a single size and asks
a knapsack problem for the pattern that would improve it most, until none does.
"""

from __future__ import annotations

import numpy as np

#: Column generation stops within this share of the proven lower bound.
GAP = 1e-3


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the greatest total value, by dynamic programming over the room used."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = int(np.searchsorted(sizes, room, side="right"))
        if fits:
            totals = best[room - sizes[:fits]] + values[:fits]
            k = int(totals.argmax())
            if totals[k] > best[room]:
                best[room], choice[room] = totals[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), pattern


def relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often each is used, fractions allowed."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = demand / np.diag(patterns)
    while True:
        values = inverse.sum(axis=1)
        worth, pattern = best_pattern(values, sizes, capacity)
        if worth <= 1 + GAP:
            return patterns, amounts
        # The new column enters the basis; the first amount to reach zero leaves.
        change = pattern @ inverse
        ratio = np.full(len(sizes), np.inf)
        grows = change > 1e-9
        ratio[grows] = amounts[grows] / change[grows]
        out = int(ratio.argmin())
        step = ratio[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        patterns[out] = pattern
        leaving = inverse[:, out] / change[out]
        inverse = inverse - np.outer(leaving, change)
        inverse[:, out] = leaving


def plan(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(how many stock lengths, pieces of each size in one) that yield the demand exactly.

    Amounts of the linear program are rounded down; the few pieces left over
    are laid out largest first, each length filled before the next is begun.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes], np.int64)
    found = []
    for pattern, amount in zip(*relaxed(sizes, left.astype(float), capacity)):
        times = int(amount + 1e-6)
        pattern = pattern.round().astype(np.int64)
        used = pattern > 0
        times = min([times, *(left[used] // pattern[used])])
        if times:
            found.append((int(times), pattern))
            left = left - times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        found.append((times, pattern))
        left = left - times * pattern
    return [(times, {int(s): int(n) for s, n in zip(sizes, p) if n}) for times, p in found]
