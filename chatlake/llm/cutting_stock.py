"""Patterns that fill containers with items of given sizes, by column generation."""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable pattern within the capacity, as a count for each size."""
    worth, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = int(np.searchsorted(sizes, room, "right"))
        worth[room] = worth[room - 1]
        if n:
            with_item = worth[room - sizes[:n]] + values[:n]
            k = int(with_item.argmax())
            if with_item[k] > worth[room]:
                worth[room], chosen[room] = with_item[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if (k := chosen[room]) < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= sizes[k]
    return float(worth[capacity]), pattern


def linear_program(sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 2e-3, steps: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns, and how often to use each so that all items are packed with the fewest containers.

    Revised simplex from one-size patterns; a knapsack prices the next column.
    Ends within the relative gap of the optimum.
    """
    fits = capacity // sizes
    columns, inverse, use = np.diag(fits), np.diag(1.0 / fits), counts / fits
    for _ in range(steps):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = pattern
    return columns, use


def patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How many containers to fill with which count of each size, all items exactly once.

    The linear program is rounded down; what is left over is packed greedily,
    largest first. Sizes ascend and are at most the capacity.
    """
    if not len(sizes):
        return []
    columns, use = linear_program(sizes, counts, capacity)
    times = np.floor(use + 1e-6).astype(np.int64)
    left = counts - columns @ times
    while (over := np.flatnonzero(left < 0)).size:  # rounding noise only
        k = np.flatnonzero((columns[over[0]] > 0) & (times > 0))[0]
        times[k] -= 1
        left += columns[:, k]
    out = [(int(n), columns[:, k].copy()) for k, n in enumerate(times) if n]
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in np.flatnonzero(left)[::-1]:
            if n := min(left[k], room // sizes[k]):
                pattern[k], room = n, room - n * sizes[k]
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((n, pattern))
        left = left - n * pattern
    return out
