"""Bin packing on a histogram of sizes: Martello-Toth dominance reduction followed by best-fit decreasing.

Bins with identical contents are processed together, so time and memory depend on the capacity rather than the
number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of bins that each hold the same ``(size, copies)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return patterns that together pack exactly ``histogram[size]`` items of each size from 1 to ``capacity``."""
    if not all(1 <= size <= capacity for size in histogram):
        raise ValueError(f"Sizes must lie between 1 and {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return the bins guaranteed to be part of some optimal packing, and the remaining item counts.

    ``counts`` is indexed by size up to the capacity. Removing items only eliminates alternatives, so a dominant
    bin is repeated until its items run out, which may make another bin dominant.
    """
    counts, fixed, prev_n_fixed = counts.copy(), [], -1
    while len(fixed) > prev_n_fixed:
        prev_n_fixed = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_items := _find_dominant_items(counts, size)) is not None
            ):
                contents = Counter([size, *dominant_items])
                n_bins = min(
                    int(counts[item_size]) // copies
                    for item_size, copies in contents.items()
                )
                for item_size, copies in contents.items():
                    counts[item_size] -= n_bins * copies
                fixed.append(BinPattern(tuple(contents.items()), n_bins))
    return fixed, counts


def best_fit(counts: np.ndarray) -> list[BinPattern]:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    capacity = len(counts) - 1
    by_free_space: list[list[BinPattern]] = [[] for _ in counts]
    by_free_space[capacity].append(BinPattern((), int(counts.sum())))
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining, free_space = int(counts[size]), size
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            contents, n_bins = by_free_space[free_space].pop()
            copies = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // copies)
            by_free_space[free_space - copies * size].append(
                BinPattern((*contents, (size, copies)), n_filled)
            )
            if n_filled < n_bins:
                by_free_space[free_space].append(
                    BinPattern(contents, n_bins - n_filled)
                )
            remaining -= n_filled * copies
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]


def _find_dominant_items(counts: np.ndarray, size: int) -> list[int] | None:
    """Return up to two items that are optimal to pack with an item of ``size``, or ``None`` if this is unproven.

    They dominate an alternative if its items fit in the space they occupy, because a packing that uses the
    alternative then stays feasible when the two sets are swapped.
    """
    free_space = len(counts) - 1 - size
    candidate_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    items = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    if not len(items):
        return []
    largest, others = int(items[-1]), items[:-1]
    if largest == free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    second = int(others[others <= free_space - largest].max(initial=0))
    if _max_pair_sum(items[items > second], free_space) > largest:
        return None
    return [largest, second] if second else [largest]


def _max_pair_sum(items: np.ndarray, limit: int) -> int:
    """Return the largest pair sum not exceeding ``limit``, or 0 if none. ``items`` must be sorted ascending."""
    pair_indices = np.searchsorted(items, limit - items, "right") - 1
    return int(
        (items + items[pair_indices])[pair_indices > np.arange(len(items))].max(
            initial=0
        )
    )
