"""Find duplicate byte windows using a sparse suffix array, radix-sorted to a fixed depth.

A window is the first ``depth`` bytes of a suffix. Its anchor (minimizer) is the position within it with the lowest
hash, so equal windows have their anchor at the same offset, and adjacent windows usually share an anchor. Two windows
are equal if and only if they match on both sides of their anchors. Sorting only the suffixes that start at an anchor,
and the reversed prefixes that end there, is therefore enough to group all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import GOLDEN_GAMMA

DIGIT_BYTES = 4
WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to the start of the data."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchored_runs(data: np.ndarray, offsets: np.ndarray, depth: int, core: int) -> Runs:
    """Assign each window that lies within a single text to exactly one run.

    Every window extends at least ``core`` bytes from its anchor.
    """
    if len(data) < depth:
        return Runs(*np.zeros((3, 0), np.int64))
    changes, anchors = np.concatenate(
        list(_find_anchor_changes(data, depth, core)), axis=1
    )
    n_windows = len(data) - depth + 1
    starts = np.union1d(changes, offsets[offsets < n_windows])
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    run_lengths = (
        np.minimum(np.append(starts[1:], n_windows), text_ends - depth + 1) - starts
    )
    starts = starts[run_lengths > 0]
    run_lengths = run_lengths[run_lengths > 0]
    return Runs(
        starts, run_lengths, anchors[np.searchsorted(changes, starts, "right") - 1]
    )


def radix_sort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:start + length]`` within their buckets, most significant digit first.

    Each bucket must be contiguous. Returns the sort order and the longest common prefix (LCP) array: the number of
    leading bytes each sorted string shares with the previous one, or -1 at the start of a bucket. Each pass sorts
    only the groups that are still tied, by their next four bytes.
    """
    digits_at = _sliding_integers(np.append(data, np.uint8(0)), ">u4")
    order = np.arange(len(starts))
    lcp = np.full(len(starts), -1)
    is_group_start = np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])
    depth = 0
    while len(tied := np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))):
        rows = order[tied]
        size = np.minimum(lengths[rows] - depth, DIGIT_BYTES)
        digit = digits_at[starts[rows] + depth].astype(np.int64) & (
            -1 << 8 * (DIGIT_BYTES - size)
        )
        sort_indices = np.argsort(
            np.cumsum(is_group_start[tied]) << 35 | digit << 3 | size, kind="stable"
        )
        order[tied], digit, size = (
            rows[sort_indices],
            digit[sort_indices],
            size[sort_indices],
        )

        suffix_bytes = np.searchsorted(
            [1, 1 << 8, 1 << 16, 1 << 24], digit[1:] ^ digit[:-1], "right"
        )
        prefix_bytes = np.minimum(
            DIGIT_BYTES - suffix_bytes, np.minimum(size[1:], size[:-1])
        )
        is_split = (prefix_bytes < DIGIT_BYTES) & ~is_group_start[tied[1:]]
        lcp[tied[1:][is_split]] = depth + prefix_bytes[is_split]
        is_group_start[tied[1:][is_split]] = True
        depth += DIGIT_BYTES
    return order, lcp


def group_windows(
    data: np.ndarray, runs: Runs, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal windows within each bucket and return two masks indexed by window start position.

    The first marks windows that have a duplicate. The second marks the first occurrence of each distinct window.
    """
    anchor_offsets = runs.anchor - runs.start
    right_order, right_lcp = radix_sort(
        data, runs.anchor, runs.windows + depth - 1 - anchor_offsets, buckets
    )
    left_order, left_lcp = radix_sort(
        data[::-1], len(data) - runs.anchor, anchor_offsets, buckets
    )
    right_rank = np.argsort(right_order)
    left_rank = np.argsort(left_order)

    has_duplicate, is_first_occurrence = np.zeros((2, len(data)), bool)
    for offset in range(
        (anchor_offsets - runs.windows).min() + 1, anchor_offsets.max() + 1
    ):
        run_indices = np.flatnonzero(
            (anchor_offsets >= offset) & (anchor_offsets - runs.windows < offset)
        )
        left_group = np.cumsum(left_lcp < offset)[left_rank[run_indices]]
        right_group = np.cumsum(right_lcp < depth - offset)[right_rank[run_indices]]
        groups = np.unique_all(left_group << 32 | right_group)
        window_starts = runs.anchor[run_indices] - offset
        has_duplicate[window_starts] = groups.counts[groups.inverse_indices] > 1
        is_first_occurrence[window_starts[groups.indices]] = True
    return has_duplicate, is_first_occurrence


def _find_anchor_changes(
    data: np.ndarray, depth: int, core: int
) -> Iterator[np.ndarray]:
    """Yield a two-row array per chunk: the window positions where the anchor changes, and the new anchors."""
    previous_anchor = -1
    for start in range(0, len(data) - depth + 1, WINDOWS_PER_CHUNK):
        chunk = data[start : start + WINDOWS_PER_CHUNK + depth - 1]
        prefixes = _sliding_integers(chunk, "<u8") << np.uint64(8 * max(8 - core, 0))
        keys = (prefixes * GOLDEN_GAMMA) & ~_POSITION_MASK | np.arange(
            start, start + len(chunk), dtype=np.uint64
        )
        anchors = (
            _sliding_minimum(keys, depth - core + 1)[: len(chunk) - depth + 1]
            & _POSITION_MASK
        ).view(np.int64)
        changes = np.flatnonzero(np.diff(anchors, prepend=previous_anchor))
        previous_anchor = anchors[-1]
        yield np.stack([start + changes, anchors[changes]])


def _sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` integer at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
