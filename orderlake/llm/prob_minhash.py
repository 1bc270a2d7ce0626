"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

Probability Jaccard similarity (Moulton and Jiang) compares two texts as distributions over shingles, and reduces to
the standard Jaccard index when no shingle repeats. It equals the per-slot collision probability of two ProbMinHash
signatures (Ertl).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from orderlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from orderlake.llm.words import TokenizedWords

WeightedSet = tuple[np.ndarray, np.ndarray]

_MAX_STEPS = 64


@dataclass(frozen=True)
class Shingles:
    """The sorted 64-bit hashes of each text's distinct shingles, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` consecutive words. A shorter or empty text produces a single shingle."""
        words = TokenizedWords.of(texts)
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        bounds = lengths_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(bounds[-1] + width, np.uint64)
        padded[bounds[words.text] + local_indices(words.offsets)] = word_hashes[
            words.codes
        ]
        rolling_hashes = np.zeros(bounds[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(rolling_hashes)]
            )

        hashes = np.concatenate(
            [
                np.sort(rolling_hashes[start : end - width + 1])
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        offsets = lengths_to_offsets(np.diff(bounds) - width + 1)
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts).astype(float),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> WeightedSet:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the exact similarity: the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``."""
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_idx = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[right_idx] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_idx[is_shared]]
    # After sorting by x / y, the maximum is the y term for shingles before i and the x term from i onwards.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_terms = left_weights.sum() - (np.cumsum(x) - x)
    y_terms = right_weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_terms / x + y_terms / y)).sum())


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_slots`` slots for each text.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a random slot, and
    each slot keeps the shingle with the earliest arrival. Sampling stops for a shingle once its arrival time
    reaches the largest slot minimum of its text, so most shingles in a long text need only one draw.
    """
    min_times = np.full(len(shingles) * n_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_idx = parent_indices(shingles.offsets)
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = min(max(n_drawn // 2, 1), _MAX_STEPS)
        random_bits = mix64(
            hashes
            + GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + steps + 1, dtype=np.uint64)[:, None]
        )
        waits = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40))
        waits[0] += elapsed
        cumulative_waits = np.cumsum(waits, axis=0) if steps > 1 else waits
        arrival_times = (cumulative_waits / rates).ravel()
        slots = (
            text_idx * n_slots
            + ((random_bits.view(np.int64) & 0xFFFFFF) * n_slots >> 24)
        ).ravel()
        np.minimum.at(min_times, slots, arrival_times)
        min_idx = np.flatnonzero(arrival_times == min_times[slots])
        signatures[slots[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            arrival_times[-len(hashes) :]
            < min_times.reshape(-1, n_slots).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = cumulative_waits[-1][active]
        n_drawn += steps
    return signatures.reshape(-1, n_slots)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per text and band, hashed from the band index and its signature slots."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slots in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + slots)
    return keys.view(np.int64)
