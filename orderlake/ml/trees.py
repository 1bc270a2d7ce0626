"""NumPy routines for gradient-boosted trees: per-block aggregation, split finding and leaf value updates.

Input rows are passed as ``codes``, a features-by-rows matrix of bin indices. All aggregates are plain sums,
so partial results from any number of row blocks add up to the result for the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Losses and derivatives are quantized to this step so that their sums are exact and independent of partitioning.
PRECISION = 2.0**-16


@dataclass
class Tree:
    """A decision tree that may split on ``features``.

    The root is leaf 0. The n-th split, ``(leaf, feature, low, high)``, moves the rows of ``leaf`` whose bin index
    is in ``[low, high]`` to the new leaf n; that range either starts at 0 or covers a single bin. ``open_leaves``
    lists the leaves that may still be split.
    """

    features: list[int]
    splits: list[tuple[int, int, int, int]] = field(default_factory=list)
    open_leaves: list[int] = field(default_factory=lambda: [0])
    values: list[float] = field(default_factory=list)

    @property
    def size(self) -> int:
        return len(self.splits) + 1

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        row_masks = _RowMasks(codes)
        return row_masks.numbered(row_masks.by_leaf(self))


class _RowMasks:
    """Subsets of a block's rows as bitmasks, eight rows per byte. Split condition masks are cached across trees."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        # Pad masks to whole 64-bit words so that rows can be counted with a per-word popcount.
        self._flags = np.arange(-(-codes.shape[1] // 64) * 64) < codes.shape[1]
        self.all = np.packbits(self._flags)
        self._passing: dict[tuple[int, int, int], np.ndarray] = {}

    def by_leaf(self, tree: Tree) -> np.ndarray:
        """Return one row mask per leaf."""
        masks = np.empty((tree.size, len(self.all)), np.uint8)
        masks[0] = self.all
        leaf_masks = list(masks)
        for new_leaf_mask, (leaf, feature, low, high) in zip(
            leaf_masks[1:], tree.splits
        ):
            if (split_mask := self._passing.get((feature, low, high))) is None:
                (np.equal if low else np.less_equal)(
                    self.codes[feature], high, self._flags[: self.codes.shape[1]]
                )
                split_mask = self._passing[feature, low, high] = np.packbits(
                    self._flags
                )
            leaf_masks[leaf] ^= np.bitwise_and(
                leaf_masks[leaf], split_mask, new_leaf_mask
            )
        return masks

    def sizes(self, masks: np.ndarray) -> list[int]:
        return (
            np.bitwise_count(masks.view(np.uint64))
            .sum(axis=1, dtype=np.uint32)
            .tolist()
        )

    def listed(self, mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(mask).view(bool))

    def numbered(self, masks: np.ndarray) -> np.ndarray:
        """Return the index of the mask that contains each row, or 0 if none does.

        ``masks`` must be disjoint, and is overwritten in place as the indices are built bit by bit.
        """
        indices = np.zeros(self.codes.shape[1], np.min_scalar_type(len(masks)))
        for bit in reversed(range((len(masks) - 1).bit_length())):
            masks, upper = masks[: 1 << bit], masks[1 << bit :]
            masks[: len(upper)] |= upper
            indices += indices
            indices += np.unpackbits(np.bitwise_or.reduce(upper), count=len(indices))
        return indices


def add_tree_predictions(
    log_odds: np.ndarray, trees: Sequence[Tree], codes: np.ndarray
) -> np.ndarray:
    """Return a copy of ``log_odds`` with the predictions of ``trees`` added."""
    row_masks = _RowMasks(codes)
    log_odds = log_odds.copy()
    for tree in trees:
        log_odds += np.array(tree.values).take(
            row_masks.numbered(row_masks.by_leaf(tree)), mode="wrap"
        )
    return log_odds


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient and hessian of each row's weighted log loss as a ``(2, n_rows)`` array."""
    probabilities = sigmoid(log_odds)
    derivatives = weights * np.stack(
        [probabilities - labels, probabilities * (1 - probabilities)]
    )
    return np.rint(derivatives / PRECISION) * PRECISION


def log_loss(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss summed over all rows."""
    losses = weights * (np.logaddexp(0, log_odds) - labels * log_odds)
    return np.rint(losses / PRECISION).sum() * PRECISION


def build_histograms(
    trees: Sequence[Tree],
    widths: np.ndarray,
    codes: np.ndarray,
    row_derivatives: np.ndarray,
) -> list[np.ndarray]:
    """Build each tree's histogram of gradient sums, hessian sums and row counts by open leaf and bin.

    The bins of a tree's features are concatenated along the last axis.
    """
    row_masks = _RowMasks(codes)
    derivs = _PackedDerivatives(row_derivatives)
    root_hists = [
        derivs.summed(derivs.packed, [bins.astype(np.intp)], width)
        for bins, width in zip(codes, widths)
    ]
    return [
        _build_tree_histogram(
            tree, widths[tree.features], row_masks, derivs, root_hists
        )
        for tree in trees
    ]


def _build_tree_histogram(
    tree: Tree,
    widths: np.ndarray,
    row_masks: _RowMasks,
    derivs: _PackedDerivatives,
    root_hists: Sequence[np.ndarray],
) -> np.ndarray:
    """Build the histogram of one tree's open leaves.

    Most rows tend to fall in one leaf, so the largest leaf is computed by histogram subtraction when that is cheaper.
    """
    root_hist = np.hstack([root_hists[feature] for feature in tree.features])
    if not tree.splits:
        return root_hist[:, None]
    masks = row_masks.by_leaf(tree)[tree.open_leaves]
    sizes = row_masks.sizes(masks)
    largest = np.argmax(sizes)
    n_closed_rows = row_masks.codes.shape[1] - sum(sizes)
    use_subtraction = sizes[largest] > n_closed_rows
    open_mask = np.bitwise_or.reduce(masks)
    row_ids = row_masks.listed(
        row_masks.all ^ masks[largest] if use_subtraction else open_mask
    )

    # Accumulate closed leaves in the largest leaf's slot, so that the slots together cover all rows outside that leaf.
    masks[largest] |= row_masks.all ^ open_mask
    offsets = np.cumsum(widths) - widths
    n_bins = widths.sum()
    leaf_offsets = row_masks.numbered(masks).take(row_ids).astype(np.intp) * n_bins
    cells = [
        leaf_offsets + row_masks.codes[feature].take(row_ids, mode="wrap")
        for feature in tree.features
    ]
    hist = derivs.summed(
        derivs.packed.take(row_ids), cells, len(sizes) * n_bins, offsets
    ).reshape(3, len(sizes), n_bins)
    if use_subtraction:
        hist[:, largest] = root_hist - hist.sum(axis=1)
    return hist


class _PackedDerivatives:
    """Each row's gradient and hessian packed into one complex number, so that a single pass sums both.

    If the sums remain exact, each hessian is also offset by a ``unit`` larger than the total hessian, which encodes
    the row count in the same sum.
    """

    def __init__(self, row_derivatives: np.ndarray):
        gradients, hessians = row_derivatives
        unit = 2.0 ** int(hessians.sum()).bit_length()
        self.unit = unit if unit * (len(gradients) + 1) / PRECISION <= 2.0**53 else 0.0
        self.packed = gradients + 1j * (hessians + self.unit)

    def summed(
        self,
        packed: np.ndarray,
        cells: Sequence[np.ndarray],
        length: int,
        offsets: Sequence[int] = (0,),
    ) -> np.ndarray:
        """Return the gradient sum, hessian sum and row count per histogram cell.

        Each index array in ``cells`` is relative to the corresponding entry in ``offsets``.
        """
        sums = np.zeros(length, complex)
        counts = np.zeros(length)
        for indices, offset in zip(cells, offsets, strict=True):
            np.add.at(sums[offset:], indices, packed)
            if not self.unit:
                counts += np.bincount(indices + offset, minlength=length)
        counts = np.floor(sums.imag / self.unit) if self.unit else counts
        return np.array([sums.real, sums.imag - counts * self.unit, counts])


def grow(
    tree: Tree,
    histogram: np.ndarray,
    widths: np.ndarray,
    is_ordered: np.ndarray,
    *,
    l2: float,
    min_gain: float,
    min_leaf_rows: int,
    max_leaves: int,
) -> None:
    """Split the open leaves in descending order of gain, using the aggregated output of :func:`build_histograms`.

    Each bin defines one candidate split: a threshold split for an ordered feature, and one-vs-rest otherwise.
    """
    feature_widths = widths[tree.features]
    features = np.repeat(tree.features, feature_widths)
    bins = np.arange(len(features))
    high = bins - np.repeat(np.cumsum(feature_widths) - feature_widths, feature_widths)
    low = np.where(is_ordered[features], 0, high)

    cumulative = histogram.cumsum(axis=2)
    parent = cumulative[:, :, feature_widths[0] - 1, None]
    left = cumulative - (cumulative - histogram).take(bins - high + low, axis=2)
    right = parent - left

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] ** 2 / (node_sums[1] + l2 + PRECISION)

    gains = score_node(left) + score_node(right) - score_node(parent)
    gains[np.minimum(left[2], right[2]) < min_leaf_rows] = -np.inf

    candidates = sorted(
        zip(gains.max(axis=1), gains.argmax(axis=1), tree.open_leaves), reverse=True
    )
    tree.open_leaves = []
    for gain, best_bin, leaf in candidates[: max_leaves - tree.size]:
        if gain > min_gain:
            tree.open_leaves += [leaf, tree.size]
            tree.splits.append(
                (leaf, int(features[best_bin]), int(low[best_bin]), int(high[best_bin]))
            )
    if tree.size == max_leaves:
        tree.open_leaves = []


def compute_leaf_sums(
    trees: Sequence[Tree], codes: np.ndarray, row_derivatives: np.ndarray
) -> list[np.ndarray]:
    """Return one array of derivative sums per tree, with one row per leaf.

    The columns are the gradient sum, the hessian sum, and the hessian sum over the rows shared with each leaf of
    the earlier trees. The largest leaf is not scanned; its sums are the overall totals minus those of the other leaves.
    """
    row_masks = _RowMasks(codes)
    totals = row_derivatives.sum(axis=1)
    leaf_ids_by_tree, sums = [], []
    for tree in trees:
        masks = row_masks.by_leaf(tree)
        largest = np.argmax(row_masks.sizes(masks))
        row_ids = row_masks.listed(row_masks.all ^ masks[largest])
        all_leaf_ids = row_masks.numbered(masks)
        leaf_ids, derivs = all_leaf_ids.take(row_ids).astype(
            np.intp
        ), row_derivatives.take(row_ids, axis=1)
        columns = [np.bincount(leaf_ids, deriv, tree.size) for deriv in derivs]
        for prev, prev_leaf_ids in zip(trees, leaf_ids_by_tree):
            overlap = np.bincount(
                leaf_ids * prev.size + prev_leaf_ids.take(row_ids),
                derivs[1],
                tree.size * prev.size,
            )
            columns.append(overlap.reshape(tree.size, prev.size))
        leaf_sums = np.column_stack(columns).astype(float)
        leaf_sums[largest] = totals - leaf_sums.sum(axis=0)
        totals = np.append(totals, leaf_sums[:, 1])
        leaf_ids_by_tree.append(all_leaf_ids)
        sums.append(leaf_sums)
    return sums


def set_leaf_values(
    trees: Sequence[Tree],
    leaf_sums: Sequence[np.ndarray],
    *,
    learning_rate: float,
    l2: float,
) -> None:
    """Set leaf values with a damped Newton step, using the aggregated output of :func:`compute_leaf_sums`.

    Trees are updated in order, and each tree's gradients are adjusted for the steps taken by the earlier trees.
    """
    prev_values: list[float] = []
    for tree, sums in zip(trees, leaf_sums):
        gradient = sums[:, 0] + (sums[:, 2:] * prev_values).sum(axis=1)
        tree.values = (
            -learning_rate * gradient / (sums[:, 1] + l2 + PRECISION)
        ).tolist()
        prev_values += tree.values
