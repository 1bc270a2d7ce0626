from unittest.mock import patch

import numpy as np
import pytest

from orderlake.ml import trees
from orderlake.ml.trees import Tree

WIDTHS = np.array([6, 4, 3])
IS_ORDERED = np.array([True, True, False])
TREE_PARAMS = {"l2": 1.0, "min_gain": 0.0, "min_leaf_rows": 25, "max_leaves": 6}


@pytest.fixture
def block():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, WIDTHS[:, None], (3, 500), dtype=np.uint8)
    labels = rng.random(500) < 0.2 + 0.3 * (codes[0] > 3) + 0.4 * (codes[2] == 1)
    return codes, trees.compute_loss_derivatives(
        rng.normal(size=500), labels, np.ones(500)
    )


def fit_tree(block, levels, features=(0, 1, 2)):
    tree = Tree(list(features))
    for _ in range(levels):
        if tree.open_leaves:
            trees.grow(
                tree,
                *trees.build_histograms([tree], WIDTHS, *block),
                WIDTHS,
                IS_ORDERED,
                **TREE_PARAMS
            )
    return tree


@pytest.mark.parametrize("open_leaves", [[0, 1, 2, 3], [1, 2], [3]])
def test_histograms_match_sums_per_open_leaf_and_bin(block, open_leaves):
    codes, (gradients, hessians) = block
    tree = fit_tree(block, levels=2)
    tree.open_leaves = open_leaves
    (actual,) = trees.build_histograms([tree], WIDTHS, *block)
    bin_masks = [
        codes[feature] == code
        for feature, n_bins in enumerate(WIDTHS)
        for code in range(n_bins)
    ]
    cell_masks = np.array(
        [
            [(tree.leaves(codes) == leaf) & bin_mask for bin_mask in bin_masks]
            for leaf in open_leaves
        ]
    )
    assert np.array_equal(
        actual, [cell_masks @ gradients, cell_masks @ hessians, cell_masks.sum(axis=2)]
    )


def test_root_split_maximizes_gain(block):
    codes, (gradients, hessians) = block
    threshold_splits = [
        codes[feature] <= code for feature in (0, 1) for code in range(WIDTHS[feature])
    ]
    candidate_splits = [
        *threshold_splits,
        *(codes[2] == code for code in range(WIDTHS[2])),
    ]

    def score_split(mask):
        return sum(
            gradients[side].sum() ** 2 / (hessians[side].sum() + TREE_PARAMS["l2"])
            for side in (mask, ~mask)
        )

    assert np.array_equal(
        fit_tree(block, levels=1).leaves(codes) == 1,
        max(candidate_splits, key=score_split),
    )


def test_tree_respects_max_leaves_and_min_leaf_rows(block):
    leaf_sizes = np.bincount(fit_tree(block, levels=10).leaves(block[0]))
    assert len(leaf_sizes) == TREE_PARAMS["max_leaves"]
    assert leaf_sizes.min() >= TREE_PARAMS["min_leaf_rows"]


def test_leaf_values_fit_residuals_of_previous_tree(block):
    codes, (gradients, hessians) = block
    fitted_trees = [
        fit_tree(block, levels=2),
        fit_tree(block, levels=1, features=[0, 1]),
    ]
    trees.set_leaf_values(
        fitted_trees,
        trees.compute_leaf_sums(fitted_trees, *block),
        learning_rate=0.5,
        l2=1.0,
    )
    for tree in fitted_trees:
        leaves = tree.leaves(codes)
        expected = (
            -0.5 * np.bincount(leaves, gradients) / (np.bincount(leaves, hessians) + 1)
        )
        assert tree.values == pytest.approx(expected, rel=1e-4)
        gradients = gradients + hessians * expected[leaves]


@pytest.mark.parametrize("weight, separate_counts", [(1, False), (2**25, True)])
def test_histograms_count_rows_in_same_pass_when_precision_allows(
    block, weight, separate_counts
):
    codes, derivatives = block
    tree = fit_tree(block, levels=2)
    (unweighted,) = trees.build_histograms([tree], WIDTHS, *block)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        (actual,) = trees.build_histograms(
            [tree], WIDTHS, codes, weight * derivatives + trees.PRECISION
        )
    assert bincount_spy.called == separate_counts
    assert np.array_equal(
        actual,
        [*(weight * unweighted[:2] + trees.PRECISION * unweighted[2]), unweighted[2]],
    )


@pytest.mark.parametrize("size", [1, 2, 33, 300])
def test_leaf_assignment_applies_splits_in_order(block, size):
    rng, codes = np.random.default_rng(size), block[0]
    tree = Tree([0, 1, 2])
    expected = np.zeros(codes.shape[1], int)
    for new_leaf in range(1, size):
        leaf = rng.choice(expected)
        feature = rng.integers(3)
        high = rng.integers(3)
        low = 0 if IS_ORDERED[feature] else high
        tree.splits.append((leaf, feature, low, high))
        expected[
            (expected == leaf) & (codes[feature] >= low) & (codes[feature] <= high)
        ] = new_leaf
    assert np.array_equal(tree.leaves(codes), expected)


def test_leaf_sums_are_exact_without_scanning_largest_leaf(block):
    codes, (gradients, hessians) = block
    fitted_trees = [
        fit_tree(block, levels=2),
        fit_tree(block, levels=0),
        fit_tree(block, levels=1, features=[0, 1]),
    ]
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        actual = trees.compute_leaf_sums(fitted_trees, *block)
    leaf_indicators = [np.eye(tree.size)[tree.leaves(codes)] for tree in fitted_trees]
    for index, indicator in enumerate(leaf_indicators):
        row_terms = np.column_stack(
            [
                gradients,
                hessians,
                *(hessians[:, None] * previous for previous in leaf_indicators[:index]),
            ]
        )
        assert np.array_equal(actual[index], indicator.T @ row_terms)
    expected_scan_sizes = {
        len(gradients) - indicator.sum(axis=0).max() for indicator in leaf_indicators
    }
    assert {
        len(call.args[0]) for call in bincount_spy.call_args_list
    } == expected_scan_sizes
