"""Distributed gradient boosting implemented as a short series of Spark aggregations.

MLlib's gradient-boosted trees support neither a leaf limit nor leaf regularization, and scan the data once per
level of every tree of every model. Here the binned rows are stored in blocks distributed across the cluster, and
each pass aggregates gradient histograms over all blocks. A single pass covers every model being fitted, grows
their unfinished trees by one level, and sets the leaf values of complete trees. Tasks exchange only aggregates,
whose size depends on the trees rather than the row count. Tasks are stateless: per-row log odds are periodically
checkpointed with the blocks, and a pass applies only the trees finished since the last checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import TypeVar

import numpy as np

from orderlake.ml.blocks import Arrays, Block, Blocks
from orderlake.ml.models import BoostedModel, get_bin_edges
from orderlake.ml.preparation import LabelledDataset
from orderlake.ml.splits import SEED
from orderlake.ml.trees import (
    Tree,
    add_tree_predictions,
    compute_loss_derivatives,
    grow,
    build_histograms,
    compute_leaf_sums,
    log_loss,
    set_leaf_values,
)
from orderlake.plans.features import BASE_FEATURES

Name = TypeVar("Name", bound=Hashable)

# Each pass starts enough trees for their learning rates to add up to this value.
STEP_PER_PASS = 0.4
# Maximum number of tasks to split a model's growing trees across when there are fewer blocks than cores.
MAX_SHARES = 4
# Checkpoint the log odds once the models average this many newly finished trees. Skipped when every cohort fits
# in a single block, where it is not worth the extra job.
TREES_PER_CHECKPOINT = 64
# Minimum relative drop in holdout loss that counts as an improvement, so ineffective trees trigger early stopping.
MIN_LOSS_IMPROVEMENT = 1e-5


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Each tree samples a ``feature_share`` fraction of the features, so trees started in the same pass differ.
    A split must achieve ``min_significance`` times the expected gain of a split on pure noise. ``held_out_percent``
    of the training rows are held out for early stopping: fitting ends once their loss has not improved for
    ``patience`` rounds, and the model is truncated to its best round. At 0 percent, all ``max_rounds`` are run.
    """

    learning_rate: float = 0.05
    l2: float = 1.0
    max_rounds: int = 300
    max_leaves: int = 31
    min_leaf_rows: int = 20
    feature_share: float = 0.7
    min_significance: float = 1.0
    held_out_percent: int = 10
    patience: int = 20
    seed: int = SEED


@dataclass(frozen=True)
class ModelSpec:
    """The row filter (all training rows by default), features and hyperparameters of a model to fit."""

    cohort: str | None = None
    features: tuple[str, ...] = BASE_FEATURES
    settings: BoostingParams = BoostingParams()


def fit_boosted(
    dataset: LabelledDataset, specs: Mapping[Name, ModelSpec]
) -> dict[Name, BoostedModel]:
    """Fit a class-balanced model with log loss for each spec, sharing passes over the data.

    Each model depends only on its spec and training rows, not on their partitioning or on the other specs.
    """
    cohort_by_spec = {
        spec: spec.cohort or dataset.split.train for spec in specs.values()
    }
    cohorts = list(dict.fromkeys(cohort_by_spec.values()))
    dataset.prepare(cohorts)
    # Tasks are scheduled in this order, so start the longest first and let short ones fill idle cores.
    cohorts.sort(key=lambda cohort: -dataset.preparation(cohort).rows)
    sorted_specs = sorted(
        cohort_by_spec.items(), key=lambda item: -len(item[0].features)
    )
    states = [
        _FitState(f"model_{index}", spec, dataset, cohort, cohorts.index(cohort))
        for index, (spec, cohort) in enumerate(sorted_specs)
    ]
    blocks = Blocks.pack(dataset, cohorts, len(states))
    while running := [state for state in states if state.is_running]:
        blocks = _refresh_scores(blocks.dealt_for(len(running)), running)
        num_substeps = min(max(blocks.spare_cores // len(running), 1), MAX_SHARES)
        results = blocks.run(
            [
                substep
                for state in running
                for substep in state.next_step().shared_out(num_substeps)
            ]
        )
        for index, state in enumerate(running):
            losses, tree_batches = zip(
                *results[index * num_substeps : (index + 1) * num_substeps]
            )
            state.take_in(
                losses[0], [Tree(**tree) for batch in tree_batches for tree in batch]
            )
    models = {state.recipe: state.model() for state in states}
    return {name: models[spec] for name, spec in specs.items()}


def _refresh_scores(blocks: Blocks, states: Sequence[_FitState]) -> Blocks:
    """Return the blocks, checkpointing their log odds if due, and update each state's checkpointed tree count."""
    for state in states:
        if not blocks.has_scores(state.name):
            state.stored_rounds = 0
    if (
        max(blocks.shards) == 1
        or np.mean([len(state.finished) - state.stored_rounds for state in states])
        < TREES_PER_CHECKPOINT
    ):
        return blocks
    blocks = blocks.with_scores(
        {
            state.name: (state.cohort_number, state.next_step().log_odds)
            for state in states
        }
    )
    for state in states:
        state.stored_rounds = len(state.finished)
    return blocks


@dataclass(frozen=True)
class _BoostingStep:
    """A single pass for one model that sets leaf values on ``complete`` trees and adds a level to ``growing`` ones.

    It also computes the current holdout loss. ``finished`` holds the trees not yet included in the checkpointed
    log odds, and ``columns`` holds the indices of the model's features within a block.
    """

    name: str
    cohort: int
    columns: Sequence[int]
    settings: BoostingParams
    class_weights: tuple[float, float]
    widths: np.ndarray
    is_ordered: np.ndarray
    finished: Sequence[Tree]
    complete: Sequence[Tree]
    growing: Sequence[Tree]

    def shared_out(self, num_substeps: int) -> list[_BoostingStep]:
        """Split this step into substeps that together do the same work, preserving tree order."""
        bounds = [
            len(self.growing) * i // num_substeps for i in range(num_substeps + 1)
        ]
        return [
            replace(
                self,
                complete=() if i else self.complete,
                growing=self.growing[bounds[i] : bounds[i + 1]],
            )
            for i in range(num_substeps)
        ]

    def log_odds(self, block: Block) -> np.ndarray:
        checkpointed_scores = block.scores.get(self.name, np.zeros(len(block.labels)))
        return add_tree_predictions(
            checkpointed_scores, self.finished, block.codes[self.columns]
        )

    def measure(self, block: Block) -> Arrays:
        codes = block.codes[self.columns]
        holdout_mask = block.lots < self.settings.held_out_percent
        loss_inputs = np.stack(
            [
                self.log_odds(block),
                block.labels,
                np.take(self.class_weights, block.labels),
            ]
        )
        codes = codes.compress(~holdout_mask, axis=1)
        derivatives = compute_loss_derivatives(
            *loss_inputs.compress(~holdout_mask, axis=1)
        )
        histograms = build_histograms(self.growing, self.widths, codes, derivatives)
        return [
            log_loss(*loss_inputs[:, holdout_mask]),
            *compute_leaf_sums(self.complete, codes, derivatives),
            *histograms,
        ]

    def conclude(self, totals: Arrays) -> tuple[float, list[dict]]:
        settings, (loss, *sums) = self.settings, totals
        leaf_sums = sums[: len(self.complete)]
        histograms = sums[len(self.complete) :]
        set_leaf_values(
            self.complete,
            leaf_sums,
            learning_rate=settings.learning_rate,
            l2=settings.l2,
        )
        # Class weights inflate the expected gain of a split on noise from 1 to the mean class weight.
        min_gain = settings.min_significance * np.mean(self.class_weights)
        constraints = {
            "l2": settings.l2,
            "min_leaf_rows": settings.min_leaf_rows,
            "max_leaves": settings.max_leaves,
        }
        for tree, histogram in zip(self.growing, histograms, strict=True):
            grow(
                tree,
                histogram,
                self.widths,
                self.is_ordered,
                min_gain=min_gain,
                **constraints,
            )
        return float(loss), [vars(tree) for tree in (*self.complete, *self.growing)]


class _FitState:
    """Training state of one model between passes.

    A tree is growing while it has open leaves, complete once it has none, and finished once its leaves have values.
    """

    def __init__(
        self,
        name: str,
        spec: ModelSpec,
        dataset: LabelledDataset,
        cohort: str,
        cohort_number: int,
    ):
        self.name = name
        self.recipe = spec
        self.settings = spec.settings
        self.examples = dataset
        self.cohort_number = cohort_number
        self.preparation = dataset.preparation(cohort)
        self.class_weights = self.preparation.class_weights()
        self.random = np.random.default_rng(self.settings.seed)
        self.finished: list[Tree] = []
        self.unfinished: list[Tree] = []
        self.stored_rounds = 0
        self.best_loss, self.best_rounds = math.inf, 0
        self.is_running = True
        self._start_trees()

    def next_step(self) -> _BoostingStep:
        features = self.recipe.features
        return _BoostingStep(
            self.name,
            self.cohort_number,
            [self.examples.features.index(name) for name in features],
            self.settings,
            self.class_weights,
            widths=np.array(
                [len(get_bin_edges(self.preparation, name)) + 1 for name in features]
            ),
            is_ordered=np.array([name in self.preparation.scales for name in features]),
            finished=self.finished[self.stored_rounds :],
            complete=[tree for tree in self.unfinished if not tree.open_leaves],
            growing=[tree for tree in self.unfinished if tree.open_leaves],
        )

    def take_in(self, holdout_loss: float, updated_trees: Sequence[Tree]) -> None:
        """Update the state with a step's results. The loss covers only the trees finished before that step."""
        rounds = len(self.finished)
        if rounds and (
            holdout_loss < self.best_loss * (1 - MIN_LOSS_IMPROVEMENT)
            or not self.settings.held_out_percent
        ):
            self.best_loss, self.best_rounds = holdout_loss, rounds
        self.is_running = rounds < min(
            self.settings.max_rounds, self.best_rounds + self.settings.patience
        )
        self.finished += [tree for tree in updated_trees if tree.values]
        self.unfinished = [tree for tree in updated_trees if not tree.values]
        self._start_trees()

    def _start_trees(self) -> None:
        settings = self.settings
        num_features = len(self.recipe.features)
        remaining_rounds = (
            settings.max_rounds - len(self.finished) - len(self.unfinished)
        )
        for _ in range(
            min(math.ceil(STEP_PER_PASS / settings.learning_rate), remaining_rounds)
        ):
            sampled_features = self.random.choice(
                num_features,
                math.ceil(settings.feature_share * num_features),
                replace=False,
            )
            self.unfinished.append(Tree(sorted(sampled_features.tolist())))

    def model(self) -> BoostedModel:
        return BoostedModel(
            preparation=self.preparation,
            parameters={
                **asdict(self.settings),
                "max_bins": self.examples.max_bins,
                "rounds": self.best_rounds,
            },
            features=self.recipe.features,
            trees=self.finished[: self.best_rounds],
        )
