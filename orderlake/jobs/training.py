"""Train, compare and save the bad-review models on the base features.

The test set is used only for scoring. Preprocessing, fitting, tuning and threshold selection use only the
training period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from orderlake.jobs.feature_tables import build_base_features
from orderlake.ml import metrics, splits, tuning
from orderlake.ml.boosting import ModelSpec, BoostingParams, fit_boosted
from orderlake.ml.classifiers import DEEPEST, fit_forest, fit_logistic
from orderlake.ml.importance import permutation_importance
from orderlake.ml.models import DEFAULT_THRESHOLD, BoostedModel, Model
from orderlake.ml.preparation import MAX_BINS, LabelledDataset
from orderlake.ml.run_log import Run, log_runs
from orderlake.ml.scorecard import SCORECARD_COLUMNS, Scorecard, compute_scorecards
from orderlake.ml.splits import TimeSplit
from orderlake.operators.joins import union_by_name
from orderlake.plans.features import BASE_FEATURES
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently, materialize
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

MODELS = "models"
REPORTS = "model_reports"
# Selected in advance for its simplicity, not for its test set performance.
FINAL_MODEL = "boosting"
TUNED_MODEL = "boosting_tuned"
# The copy of the final model used for alerts. Standalone training runs never overwrite it.
RELEASED_MODEL = "released"


def ordered_examples(
    labelled: DataFrame,
    features: Sequence[str] = BASE_FEATURES,
    split: TimeSplit = TimeSplit(),
    max_bins: int = MAX_BINS,
) -> LabelledDataset:
    """Build a labelled dataset from a stored table, adding approximate chronological positions.

    Positions are only as precise as the holdout split and the cross-validation folds require.
    """
    return LabelledDataset(
        splits.with_approx_chronological_position(labelled, split),
        features,
        split,
        max_bins,
    )


def fit_boosting(examples: LabelledDataset, **settings: float) -> BoostedModel:
    """Fit the boosted model, with ``settings`` overriding the default hyperparameters."""
    return fit_boosted(
        examples, {FINAL_MODEL: ModelSpec(settings=BoostingParams(**settings))}
    )[FINAL_MODEL]


def fit_final_model(examples: LabelledDataset) -> BoostedModel:
    """Fit the boosted model and select its alert threshold.

    The threshold is tuned on the validation set, using a second model trained with those rows held out.
    """
    models = fit_boosted(
        examples, {"final": ModelSpec(), "twin": ModelSpec(examples.split.fit)}
    )
    validation_scores_df = models["twin"].score(
        examples.table.filter(examples.split.validation), "label"
    )
    best_row = metrics.find_best_thresholds(validation_scores_df).first()
    return replace(
        models["final"],
        threshold=best_row.threshold,
        validation={"validation_f1": best_row.validation_f1},
    )


def fit_tuned(
    examples: LabelledDataset, candidates: int = tuning.CANDIDATES
) -> tuple[BoostedModel, DataFrame]:
    """Run a random search and return the best model, refitted on the full training set, and all trial results."""
    trials = tuning.cross_validate(examples, tuning.draw_candidates(candidates))
    best_trial = tuning.best_trial(trials)
    best_model = fit_boosted(
        examples, {TUNED_MODEL: ModelSpec(settings=best_trial.settings)}
    )[TUNED_MODEL]
    return replace(
        best_model, validation={"cv_pr_auc": best_trial.cv_pr_auc}
    ), tuning.trial_table(examples.spark, trials)


def publish(
    models: Mapping[str, Model], examples: LabelledDataset, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, Scorecard]]:
    """Save each model with its test set probabilities and log its run; return the probabilities and scorecards."""
    area = warehouse.area(MODELS)

    def save_and_score(name: str) -> DataFrame:
        models[name].save(area.area(name))
        scored_df = models[name].score(
            examples.table.filter(examples.split.test), "order_id", "label"
        )
        return (
            area.area(name)
            .replace("test_probabilities", scored_df)
            .withColumn("model", lit(name))
        )

    probabilities_df = union_by_name(
        run_concurrently(area.spark, save_and_score, models)
    )
    scorecards = compute_scorecards(probabilities_df, "model", models)
    runs = (
        Run(name, model.parameters, model.validation | scorecards[name]._asdict())
        for name, model in models.items()
    )
    log_runs(area, runs)
    return probabilities_df, scorecards


def train(
    model_name: str, tables: Tables, warehouse: Warehouse, **settings: float
) -> DataFrame:
    """Fit and publish ``logistic``, ``boosting`` or ``forest``, and return its prediction for each test order.

    ``settings`` override the model's default hyperparameters, such as ``max_depth`` for the random forest.
    """
    fit_fn = {"logistic": fit_logistic, "boosting": fit_boosting, "forest": fit_forest}[
        model_name
    ]
    examples = LabelledDataset(
        tables.ready_for_features().staged("features_base").features_base,
        split=_get_time_split(tables),
    )
    probabilities_df, _ = publish(
        {model_name: fit_fn(examples, **settings)}, examples, warehouse
    )
    return probabilities_df.drop("model").withColumn(
        "predicted", (col("probability") >= DEFAULT_THRESHOLD).cast("int")
    )


def release_final_model(tables: Tables, warehouse: Warehouse) -> None:
    """Fit and publish the final model with its alert threshold, ready for scoring."""
    examples = ordered_examples(
        tables.staged("features_base").features_base, split=_get_time_split(tables)
    )
    model = fit_final_model(examples)
    publish({FINAL_MODEL: model}, examples, warehouse)
    model.save(warehouse.area(MODELS).area(RELEASED_MODEL))


def tune(
    tables: Tables, warehouse: Warehouse, candidates: int = tuning.CANDIDATES
) -> DataFrame:
    """Tune the boosting hyperparameters, publish the refitted best model, and return all trial results."""
    split = _get_time_split(tables)
    examples = ordered_examples(
        tables.ready_for_features().staged("features_base").features_base, split=split
    )
    examples.prepare([split.train, *map(split.trains_fold, splits.FOLDS)])
    best_model, trials_df = fit_tuned(examples, candidates)
    publish({TUNED_MODEL: best_model}, examples, warehouse)
    return warehouse.area(REPORTS).replace("tuning_trials", trials_df)


def compare_models(
    tables: Tables,
    warehouse: Warehouse,
    forest_depth: int = DEEPEST,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Build the base features, publish all four models, release the final one, and return one row per model."""
    split = _get_time_split(tables)
    examples = ordered_examples(
        build_base_features(tables, warehouse).features_base,
        BASE_FEATURES,
        split,
        max_bins,
    )
    examples.prepare([split.train, split.fit, *map(split.trains_fold, splits.FOLDS)])
    reports_area = warehouse.area(REPORTS)

    def fit_and_write_reports(examples: LabelledDataset) -> BoostedModel:
        model = fit_final_model(examples)
        _write_model_reports(model, examples, reports_area)
        return model

    fit_fns = (
        fit_logistic,
        fit_and_write_reports,
        partial(fit_forest, max_depth=forest_depth),
        fit_tuned,
    )
    logistic_model, final_model, forest_model, (tuned_model, trials_df) = (
        run_concurrently(tables.spark, lambda fit_fn: fit_fn(examples), fit_fns)
    )
    models = {
        "logistic": logistic_model,
        FINAL_MODEL: final_model,
        "forest": forest_model,
        TUNED_MODEL: tuned_model,
    }
    _, scorecards = publish(models, examples, warehouse)
    final_model.save(warehouse.area(MODELS).area(RELEASED_MODEL))

    train_row_count = examples.preparation(split.train).rows
    comparison_df = create_local_dataframe(
        tables.spark,
        [
            (name, train_row_count, *scorecard, name == FINAL_MODEL)
            for name, scorecard in scorecards.items()
        ],
        f"model string, train_rows bigint, {SCORECARD_COLUMNS}, is_final boolean",
    )
    return reports_area.replace_all(
        {"comparison": comparison_df, "tuning_trials": trials_df}
    )["comparison"]


def _get_time_split(tables: Tables) -> TimeSplit:
    return TimeSplit(tables.periods.cutoff)


def _write_model_reports(
    model: BoostedModel, examples: LabelledDataset, reports_area: Warehouse
) -> None:
    """Write alert metrics and confusion matrices at the default and tuned thresholds, plus permutation importance."""
    scored_df = materialize(
        model.score(examples.table.filter(examples.split.test), "label")
    )
    thresholds = {"default": DEFAULT_THRESHOLD, "tuned": model.threshold}
    rules_df = create_local_dataframe(
        reports_area.spark, thresholds.items(), "rule string, threshold double"
    )
    scored_per_rule_df = scored_df.withColumn("rule", explode(lit(list(thresholds))))
    reports_area.replace_all(
        {
            "alert_metrics": metrics.compute_alert_metrics(
                scored_per_rule_df, rules_df, ["rule"]
            ),
            "confusion_matrices": metrics.compute_confusion_matrices(
                scored_df, thresholds
            ),
            "permutation_importance": permutation_importance(
                {"base": model}, examples.table, split=examples.split
            ),
        }
    )
