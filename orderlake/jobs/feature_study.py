"""Measure how much each additional feature group improves model performance.

All models in a study use the same data, split, hyperparameters and seed, so any difference is due to the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from orderlake.jobs.feature_tables import audit_features, build_extended_features
from orderlake.jobs.training import MODELS, ordered_examples
from orderlake.ml import metrics
from orderlake.ml.boosting import ModelSpec, fit_boosted
from orderlake.ml.bootstrap import bootstrap_ap_differences
from orderlake.ml.importance import permutation_importance
from orderlake.ml.models import BoostedModel, score_models
from orderlake.ml.preparation import LabelledDataset
from orderlake.ml.run_log import Run, log_runs
from orderlake.ml.scorecard import SCORECARD_COLUMNS, compute_scorecards
from orderlake.ml.splits import TimeSplit
from orderlake.operators.reshape import profile_columns
from orderlake.plans.feature_review import bad_rate_by_feature
from orderlake.plans.features import ADDED_FEATURES, BASE_FEATURES, FEATURE_GROUPS
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

AREA = "feature_study"
FEATURE_SETS = {
    "base": BASE_FEATURES,
    **{
        group: BASE_FEATURES + added_features
        for group, added_features in FEATURE_GROUPS.items()
    },
    "all": BASE_FEATURES + ADDED_FEATURES,
}
# Selected in advance, never based on test results. Evaluated in more detail alongside the "base" and "all" sets.
SELECTED_SET = "seller_history"
SHORTLIST = ("base", SELECTED_SET, "all")


class FeatureStudy:
    """Boosted models for each of ``feature_sets``, fitted together on a persisted extended feature table.

    Each set in ``validated`` also gets a second model, trained without the validation rows, for threshold tuning.
    """

    def __init__(
        self,
        extended_df: DataFrame,
        warehouse: Warehouse,
        feature_sets: Sequence[str] = tuple(FEATURE_SETS),
        validated: Sequence[str] = (),
        split: TimeSplit = TimeSplit(),
    ):
        self.split = split
        self.warehouse = warehouse
        self.area = warehouse.area(AREA)
        features = tuple(
            dict.fromkeys(
                feature for name in feature_sets for feature in FEATURE_SETS[name]
            )
        )
        self.examples = (ordered_examples if validated else LabelledDataset)(
            extended_df, features, split
        )
        model_keys = [
            *((name, split.train) for name in feature_sets),
            *((name, split.fit) for name in validated),
        ]
        fitted_models = fit_boosted(
            self.examples,
            {
                (name, cohort): ModelSpec(cohort, FEATURE_SETS[name])
                for name, cohort in model_keys
            },
        )
        self.models = {name: fitted_models[name, split.train] for name in feature_sets}
        self.twins = {name: fitted_models[name, split.fit] for name in validated}
        self.train_rows = self.examples.preparation(split.train).rows

    @cached_property
    def test_probabilities(self) -> DataFrame:
        """Predicted probabilities for each model and test order, written on first access."""
        return self._write_probabilities(
            "test_probabilities", self.models, self.split.test
        )

    def _write_probabilities(
        self, table_name: str, models: dict[str, BoostedModel], predicate: str
    ) -> DataFrame:
        scored_df = score_models(
            models,
            self.examples.table.filter(predicate),
            "feature_set",
            "order_id",
            "label",
        )
        return self.area.replace(
            table_name,
            scored_df.select("feature_set", "order_id", "label", "probability"),
        )

    def comparison(self) -> DataFrame:
        """Log a run per feature set and return its test metrics and average precision gain over the base set."""
        scorecards = compute_scorecards(
            self.test_probabilities, "feature_set", self.models
        )
        runs, rows = [], []
        for name, model in self.models.items():
            parameters = {
                "feature_set": name,
                "n_features": len(model.features),
                **model.parameters,
            }
            runs.append(Run(f"features_{name}", parameters, scorecards[name]._asdict()))
            rows.append((name, len(model.features), self.train_rows, *scorecards[name]))
        log_runs(self.warehouse.area(MODELS), runs)
        schema = f"feature_set string, n_features int, train_rows bigint, {SCORECARD_COLUMNS}"
        comparison_columns = {
            "pr_auc_vs_base": col("pr_auc") - scorecards["base"].pr_auc,
            "is_selected": col("feature_set") == SELECTED_SET,
        }
        return (
            create_local_dataframe(self.area.spark, rows, schema)
            .drop("test_bad")
            .withColumns(comparison_columns)
        )

    def thresholds(self) -> DataFrame:
        """Tune each validated set's threshold on the validation split and return alert metrics on the test split."""
        validation_df = self._write_probabilities(
            "validation_probabilities", self.twins, self.split.validation
        )
        thresholds_df = metrics.find_best_thresholds(validation_df, ["feature_set"])
        fit_rows = self.examples.preparation(self.split.fit).rows
        return metrics.compute_alert_metrics(
            self.test_probabilities, thresholds_df, ["feature_set"]
        ).selectExpr(
            "feature_set",
            f"{fit_rows}L AS fit_rows",
            f"{self.train_rows - fit_rows}L AS validation_rows",
            "row_count AS test_rows",
            "bad_rows AS test_bad",
            "threshold",
            "true_positives",
            "false_positives",
            "recall",
            "precision",
            "f1",
        )

    def gain_intervals(self, challengers: Sequence[str] = SHORTLIST[1:]) -> DataFrame:
        """Bootstrap a confidence interval for each challenger's average precision gain over the base set."""
        probabilities_df = self.test_probabilities.filter(
            col("feature_set").isin("base", *challengers)
        )
        test_rows = (
            self.examples.table.filter(self.split.test).select(count("*")).scalar()
        )
        return (
            bootstrap_ap_differences(
                probabilities_df, "feature_set", "base", list(challengers)
            )
            .withColumnsRenamed(
                {"observed_gap": "observed_gain", "mean_gap": "mean_gain"}
            )
            .withColumn("test_rows", test_rows)
            .select(
                "feature_set",
                "test_rows",
                "resamples",
                "observed_gain",
                "mean_gain",
                "low",
                "high",
                "robust",
            )
        )

    def importance(self, feature_sets: Sequence[str] = (SELECTED_SET,)) -> DataFrame:
        """Compute the permutation importance of every feature in the given feature sets."""
        models = {name: self.models[name] for name in feature_sets}
        return permutation_importance(models, self.examples.table, split=self.split)


def study_features(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Build and audit the extended features, write all study results, and return one row per feature set."""
    feature_tables = build_extended_features(tables, warehouse)
    audit_features(feature_tables)
    extended_df = feature_tables.features_extended
    study = FeatureStudy(
        extended_df,
        warehouse,
        validated=SHORTLIST,
        split=TimeSplit(tables.periods.cutoff),
    )
    comparison_df = study.area.replace("comparison", study.comparison())
    result_builders = {
        "feature_profile": lambda: profile_columns(extended_df, ADDED_FEATURES),
        "bad_rate_by_feature": lambda: bad_rate_by_feature(extended_df),
        "gain_intervals": study.gain_intervals,
        "thresholds": study.thresholds,
        "permutation_importance": study.importance,
    }
    run_concurrently(
        tables.spark,
        lambda name: study.area.replace(name, result_builders[name]()),
        result_builders,
    )
    return comparison_df
