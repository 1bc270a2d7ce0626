"""Single-feature baselines that use each raw numeric feature as a risk score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlake.ml import metrics
from orderlake.ml.bootstrap import bootstrap_ap_differences
from orderlake.ml.splits import (
    IS_TEST,
    IS_TRAIN,
    IS_VALIDATION,
    with_chronological_position,
)
from orderlake.operators.reshape import melt
from orderlake.plans.features import NUMERIC_FEATURES
from orderlake.plans.kpis import purchase_month
from orderlake.session import materialize
from orderlake.sources.literals import create_local_dataframe

DELAY_COLUMN = "delivery_delay_days"
LATE_THRESHOLD_DAYS = 1


def _melt_feature_scores(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    return melt(df, ["label", *id_cols], features, "score_name", "score").filter(
        "score IS NOT NULL"
    )


def _narrowed(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return labelled_df.select("order_id", "date_key", "label", *features)


def _get_validation_rows(labelled_df: DataFrame) -> DataFrame:
    return with_chronological_position(labelled_df.filter(IS_TRAIN)).filter(
        IS_VALIDATION
    )


def compute_feature_ranking_metrics(
    labelled_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute ROC-AUC and average precision for each feature on the test set."""
    metrics_df = metrics.compute_ranking_metrics(
        _melt_feature_scores(labelled_df.filter(IS_TEST), features),
        ["score_name"],
        "score",
    )
    names_df = create_local_dataframe(
        labelled_df.sparkSession, zip(features), "score_name string"
    )
    return names_df.join(metrics_df, "score_name", "left").fillna(
        0, ["row_count", "bad_rows"]
    )


def compute_feature_pr_curves(
    labelled_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the precision-recall curve for each feature on the validation set."""
    scores_df = _melt_feature_scores(
        _get_validation_rows(_narrowed(labelled_df, features)), features
    )
    return metrics.compute_pr_curve(scores_df, ["score_name"], "score")


def evaluate_feature_thresholds(
    labelled_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Tune each feature's threshold on the validation set and evaluate it on the test set."""
    df = materialize(_narrowed(labelled_df, features))
    thresholds_df = metrics.find_best_thresholds(
        _melt_feature_scores(_get_validation_rows(df), features),
        ["score_name"],
        "score",
    )
    return metrics.compute_alert_metrics(
        _melt_feature_scores(df.filter(IS_TEST), features),
        thresholds_df,
        ["score_name"],
        "score",
    ).selectExpr(
        "score_name",
        "threshold",
        "validation_f1",
        "true_positives + false_positives AS test_flagged",
        *(f"{metric} AS test_{metric}" for metric in ("precision", "recall", "f1")),
    )


def compute_delay_confusion_matrices(labelled_df: DataFrame) -> DataFrame:
    """Compute test set confusion matrices for the default (any late order) and tuned delay thresholds."""
    df = materialize(_narrowed(labelled_df, [DELAY_COLUMN]))
    thresholds = {"default": LATE_THRESHOLD_DAYS}
    tuned_threshold = (
        metrics.find_best_thresholds(_get_validation_rows(df), score=DELAY_COLUMN)
        .first()
        .threshold
    )
    if tuned_threshold is not None:
        thresholds["tuned"] = int(tuned_threshold)
    return metrics.compute_confusion_matrices(
        df.filter(IS_TEST), thresholds, DELAY_COLUMN
    )


def compare_to_delay_baseline(
    labelled_df: DataFrame,
    challengers: Sequence[str] = ("delivery_days", "order_value"),
) -> DataFrame:
    """Bootstrap the difference in average precision between each challenger feature and the delay baseline.

    Only test rows with a value for every compared feature are used.
    """
    features = [DELAY_COLUMN, *challengers]
    test_df = labelled_df.filter(IS_TEST).dropna(subset=features)
    scores_df = _melt_feature_scores(test_df, features, "order_id")
    return bootstrap_ap_differences(
        scores_df, "score_name", DELAY_COLUMN, list(challengers), "score"
    )


def compute_delay_drift(labelled_df: DataFrame) -> DataFrame:
    """Compute the monthly bad-review rate, late-delivery rate and ranking metrics of the delay baseline."""
    monthly_df = labelled_df.select(purchase_month(), "label", DELAY_COLUMN)
    return metrics.compute_ranking_metrics(
        monthly_df, ["month"], DELAY_COLUMN, alert_from=LATE_THRESHOLD_DAYS
    ).selectExpr(
        "month",
        "row_count AS orders",
        "bad_rows / row_count AS bad_rate",
        "(true_positives + false_positives) / row_count AS late_rate",
        "roc_auc",
        "average_precision",
        "try_divide(average_precision, bad_rows / row_count) AS lift",
    )
