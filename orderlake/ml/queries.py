"""Queries for data splits, preprocessed features and baseline metrics over a folder of raw Parquet exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.ml import baselines, drift, splits
from orderlake.ml.preparation import LabelledDataset
from orderlake.plans.features import (
    BASE_FEATURES,
    CATEGORICAL_FEATURES,
    FEATURE_GROUPS,
    NUMERIC_FEATURES,
)
from orderlake.plans.tables import Tables
from orderlake.session import materialize


def _load_labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.from_parquet(spark, folder).ready_for_features().features_base


def _load_dataset(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> LabelledDataset:
    return LabelledDataset(
        materialize(
            _load_labelled_features(spark, folder).select(
                "order_id", "date_key", "label", *features
            )
        ),
        features,
    )


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and bad-review rate of the train and test splits, plus the training class weights."""
    return splits.summarize_splits(_load_labelled_features(spark, folder))


def chrono_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Number the training rows chronologically and hold out the most recent 20% for validation."""
    return splits.assign_holdout_roles(_load_labelled_features(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training rows to three expanding-window cross-validation folds."""
    return splits.assign_fold_roles(_load_labelled_features(spark, folder))


def evaluation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of test orders for expensive model inspection."""
    return splits.sample_test_rows(
        _load_labelled_features(spark, folder).select("order_id", "date_key", "label")
    )


def prepare_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize the numeric features using training set statistics."""
    dataset = _load_dataset(spark, folder, NUMERIC_FEATURES)
    standardized_df = dataset.preparation(splits.IS_TRAIN).standardized(dataset.table)
    return standardized_df.selectExpr(
        "order_id", f"{splits.SPLIT} AS split", *NUMERIC_FEATURES
    )


def prepare_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and one-hot encode the categorical features using encodings fitted on the training set."""
    dataset = _load_dataset(spark, folder, CATEGORICAL_FEATURES)
    return dataset.preparation(splits.IS_TRAIN).one_hot_positions(
        dataset.table, "order_id"
    )


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC-AUC and average precision of each numeric feature used as a risk score."""
    return baselines.compute_feature_ranking_metrics(
        _load_labelled_features(spark, folder)
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full precision-recall curve of each numeric feature on the validation set."""
    return baselines.compute_feature_pr_curves(_load_labelled_features(spark, folder))


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each numeric feature's alert threshold on the validation set and evaluate it on the test set."""
    return baselines.evaluate_feature_thresholds(_load_labelled_features(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrices for the delay as a risk score, at a default and a tuned threshold."""
    return baselines.compute_delay_confusion_matrices(
        _load_labelled_features(spark, folder)
    )


def bootstrap_ap_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bootstrap intervals comparing delivery time and order value with the delay as risk scores."""
    return baselines.compare_to_delay_baseline(_load_labelled_features(spark, folder))


def score_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bad-review rate and the delay baseline's ranking performance by month."""
    return baselines.compute_delay_drift(_load_labelled_features(spark, folder))


def feature_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly drift (PSI) of each seller-history model feature from its training distribution."""
    tables = (
        Tables.from_parquet(spark, folder)
        .ready_for_extension()
        .staged("features_extended")
    )
    return drift.compute_psi(
        tables.features_extended, BASE_FEATURES + FEATURE_GROUPS["seller_history"]
    )
