"""Standalone job entry points. Each reads raw Parquet exports, writes to a scratch warehouse and returns its result."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import QualityGateError
from orderlake.jobs import backtest, gate, layers, outreach, reports, scoring, training
from orderlake.jobs.feature_study import (
    FEATURE_SETS,
    SELECTED_SET,
    SHORTLIST,
    FeatureStudy,
    study_features,
)
from orderlake.jobs.period_refresh import refresh_periods
from orderlake.plans.periods import Periods
from orderlake.plans.tables import Tables
from orderlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HISTORY_DAYS = (date(2018, 1, 1), Periods.cutoff)
# Wider calendar and chart ranges than the defaults, an early 2018 baseline, and two more months of test data.
WIDER_PERIODS = Periods(
    calendar=(date(2015, 1, 1), date(2019, 12, 31)),
    charted=(date(2016, 10, 1), date(2018, 9, 30)),
    typical=(date(2018, 1, 15), date(2018, 2, 27)),
    cutoff=date(2018, 3, 1),
)


def _setup(spark: SparkSession, folder: str) -> tuple[Tables, Warehouse]:
    return Tables.from_parquet(spark, folder), Warehouse.scratch(spark)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver layer and reconcile its row counts with the raw sources."""
    return layers.silver_accounts(layers.build_silver(*_setup(spark, folder)))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver and gold layers, and return each gold table's row count and monetary total."""
    tables, warehouse = _setup(spark, folder)
    return layers.gold_totals(
        layers.build_gold(layers.build_silver(tables, warehouse), warehouse)
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run and record all quality checks. A gate failure is logged instead of raised so the results can be returned."""
    tables, warehouse = _setup(spark, folder)
    results_df = gate.run_checks(
        tables.staged("silver_orders", "silver_customers", "review_scores"), warehouse
    )
    try:
        gate.enforce(results_df)
    except QualityGateError as error:
        logger.error("%s", error)
    return results_df


def quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the quality check results as of the start of 2018, the start of the test period, and now."""
    tables, warehouse = _setup(spark, folder)
    gate.backfill_history(tables, warehouse, HISTORY_DAYS)
    return gate.read_history(warehouse)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard datasets and return the headline KPIs."""
    tables, warehouse = _setup(spark, folder)
    return reports.refresh_dashboard(tables.staged("order_details"), warehouse)


def insight_datasets_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the datasets for the six insight charts and return their caption metrics."""
    tables, warehouse = _setup(spark, folder)
    return reports.build_insights(
        tables.staged("reviewed_orders", "silver_order_items"), warehouse
    )


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic regression baseline and score the test orders."""
    return training.train("logistic", *_setup(spark, folder))


def train_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the gradient-boosted model and score the test orders."""
    return training.train("boosting", *_setup(spark, folder))


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the random forest and score the test orders."""
    return training.train("forest", *_setup(spark, folder))


def tune_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate twenty random boosting hyperparameter sets with expanding-window cross-validation."""
    return training.tune(*_setup(spark, folder))


def bad_review_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and compare all four models, and release the final model with its threshold."""
    return training.compare_models(*_setup(spark, folder))


def score_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the final model, then flag unreviewed deliveries that are likely to get a bad review."""
    tables, warehouse = _setup(spark, folder)
    tables = tables.ready_for_features().staged("delivery_features")
    training.release_final_model(tables, warehouse)
    return scoring.score_unreviewed(tables, warehouse)


def monthly_retrain_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest monthly retraining against a frozen model."""
    return backtest.backtest_retraining(*_setup(spark, folder))


def _build_feature_study(
    spark: SparkSession, folder: str, sets: Sequence[str], validated: Sequence[str] = ()
) -> FeatureStudy:
    tables, warehouse = _setup(spark, folder)
    features_df = (
        tables.ready_for_extension().staged("features_extended").features_extended
    )
    return FeatureStudy(features_df, warehouse, sets, validated)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test orders with seven models that differ only in their feature groups."""
    study = _build_feature_study(spark, folder, tuple(FEATURE_SETS))
    study.comparison()
    return study.test_probabilities


def model_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Tune alert thresholds for three models on the validation set, and compare their alert metrics on the test set."""
    return _build_feature_study(
        spark, folder, SHORTLIST, validated=SHORTLIST
    ).thresholds()


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of the base and selected models by permutation importance."""
    feature_sets = ("base", SELECTED_SET)
    return _build_feature_study(spark, folder, feature_sets).importance(feature_sets)


def bootstrap_model_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the extended models' gain over the base model."""
    return _build_feature_study(spark, folder, SHORTLIST).gain_intervals()


def feature_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the extended features, then measure each feature group's contribution to the model."""
    return study_features(*_setup(spark, folder))


def period_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the date dimension, period reports, features and model for wider periods and an earlier cutoff."""
    tables, warehouse = _setup(spark, folder)
    return refresh_periods(tables.during(WIDER_PERIODS), warehouse)


def outreach_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the seller-history model, then queue unreviewed deliveries for automated and manual follow-up."""
    tables, warehouse = _setup(spark, folder)
    tables = tables.ready_for_extension().staged(
        "seller_histories", "delivery_features"
    )
    outreach.release_outreach_model(tables, warehouse)
    return outreach.queue_outreach(tables, warehouse)
