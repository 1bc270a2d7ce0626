"""Rebuild all date-dependent outputs for the given periods and training cutoff."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from orderlake.jobs import feature_tables, reports, training
from orderlake.ml.preparation import LabelledDataset
from orderlake.ml.splits import TimeSplit
from orderlake.operators.joins import combine_summaries
from orderlake.plans.gold import dim_date
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

MODEL_COLUMNS = "train_rows bigint, test_rows bigint, test_bad bigint, roc_auc double, pr_auc double"


def refresh_periods(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Rebuild the date dimension, period reports, both feature tables and the boosted model for ``tables.periods``.

    Returns one row of summary metrics. Raises ``TrainingDataError`` if the cutoff leaves a class without training
    rows. The released model used for alerts is not modified.
    """
    staged_tables = tables.staged(
        "silver_order_items", "dim_product", "zip_coordinates"
    )
    summary_dfs = run_concurrently(
        tables.spark,
        lambda refresh: refresh(staged_tables, warehouse),
        (_reports, _model),
    )
    return warehouse.area("runs").replace(
        "period_figures", combine_summaries(*summary_dfs)
    )


def _reports(tables: Tables, warehouse: Warehouse) -> DataFrame:
    dim_date_df = warehouse.area("gold").replace(
        "dim_date", dim_date(tables.spark, tables.periods.calendar)
    )
    report_tables = tables.using(dim_date=dim_date_df)
    area = warehouse.area(reports.INSIGHTS)
    day_count_df = dim_date_df.selectExpr("count(*) AS calendar_days")
    return combine_summaries(
        day_count_df,
        reports.revenue_slices(report_tables, area),
        reports.orders_over_time(report_tables, area),
    )


def _model(tables: Tables, warehouse: Warehouse) -> DataFrame:
    base_tables = feature_tables.build_base_features(
        tables.ready_for_history(), warehouse
    )
    examples = LabelledDataset(
        base_tables.features_base, split=TimeSplit(tables.periods.cutoff)
    )
    tasks = (
        lambda: training.fit_boosting(examples),
        lambda: feature_tables.build_extended_features(base_tables, warehouse),
    )
    model, _ = run_concurrently(tables.spark, lambda task: task(), tasks)
    model_with_periods = replace(
        model, parameters=model.parameters | tables.periods.described()
    )
    (scorecard,) = training.publish(
        {training.FINAL_MODEL: model_with_periods}, examples, warehouse
    )[1].values()
    metrics_row = (
        model.preparation.rows,
        scorecard.test_rows,
        scorecard.test_bad,
        scorecard.roc_auc,
        scorecard.pr_auc,
    )
    priors = (
        base_tables.prior_bad.alias("prior_bad"),
        base_tables.prior_late.alias("prior_late"),
    )
    return create_local_dataframe(tables.spark, [metrics_row], MODEL_COLUMNS).select(
        *priors, "*"
    )
