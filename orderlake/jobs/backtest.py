"""Backtest monthly retraining against a frozen model as logistics conditions drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlake.jobs.training import MODELS, REPORTS
from orderlake.ml.boosting import ModelSpec, fit_boosted
from orderlake.ml.metrics import compute_ranking_metrics
from orderlake.ml.models import Model
from orderlake.ml.preparation import LabelledDataset
from orderlake.ml.run_log import Run, log_runs
from orderlake.ml.splits import TimeSplit
from orderlake.operators.joins import union_by_name
from orderlake.plans.kpis import purchase_month
from orderlake.plans.tables import Tables
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

RESULT_SCHEMA = "month date, train_rows bigint, test_rows bigint, test_bad bigint, frozen_ap double, retrained_ap double"
MAX_CONCURRENT_MONTHS = 6


def backtest_retraining(
    tables: Tables, warehouse: Warehouse, months_at_a_time: int = MAX_CONCURRENT_MONTHS
) -> DataFrame:
    """Compute average precision per test month for the frozen model and a model retrained on all earlier rows.

    Each month needs its own binned copy of the data, so models are fitted in batches of ``months_at_a_time``.
    """
    split = TimeSplit(tables.periods.cutoff)
    dataset = LabelledDataset(
        tables.ready_for_features().staged("features_base").features_base, split=split
    )
    test_df = dataset.table.filter(split.test).select("*", purchase_month())
    months = sorted(row.month for row in test_df.select("month").distinct().collect())
    cohorts = {
        None: split.train,
        **{month: TimeSplit(max(month, split.cutoff)).train for month in months},
    }

    scratch, parameters = Warehouse.scratch(tables.spark), {}
    distinct_cohorts = list(dict.fromkeys(cohorts.values()))
    for start in range(0, len(distinct_cohorts), months_at_a_time):
        batch = distinct_cohorts[start : start + months_at_a_time]
        models = fit_boosted(
            dataset,
            {
                month: ModelSpec(cohort)
                for month, cohort in cohorts.items()
                if cohort in batch
            },
        )
        scratch.append(
            "scores",
            union_by_name(
                _score(model, test_df, month) for month, model in models.items()
            ),
        )
        parameters |= {month: model.parameters for month, model in models.items()}

    scored_df = warehouse.area(REPORTS).replace(
        "backtest_probabilities", scratch.read("scores")
    )
    ranking_metrics = {
        (row.month, row.model): row
        for row in compute_ranking_metrics(scored_df, ["month", "model"]).collect()
    }
    monthly_metrics = {
        month: {
            "train_rows": dataset.preparation(cohorts[month]).rows,
            "test_rows": ranking_metrics[month, "frozen"].row_count,
            "test_bad": ranking_metrics[month, "frozen"].bad_rows,
            "frozen_ap": ranking_metrics[month, "frozen"].average_precision,
            "retrained_ap": ranking_metrics[month, "retrained"].average_precision,
        }
        for month in months
    }
    runs = (
        Run(f"backtest_{month:%Y-%m}", parameters[month], monthly_metrics[month])
        for month in months
    )
    log_runs(warehouse.area(MODELS), runs)
    return create_local_dataframe(
        tables.spark,
        [(month, *monthly_metrics[month].values()) for month in months],
        RESULT_SCHEMA,
    )


def _score(model: Model, test_df: DataFrame, month: date | None) -> DataFrame:
    """Score one month with its retrained model, or all test rows with the frozen model if ``month`` is None."""
    input_df, variant = (
        (test_df.filter(col("month") == month), "retrained")
        if month
        else (test_df, "frozen")
    )
    return model.score(input_df, "order_id", "month", "label").withColumn(
        "model", lit(variant)
    )
