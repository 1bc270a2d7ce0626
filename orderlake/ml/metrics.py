"""Exact classification metrics for risk scores, computed for any number of groups at once.

Inputs have a binary ``label`` and a score column where higher means riskier; rows with a null score are excluded.
Rows are pre-aggregated by distinct score, so ties are handled exactly and frequent scores do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from orderlake.functions.measures import ratio_or_zero
from orderlake.operators.cumulative import running_totals
from orderlake.operators.joins import lookup, union_by_name
from orderlake.operators.reshape import count_on_grid
from orderlake.session import materialize

# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-9


def _sweep_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Return one row per distinct score with the true and false positive counts at or above that ``threshold``."""
    counts_df = (
        scored_df.filter(f"{score} IS NOT NULL")
        .groupBy(*group_cols, expr(f"double({score}) AS threshold"))
        .agg(expr("sum(label) AS bad"), expr("sum(1 - label) AS good"))
    )
    measures = {"position": lit(1), "true_positives": "bad", "false_positives": "good"}
    return running_totals(counts_df, [desc("threshold")], measures, group_cols)


def _ranking_aggregates() -> list[Column]:
    concordant_pairs = "sum(good * (true_positives - bad / 2))"
    precision_sum = "sum(bad * (true_positives / (true_positives + false_positives)))"
    return [
        expr("coalesce(sum(bad + good), 0) AS row_count"),
        expr("coalesce(sum(bad), 0) AS bad_rows"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(bad)) * sum(good)) AS roc_auc"
        ),
        expr(f"try_divide({precision_sum}, sum(bad)) AS average_precision"),
    ]


def _alert_aggregates(
    positive_count: str, row_count: str, is_flagged: str
) -> list[Column]:
    true_positives, predicted_positives = (
        f"coalesce(sum(if({is_flagged}, {count}, 0)), 0)"
        for count in (positive_count, row_count)
    )
    return [
        expr(f"{true_positives} AS true_positives"),
        expr(f"{predicted_positives} - {true_positives} AS false_positives"),
        ratio_or_zero(expr(true_positives), F.sum(positive_count)).alias("recall"),
        ratio_or_zero(expr(true_positives), expr(predicted_positives)).alias(
            "precision"
        ),
        ratio_or_zero(
            expr(f"2 * {true_positives}"),
            expr(f"{predicted_positives} + sum({positive_count})"),
        ).alias("f1"),
    ]


def compute_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "probability",
    alert_from: float | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``bad_rows``, ``roc_auc`` and ``average_precision`` for each group.

    ROC-AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. Average
    precision is the step-wise area under the precision-recall curve, without interpolation. Each is null if a class
    it requires is absent. If ``alert_from`` is set, the metrics from :func:`compute_alert_metrics` at that
    threshold are included.
    """
    alert_exprs = (
        []
        if alert_from is None
        else _alert_aggregates("bad", "bad + good", f"threshold >= {alert_from!r}D")
    )
    return (
        _sweep_thresholds(scored_df, group_cols, score)
        .groupBy(*group_cols)
        .agg(*_ranking_aggregates(), *alert_exprs)
    )


def compute_pr_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute each group's precision-recall curve by descending threshold. Recall is 1 if there are no positives."""
    return (
        _sweep_thresholds(scored_df, group_cols, score)
        .selectExpr(
            *group_cols,
            "position",
            "threshold",
            "true_positives",
            "false_positives",
            "true_positives / (true_positives + false_positives) AS precision",
            "coalesce(try_divide(true_positives, true_positives_total), 1) AS recall",
        )
        .withColumn(
            "f1", expr(f"2 * precision * recall / (precision + recall + {F1_EPSILON}D)")
        )
    )


def find_best_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 (``validation_f1``) for each group, choosing the lowest on ties."""
    return (
        compute_pr_curve(scored_df, group_cols, score)
        .groupBy(*group_cols)
        .agg(
            expr("min_by(threshold, struct(-f1, threshold)) AS threshold"),
            F.max("f1").alias("validation_f1"),
        )
    )


def compute_alert_metrics(
    scored_df: DataFrame,
    thresholds_df: DataFrame,
    group_cols: Sequence[str],
    score: str = "probability",
) -> DataFrame:
    """Add classification metrics to each group's row in ``thresholds_df``, flagging scores at or above ``threshold``.

    Adds ``row_count``, ``bad_rows``, true and false positives, recall, precision and F1. Undefined ratios are 0.
    """
    thresholds_df = materialize(thresholds_df)
    # Union in each threshold as a row with a null score so that groups with no scores are retained.
    combined_df = union_by_name(
        [
            lookup(
                scored_df.filter(f"{score} IS NOT NULL"),
                thresholds_df,
                group_cols,
                "inner",
            ),
            thresholds_df,
        ]
    )
    count_exprs = [
        F.count(score).alias("row_count"),
        expr("count_if(label = 1) AS bad_rows"),
    ]
    return combined_df.groupBy(*thresholds_df.columns).agg(
        *count_exprs, *_alert_aggregates("label", "1", f"{score} >= threshold")
    )


def compute_confusion_matrices(
    scored_df: DataFrame, thresholds: Mapping[str, float], score: str = "probability"
) -> DataFrame:
    """Compute a 2x2 confusion matrix per named threshold (``rule``), with each cell's share of its ``actual`` class."""
    valid_df = scored_df.filter(f"{score} IS NOT NULL").withColumnRenamed(
        "label", "actual"
    )

    def build_matrix(rule: str, threshold: float) -> DataFrame:
        predictions_df = valid_df.withColumn(
            "predicted", (col(score) >= threshold).cast("int")
        )
        counts_df = count_on_grid(
            predictions_df, {"actual": (0, 1), "predicted": (0, 1)}, "orders"
        )
        return counts_df.select(
            lit(rule).alias("rule"), lit(threshold).alias("threshold"), "*"
        )

    class_size = F.sum("orders").over(Window.partitionBy("rule", "actual"))
    matrices_df = union_by_name(
        build_matrix(rule, threshold) for rule, threshold in thresholds.items()
    )
    return matrices_df.withColumn("share", ratio_or_zero("orders", class_size))
