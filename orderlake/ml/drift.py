"""Measure feature drift relative to a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    when,
)

from orderlake.ml.preparation import MIN_CATEGORY_ROWS
from orderlake.ml.splits import TimeSplit
from orderlake.operators.cumulative import running_totals
from orderlake.operators.joins import lookup, union_by_name
from orderlake.operators.reshape import melt
from orderlake.plans.features import CATEGORICAL_FEATURES
from orderlake.plans.kpis import purchase_month
from orderlake.session import materialize

BINS = 5
MIN_BIN_SHARE = 0.0001


def compute_psi(
    df: DataFrame, features: Sequence[str], split: TimeSplit = TimeSplit()
) -> DataFrame:
    """Compute ``orders``, ``null_share`` and the population stability index ``psi`` per month and feature.

    ``df`` should be a stored table. Bins are derived from the training rows: quintiles for numeric features, and
    one bin per frequent value plus one for all other values for categorical features. Nulls get their own bin.
    Bin shares are floored at ``MIN_BIN_SHARE`` so that empty bins also contribute. PSI is null if there are no
    training rows.
    """
    features_df = df.select(
        purchase_month(), expr(split.train).alias("is_train"), *features
    )
    feature_groups = (
        (
            _bin_numeric_values,
            "double",
            [name for name in features if name not in CATEGORICAL_FEATURES],
        ),
        (
            _bin_categorical_values,
            "string",
            [name for name in features if name in CATEGORICAL_FEATURES],
        ),
    )
    binned_df = union_by_name(
        bin_fn(_count_feature_values(features_df, names, data_type))
        for bin_fn, data_type, names in feature_groups
        if names
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("orders", "train"))
    bin_counts_df = materialize(
        binned_df.fillna("missing", "bin")
        .groupBy("feature", "bin", "month")
        .agg(*sum_exprs)
    )

    train_bins_df = bin_counts_df.groupBy("feature", "bin").agg(
        F.sum("train").alias("train")
    )
    train_totals_df = train_bins_df.groupBy("feature").agg(
        F.sum("train").alias("train_rows")
    )
    expected_df = lookup(train_bins_df, train_totals_df, "feature").selectExpr(
        "feature", "bin", "try_divide(train, train_rows) AS q"
    )
    month_totals_df = bin_counts_df.groupBy("feature", "month").agg(
        F.sum("orders").alias("month_rows")
    )
    shares_df = lookup(
        lookup(bin_counts_df, expected_df, ["feature", "bin"]),
        month_totals_df,
        ["feature", "month"],
    )

    # Start from the PSI of an empty month, which is the same for all months, then replace the terms of populated bins.
    p = col("orders") / col("month_rows")
    q = col("q")
    zero = lit(0.0)
    empty_psi_df = expected_df.groupBy("feature").agg(
        F.sum(_psi_term(zero, q)).alias("if_empty")
    )
    monthly_df = shares_df.groupBy("month", "feature").agg(
        F.sum("orders").alias("orders"),
        F.sum(when(col("bin") == "missing", p).otherwise(0.0)).alias("null_share"),
        F.sum(_psi_term(p, q) - _psi_term(zero, q)).alias("own"),
    )
    psi = F.abs(col("if_empty") + col("own")).alias("psi")
    return lookup(monthly_df, empty_psi_df, "feature").select(
        "month", "feature", "orders", "null_share", psi
    )


def _count_feature_values(
    df: DataFrame, features: Sequence[str], data_type: str
) -> DataFrame:
    melted_df = melt(df, ["month", "is_train"], features, "feature", "value", data_type)
    count_exprs = count("*").alias("orders"), count_if("is_train").alias("train")
    return materialize(melted_df.groupBy("feature", "value", "month").agg(*count_exprs))


def _count_train_values(tallies: DataFrame) -> DataFrame:
    return (
        tallies.filter("value IS NOT NULL AND train > 0")
        .groupBy("feature", "value")
        .agg(F.sum("train").alias("n"))
    )


def _bin_numeric_values(tallies: DataFrame) -> DataFrame:
    ranked_df = running_totals(
        _count_train_values(tallies), ["value"], {"rank": "n"}, ["feature"]
    )
    quantile_exprs = (
        expr(f"min(value) FILTER (WHERE {BINS} * rank >= {i} * rank_total)")
        for i in range(1, BINS)
    )
    edges_df = ranked_df.groupBy("feature").agg(array(*quantile_exprs).alias("edges"))
    bin_index = size(
        F.filter(coalesce("edges", array()), lambda edge: edge < col("value"))
    )
    binned_df = lookup(tallies, edges_df, "feature").withColumn(
        "bin", when(isnotnull("value"), bin_index.cast("string"))
    )
    return binned_df.drop("value", "edges")


def _bin_categorical_values(tallies: DataFrame) -> DataFrame:
    bin_label = when(col("n") >= MIN_CATEGORY_ROWS, concat(lit("="), "value")).when(
        isnotnull("value"), "rare"
    )
    return (
        lookup(tallies, _count_train_values(tallies), ["feature", "value"])
        .withColumn("bin", bin_label)
        .drop("value", "n")
    )


def _psi_term(p: Column, q: Column) -> Column:
    clipped_p, clipped_q = (greatest(share, lit(MIN_BIN_SHARE)) for share in (p, q))
    return when(q.isNotNull(), (clipped_p - clipped_q) * log(clipped_p / clipped_q))
