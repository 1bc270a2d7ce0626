"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects all distinct values of a group in one task. The exact implementation here
counts the values, ranks them by cumulative count and interpolates between the two around each target position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
)

from orderlake.operators.cumulative import running_totals
from orderlake.operators.reshape import melt

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, Fraction],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_col``, with one row per group and one column per level.

    Nulls are ignored. ``weight`` names an optional column of frequency weights.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, col(value_col).cast("double").alias("_value"))
        .agg(expr(f"sum({weight or 1}) AS _rows"))
    )
    ranked = running_totals(value_counts, ["_value"], {"_rank": "_rows"}, keys)
    return ranked.groupBy(*keys).agg(
        *(
            expr(f"{interpolated_quantile_sql(level)} AS {name}")
            for name, level in levels.items()
        )
    )


def interpolated_quantile_sql(level: Fraction) -> str:
    """Build a SQL quantile aggregate over distinct ``_value`` rows with the cumulative row count ``_rank``.

    The position uses integer arithmetic to avoid rounding error when it falls exactly on a value.
    """
    numerator = f"({level.numerator} * (_rank_total - 1))"
    lower = f"min(_value) FILTER (WHERE _rank > {numerator} div {level.denominator})"
    upper = (
        f"min(_value) FILTER (WHERE _rank > {numerator} div {level.denominator} + 1)"
    )
    fraction = f"max({numerator} % {level.denominator}) / {level.denominator}"
    return f"{lower} + coalesce(({upper} - {lower}) * ({fraction}), 0)"


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches, one row per column (``feature``) and ``percent``.

    Each ``estimate`` is a value from its column with a rank error of at most ``value_count / accuracy``.
    """
    estimates = (
        melt(df, [], columns, "feature", "value")
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx(
                "value", [percent / 100 for percent in percents], accuracy
            ).alias("estimates"),
        )
    )
    requested_features = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("feature")
    )
    return (
        requested_features.join(estimates, "feature", "left")
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .selectExpr(
            "feature",
            "percent",
            "coalesce(value_count, 0) AS value_count",
            "estimates[index] AS estimate",
        )
    )
