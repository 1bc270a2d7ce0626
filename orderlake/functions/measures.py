"""Ratios, means and bucketing with explicit rounding and empty-group handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from orderlake.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(22,2)"


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName, scale: int, data_type: str = "double"
) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0.

    Uses decimal division because floating-point error can round an exact tie in the wrong direction.
    """
    return F.round(try_divide(as_column(total).cast(MONEY_TOTAL), count), scale).cast(
        data_type
    )


def rounded_mean(value: ColumnOrName, scale: int, data_type: str = "double") -> Column:
    """Aggregate non-null integers or monetary amounts to their mean, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(F.sum(value), F.count(value), scale, data_type)


def as_percent(flag: ColumnOrName) -> Column:
    """Map true to 100 and false to 0, preserving nulls, so the mean is a percentage of the non-null flags."""
    return as_column(flag).cast("int") * 100


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def smoothed_rate(
    successes: ColumnOrName,
    trials: ColumnOrName,
    prior: ColumnOrName,
    prior_weight: int,
) -> Column:
    """Smooth a rate towards ``prior`` with ``prior_weight`` pseudo-observations to stabilize small samples."""
    return (as_column(successes) + as_column(prior) * prior_weight) / (
        as_column(trials) + prior_weight
    )


def bucket_by_edges(value: ColumnOrName, upper_edges: Sequence[float]) -> Column:
    """Return the 1-based bucket of ``value`` given ascending, inclusive upper edges, with a final overflow bucket."""
    value = as_column(value)
    return sum(((value > edge).cast("int") for edge in upper_edges), lit(1))


def bucket_by_rank(rank: str, row_count: str, num_buckets: int) -> Column:
    """Return the 1-based equal-frequency bucket for a 1-based ``rank`` among ``row_count`` rows."""
    ceil_expr = (
        f"({num_buckets} * ({rank} - 1) + {row_count} - 2) div ({row_count} - 1)"
    )
    return expr(f"int(if({rank} = 1, 1, {ceil_expr}))")
