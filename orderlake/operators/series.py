"""Operators on daily time series.

Inputs are pre-aggregated to one row per day, so window size is bounded by the date range rather than data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    date_sub,
    lead,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)


def fill_missing_days(
    daily: DataFrame, date_col: str, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps between the first and last date of each series, setting ``measure`` to 0."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = daily.withColumn(
        "_span", sequence(date_col, coalesce(date_sub(next_date, 1), date_col))
    )
    exploded = spans.select(
        *keys, measure, posexplode("_span").alias("_offset", date_col)
    )
    return exploded.selectExpr(
        *keys, date_col, f"if(_offset = 0, {measure}, 0) AS {measure}"
    )


def with_centred_mean(
    daily: DataFrame,
    date_col: str,
    measure: str,
    output_col: str,
    reach: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a centred moving average with ``reach`` days on each side; null if any day in the window is missing."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(-reach, reach)
    )
    is_complete = count(measure).over(window) == 2 * reach + 1
    return daily.withColumn(output_col, when(is_complete, avg(measure).over(window)))


def with_trailing_sums(
    daily: DataFrame,
    date_col: str,
    measures: Mapping[str, str],
    days: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's sum over the previous ``days`` calendar days, excluding the current day; 0 if empty."""
    window = (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(-days, -1)
    )
    return daily.withColumns(
        {
            name: coalesce(F.sum(measure).over(window), lit(0))
            for name, measure in measures.items()
        }
    )
