"""Unpivoting, zero-filled count grids and column profiling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``value_cols`` into ``var_name`` and ``value_name`` columns, casting the values to ``data_type``."""
    pairs = ", ".join(
        f"'{column}', cast({column} AS {data_type})" for column in value_cols
    )
    return df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {pairs}) AS ({var_name}, {value_name})"
    )


def count_on_grid(
    df: DataFrame, axes: Mapping[str, Iterable], count_col: str
) -> DataFrame:
    """Count rows per combination of axis values, filling missing combinations with 0."""
    grid = df.sparkSession.range(1, numPartitions=1).select(lit(0).alias(count_col))
    for axis, values in axes.items():
        grid = grid.withColumn(axis, explode(lit(list(values))))
    rows = df.select(*axes, lit(1).alias(count_col))
    return rows.unionByName(grid).groupBy(*axes).agg(F.sum(count_col).alias(count_col))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null rate, mean, min and max in a single pass, with one row per numeric column (``feature``)."""
    summaries = ", ".join(f"""named_struct(
            'feature', '{column}',
            'null_share', avg(int({column} IS NULL)),
            'mean_value', avg(double({column})),
            'min_value', double(min({column})),
            'max_value', double(max({column})))""" for column in columns)
    return df.selectExpr(f"array({summaries}) AS summaries").selectExpr(
        "inline(summaries)"
    )
