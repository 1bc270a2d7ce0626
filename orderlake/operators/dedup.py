"""Deterministic deduplication by key.

These operators use aggregations rather than ranking windows. Partial aggregation reduces skewed keys before the
shuffle, and Catalyst knows the result is unique per key, so it eliminates left joins to it whose columns are unused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct, when

from orderlake.functions import ColumnOrName


def deduplicate_by_rank(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    rank_column: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return the keys and ``order_by`` columns of the highest-ranked row for each key.

    Rows are compared column by column, with nulls lowest. ``rank_column`` also keeps the selected values as a
    struct for comparison with later rows. If ``condition`` is given, only matching rows are considered. Unlike a
    filter, it is not pushed down past an upstream shuffle, so several deduplications can reuse that shuffle.
    """
    max_rank_col = rank_column or "_winner"
    rank = (
        struct(*order_by) if condition is None else when(condition, struct(*order_by))
    )
    deduplicated = (
        df.groupBy(*keys)
        .agg(F.max(rank).alias(max_rank_col))
        .select("*", f"{max_rank_col}.*")
    )
    if condition is not None:
        deduplicated = deduplicated.filter(isnotnull(max_rank_col))
    return deduplicated if rank_column else deduplicated.drop(max_rank_col)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate over pre-counted values that selects the most frequent non-null one, the lowest on ties.

    Unlike Spark's ``mode``, it holds one candidate per group in memory rather than every distinct value.
    """
    return expr(
        f"min_by({value_col}, if({value_col} IS NULL, NULL, struct(-{count_col}, {value_col})))"
    )
