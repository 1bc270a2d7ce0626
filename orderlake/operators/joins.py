"""Joins that preserve the grain of the left side and tolerate skew in its join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per key. Null keys never match.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed partitions. Skew handling
    requires both sides to be shuffled for this join, but Spark skips the shuffle for a dimension that was just
    deduplicated on the same key. Adding the key's hash to the join condition forces that shuffle and lets the
    sort compare numbers instead of strings. The hash is not stored as a column, so it adds no shuffle data.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = {key: f"_their_{key}" for key in keys}
    hash_condition = xxhash64(*keys) == xxhash64(*right_keys.values())
    key_conditions = (
        col(key) == col(right_key) for key, right_key in right_keys.items()
    )
    facts = facts.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")
    return facts.join(
        dimension.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    ).drop(*right_keys.values())


def attach(
    frame: DataFrame, details: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Sort-merge join two DataFrames that are either unique per key, and so not skewed, or identically bucketed.

    Inputs that were just aggregated by the key are already partitioned by it and mostly sorted. A sort-merge
    join then needs no shuffle, whereas a broadcast would send one side to every executor.
    """
    return frame.join(details.hint("merge"), key, how)


def repartition_by_key(
    frame: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``key`` into ``num_partitions`` partitions; by default, Spark chooses the number."""
    return (
        frame.repartition(num_partitions, key)
        if num_partitions
        else frame.repartition(key)
    )


def flag_orphans(
    children: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``: true where a child's key is null or absent from ``parents``."""
    parent_keys = parents.select(key).distinct().withColumn(flag_col, lit(False))
    return lookup(children, parent_keys, key).withColumn(
        flag_col, col(flag_col).isNull()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
