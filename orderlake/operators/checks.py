"""Declarative data quality rules and key constraints, evaluated with Spark."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderlake.operators.joins import attach, union_by_name
from orderlake.operators.reshape import melt


@dataclass(frozen=True)
class KeyConstraint:
    """A primary key, or a foreign key if it ``references`` a table with a column of the same name.

    The methods return SQL aggregate expressions over the output of :func:`count_key_usage`.
    """

    name: str
    table: str
    column: str
    references: str | None = None

    @property
    def tables(self) -> list[str]:
        return [self.table, self.references] if self.references else [self.table]

    def rows(self) -> str:
        return self._sum(self.table, "true")

    def nulls(self) -> str:
        return self._sum(self.table, "value IS NULL")

    def violations(self) -> str:
        if self.references:
            return self._sum(self.table, f"value IS NOT NULL AND {self.references} = 0")
        return self._sum(f"{self.table} - 1", f"value IS NOT NULL AND {self.table} > 1")

    def faults(self) -> str:
        """Return SQL that counts the rows whose key is null or violates the constraint."""
        return f"({self.nulls()} + {self.violations()})"

    def _sum(self, expr: str, predicate: str) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE key = '{self.column}' AND {predicate}), 0)"


def apply_rules(metric_dfs: Iterable[DataFrame], rules: Mapping[str, str]) -> DataFrame:
    """Return one row per check, with its ``check_name``, ``value`` and whether it ``passed``.

    Each metric DataFrame has a single row and one column per check, so checks on the same table share a scan.
    Each rule is a SQL predicate on ``value``. A null value fails the check.
    """
    values_df = union_by_name(
        melt(df, [], df.columns, "check_name", "value") for df in metric_dfs
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rule}" for name, rule in rules.items()
    )
    return values_df.selectExpr(
        "*", f"(CASE check_name {when_clauses} END) IS TRUE AS passed"
    )


def audit_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Return one row per constraint with its row, null key and violation counts, and whether it ``holds``.

    Duplicates violate a primary key, and orphaned values violate a foreign key. Only foreign keys are nullable.
    """
    audit_structs = ", ".join(
        f"""named_struct(
            'constraint_name', '{key.name}',
            'checked_rows', {key.rows()},
            'null_keys', {key.nulls()},
            'violations', {key.violations()},
            'holds', {key.violations() if key.references else key.faults()} = 0)"""
        for key in keys
    )
    return (
        count_key_usage(tables, keys)
        .selectExpr(f"array({audit_structs}) AS audits")
        .selectExpr("inline(audits)")
    )


def count_key_usage(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Count rows by ``key`` column and ``value``, with one count column per table.

    Each table is scanned once and all keys share one shuffle. There are no joins, so a hot key is just a large count.
    """
    key_columns: dict[str, set[str]] = defaultdict(set)
    for key in keys:
        for table in key.tables:
            key_columns[table].add(key.column)
    key_values_df = union_by_name(
        melt(
            tables[table],
            [f"{index} AS origin"],
            sorted(key_columns[table]),
            "key",
            "value",
            "string",
        )
        for index, table in enumerate(key_columns)
    )
    count_exprs = (
        F.expr(f"count_if(origin = {index}) AS {table}")
        for index, table in enumerate(key_columns)
    )
    return key_values_df.groupBy("key", "value").agg(*count_exprs)


def count_bucketed_key_usage(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint], column: str
) -> DataFrame:
    """Compute :func:`count_key_usage` for tables co-bucketed by ``column``, avoiding a shuffle for that column.

    Nulls in that column are counted in a separate row for each table.
    """
    table_names = list(
        dict.fromkeys(
            table for key in keys if key.column == column for table in key.tables
        )
    )
    count_dfs = [
        tables[name].groupBy(column).agg(count("*").alias(name)) for name in table_names
    ]
    usage_dfs = []
    # Emit each value from the first table that contains it. Full outer joins would lose bucketing after the first join.
    for index, df in enumerate(count_dfs):
        for earlier_df in count_dfs[:index]:
            df = attach(df, earlier_df, column, "left_anti")
        for later_df in count_dfs[index + 1 :]:
            df = attach(df, later_df, column)
        usage_dfs.append(
            df.selectExpr(
                f"'{column}' AS key", f"string({column}) AS value", *table_names[index:]
            )
        )
    if unbucketed_keys := [key for key in keys if key.column != column]:
        usage_dfs.append(count_key_usage(tables, unbucketed_keys))
    return union_by_name(usage_dfs).fillna(0)
