"""Incrementally update the monthly KPIs from the order fact table's change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderlake.functions.measures import MONEY_TOTAL, as_percent, rounded_ratio
from orderlake.jobs.merges import KPI_INPUTS, OrderFactStore
from orderlake.operators.joins import union_by_name
from orderlake.plans.gold import IS_SALE
from orderlake.plans.kpis import purchase_month
from orderlake.session import materialize
from orderlake.sources.keyed_table import CHANGE_COLUMN, PREVIOUS_COLUMN, KeyedTable
from orderlake.sources.warehouse import Warehouse

KPI_COLUMNS = ("orders", "customers", "gmv", "aov", "pct_late", "avg_review")


class MonthlyKpiStore:
    """The KPIs of ``kpis.compute_monthly_kpis``, stored with their sums so that changes can be applied or retracted.

    Distinct customer counts are not additive, so a second table counts orders per customer and month, and a customer
    is counted while that row exists. Commit N of both tables corresponds to commit N of the fact table, which lets
    an interrupted update resume without applying any change twice.
    """

    def __init__(self, fact_store: OrderFactStore, warehouse: Warehouse):
        self.facts = fact_store.table
        buyer_keys = ["customer_unique_id", "month"]
        self.buyers = KeyedTable(
            warehouse.spark, warehouse.path("buyers"), buyer_keys, in_place=True
        )
        self.months = KeyedTable(
            warehouse.spark,
            warehouse.path("months"),
            ["month"],
            partitions=1,
            remembered=KPI_COLUMNS,
        )

    def catch_up(self) -> None:
        """Apply unprocessed fact table commits to the affected months."""
        for commit in range(
            self.months.last_commit() + 1, self.facts.last_commit() + 1
        ):
            deltas_df = _compute_deltas(self.facts.changes(commit))
            if self.buyers.last_commit() < commit:
                _merge_deltas(
                    self.buyers,
                    deltas_df.select(*self.buyers.keys, "orders").dropna(
                        subset="customer_unique_id"
                    ),
                )
            customer_deltas_df = self.buyers.changes(commit).selectExpr(
                "month",
                f"int({CHANGE_COLUMN} = 'inserted') - int({CHANGE_COLUMN} = 'deleted') AS customers",
            )
            _merge_deltas(
                self.months,
                union_by_name(
                    [deltas_df.drop("customer_unique_id"), customer_deltas_df]
                ),
                _with_kpis,
            )

    def read(self) -> DataFrame:
        return self.months.read().select("month", *KPI_COLUMNS)

    def read_with_change(self) -> DataFrame:
        """Return the KPIs with each month's change type in the last commit: unchanged, updated or inserted."""
        changes_df = self.months.changes(self.months.last_commit())
        kpi_changes_df = changes_df.filter(
            ~struct(*KPI_COLUMNS).eqNullSafe(col(PREVIOUS_COLUMN))
        )
        change_types_df = kpi_changes_df.selectExpr(
            "month AS changed_month", f"{CHANGE_COLUMN} AS change"
        )
        joined_df = self.read().join(
            change_types_df, col("month").eqNullSafe(col("changed_month")), "left"
        )
        return joined_df.drop("changed_month").fillna("unchanged", "change")


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute signed monthly deltas that add each changed order's new values and retract its previous values."""
    signed_df = union_by_name(
        [
            changes_df.selectExpr(*KPI_INPUTS, "1 AS sign"),
            changes_df.selectExpr(f"{PREVIOUS_COLUMN}.*", "-1 AS sign"),
        ]
    )
    sign = col("sign")
    measures = {"value": col("order_value"), "late": as_percent("is_late")}
    measures["score"] = col("review_score")
    return signed_df.filter(IS_SALE).select(
        purchase_month(),
        "customer_unique_id",
        sign.alias("orders"),
        *(
            when(sign > 0, value).otherwise(-value).alias(f"{name}_sum")
            for name, value in measures.items()
        ),
        *(
            when(value.isNotNull(), sign).alias(f"{name}_count")
            for name, value in measures.items()
        ),
    )


def _merge_deltas(
    table: KeyedTable,
    deltas_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] = lambda sums: sums,
) -> None:
    """Add ``deltas_df`` to the stored sums by key in a single commit, deleting keys with no remaining orders."""
    net_deltas_df = materialize(_sum_deltas(deltas_df, table.keys))
    affected_keys_df = net_deltas_df.select(*table.keys)
    existing_df = (
        table.find(affected_keys_df).select(*net_deltas_df.columns)
        if table.last_commit()
        else net_deltas_df.limit(0)
    )
    table.merge_recomputed(
        affected_keys_df,
        finalize(
            _sum_deltas(union_by_name([net_deltas_df, existing_df]), table.keys).filter(
                "orders > 0"
            )
        ),
    )


def _sum_deltas(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    column_types = {
        name: MONEY_TOTAL if name == "value_sum" else "bigint"
        for name in deltas_df.columns
        if name not in keys
    }
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    )
    return deltas_df.groupBy(*keys).agg(*sum_exprs)


def _with_kpis(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            "gmv": when(col("value_count") > 0, col("value_sum")),
            "aov": rounded_ratio("value_sum", "value_count", 2, MONEY_TOTAL),
            "pct_late": rounded_ratio("late_sum", "late_count", 2),
            "avg_review": rounded_ratio("score_sum", "score_count", 2),
        }
    )
