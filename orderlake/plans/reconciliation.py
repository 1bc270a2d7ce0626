"""Reconcile gross merchandise value (GMV) with payments received, to the cent and across all order statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from orderlake.functions.measures import MONEY_TOTAL, rounded_mean
from orderlake.operators.joins import combine_summaries
from orderlake.plans.gold import IS_SALE

ONE_CENT = "0.01"
OVERPAYMENT = "paid_value - order_value"
IS_OVERPAID = f"{OVERPAYMENT} > {ONE_CENT}"
HAS_NO_ITEMS = "items_qty IS NULL"
IS_UNPAID = "paid_value IS NULL"


def _filtered_sum_sql(
    amount_expr: str, condition: str = "true", if_none: str = "NULL"
) -> str:
    return f"cast(coalesce(sum({amount_expr}) FILTER (WHERE {condition}), {if_none}) AS {MONEY_TOTAL})"


def compute_order_totals(fact_orders: DataFrame) -> DataFrame:
    """Aggregate ``fact_orders`` into a single row of reconciliation totals and counts."""
    return fact_orders.selectExpr(
        f"{_filtered_sum_sql('order_value')} AS gmv",
        f"{_filtered_sum_sql('paid_value', HAS_NO_ITEMS, if_none='0')} AS paid_without_items",
        f"{_filtered_sum_sql(OVERPAYMENT, if_none='0')} AS net_overpayment",
        f"{_filtered_sum_sql('order_value', IS_UNPAID, if_none='0')} AS unpaid_items",
        f"count_if({HAS_NO_ITEMS}) AS orders_without_items",
        f"count_if({IS_UNPAID}) AS orders_without_payment",
        f"count_if({IS_OVERPAID}) AS overpaid_orders",
    )


def compute_item_total(fact_sales: DataFrame) -> DataFrame:
    """Return total GMV from ``fact_sales`` as a single row."""
    return fact_sales.selectExpr(f"{_filtered_sum_sql('total_value')} AS gmv_items")


def compute_payment_total(fact_payments: DataFrame) -> DataFrame:
    """Return the total amount paid as a single row."""
    return fact_payments.selectExpr(
        f"{_filtered_sum_sql('payment_value')} AS total_paid"
    )


def with_reconciliation_gap(totals: DataFrame) -> DataFrame:
    """Add ``gap``, the absolute difference between GMV and payments after the bridge adjustments."""
    expected_paid_sql = "gmv + paid_without_items + net_overpayment - unpaid_items"
    return totals.selectExpr(
        "*", f"cast(abs({expected_paid_sql} - total_paid) AS {MONEY_TOTAL}) AS gap"
    )


def reconcile_fact_totals(
    fact_sales: DataFrame, fact_orders: DataFrame, fact_payments: DataFrame
) -> DataFrame:
    """Return the totals of the three fact tables, with counts of the orders that explain the differences."""
    return combine_summaries(
        compute_item_total(fact_sales),
        compute_order_totals(fact_orders),
        compute_payment_total(fact_payments),
    ).selectExpr(
        "gmv_items",
        "gmv AS gmv_orders",
        "total_paid",
        "orders_without_items",
        "orders_without_payment",
        "overpaid_orders",
    )


def build_gmv_bridge(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Return the adjustments from GMV to total payments and flag whether the remaining gap is under one cent."""
    return with_reconciliation_gap(
        combine_summaries(
            compute_order_totals(fact_orders), compute_payment_total(fact_payments)
        )
    ).selectExpr(
        "gmv",
        "paid_without_items",
        "net_overpayment",
        "unpaid_items",
        "total_paid",
        "gap",
        f"(gap < {ONE_CENT}) IS TRUE AS closes",
    )


def find_overpaid_orders(fact_orders: DataFrame) -> DataFrame:
    """Return orders whose payments exceed their item and freight total by more than one cent."""
    return fact_orders.filter(IS_OVERPAID).selectExpr(
        "order_id",
        "order_value",
        "paid_value",
        f"cast({OVERPAYMENT} AS {MONEY_TOTAL}) AS overpayment",
        "main_payment_type",
        "max_installments",
    )


def compare_overpaid_installments(fact_orders: DataFrame) -> DataFrame:
    """Compare the mean installment count of overpaid orders with that of other orders.

    A higher mean for overpaid orders suggests that the overpayment is interest.
    """
    return (
        fact_orders.filter(f"NOT ({HAS_NO_ITEMS} OR {IS_UNPAID})")
        .groupBy(expr(IS_OVERPAID).alias("overpaid"))
        .agg(
            count("*").alias("orders"),
            rounded_mean("max_installments", 1).alias("avg_installments"),
        )
    )


def summarize_orders_without_items(fact_orders: DataFrame) -> DataFrame:
    """Count orders without items and sum their payments, by status.

    Missing items are flagged as an anomaly unless the status explicitly excludes the order from sales.
    """
    return (
        fact_orders.filter(HAS_NO_ITEMS)
        .groupBy("order_status")
        .agg(
            count("*").alias("orders"),
            expr(_filtered_sum_sql("paid_value")).alias("paid_value"),
        )
        .withColumn("is_anomaly", expr(f"({IS_SALE}) IS NOT FALSE"))
    )
