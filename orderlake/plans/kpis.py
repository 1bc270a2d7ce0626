"""KPIs and dashboard datasets. Sums and means ignore nulls, and are null if there are no non-null values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
    try_divide,
)

from orderlake.functions.measures import (
    MONEY_TOTAL,
    as_percent,
    rounded_mean,
    rounded_ratio,
)
from orderlake.operators.joins import Join, attach, lookup
from orderlake.plans.gold import IS_DELIVERED, IS_SALE, ITEM_VALUE, aggregate_shipments
from orderlake.session import materialize

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_SIZE_LOG2 = 14


def purchase_month() -> Column:
    """Truncate ``date_key`` to the first day of its month."""
    return trunc("date_key", "month").alias("month")


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("orders"),
        count_distinct("customer_unique_id").alias("customers"),
        F.sum("order_value").cast(MONEY_TOTAL).alias("gmv"),
        rounded_mean("order_value", 2, MONEY_TOTAL).alias("aov"),
        rounded_mean(as_percent("is_late"), 2).alias("pct_late"),
        rounded_mean("review_score", 2).alias("avg_review"),
    ]


def compute_monthly_kpis(fact_orders: DataFrame) -> DataFrame:
    """Aggregate sales by month: orders, distinct customers, GMV, average order value, late rate and review score."""
    return (
        fact_orders.filter(IS_SALE).groupBy(purchase_month()).agg(*_sales_aggregates())
    )


def compute_overall_kpis(fact_orders: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`compute_monthly_kpis` over all time, as a single row."""
    metrics = fact_orders.filter(IS_SALE).agg(*_sales_aggregates())
    return metrics.select("gmv", "orders", "customers", "aov", "pct_late", "avg_review")


def compute_item_weighted_seller_kpis(
    items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame, join: Join = lookup
) -> DataFrame:
    """Compute seller KPIs across all order statuses, weighting each order by the seller's item count."""
    return _compute_seller_kpis(
        items, fact_orders, dim_seller, weight=col("items_qty"), join=join
    )


def compute_order_weighted_seller_kpis(
    items: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Compute seller KPIs for sales only, weighting orders equally so large baskets do not bias the means."""
    return _compute_seller_kpis(
        items, fact_orders.filter(IS_SALE), dim_seller, weight=lit(1)
    )


def _compute_seller_kpis(
    items: DataFrame,
    fact_orders: DataFrame,
    dim_seller: DataFrame,
    weight: Column,
    join: Join = lookup,
) -> DataFrame:
    shipments = aggregate_shipments(
        items, expr(f"sum({ITEM_VALUE}) AS gmv")
    ).withColumn("weight", weight)
    outcomes = fact_orders.select("order_id", "delivery_delay_days", "review_score")
    seller_metrics = (
        join(shipments, outcomes, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            count("*").alias("orders"),
            F.sum("gmv").cast(MONEY_TOTAL).alias("gmv"),
            _weighted_mean("delivery_delay_days", 1).alias("avg_delay_days"),
            _weighted_mean("review_score", 2).alias("avg_review"),
        )
    )
    return attach(
        dim_seller.select("seller_id", "state"), seller_metrics, "seller_id", "inner"
    )


def _weighted_mean(value_col: str, scale: int) -> Column:
    non_null_weight = expr(f"sum(weight) FILTER (WHERE {value_col} IS NOT NULL)")
    return rounded_ratio(expr(f"sum(weight * {value_col})"), non_null_weight, scale)


def compute_seller_gmv(fact_sales: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Compute GMV per seller.

    Matches ``gmv`` from :func:`compute_item_weighted_seller_kpis` without needing reviews or a distinct order count.
    """
    totals = fact_sales.groupBy("seller_id").agg(
        F.sum("total_value").cast(MONEY_TOTAL).alias("gmv")
    )
    return attach(totals, dim_seller, "seller_id", "left_semi")


def compute_payment_mix(fact_payments: DataFrame) -> DataFrame:
    """Compute the payment count, amount and share of the total paid for each payment type."""
    aggregates = [
        count("*").alias("payments"),
        F.sum("payment_value").cast(MONEY_TOTAL).alias("amount"),
    ]
    totals = materialize(fact_payments.groupBy("payment_type").agg(*aggregates))
    return totals.withColumn(
        "amount_share",
        _share_of_total("amount", totals.select(F.sum("amount")).scalar()),
    )


def delivery_by_state(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute mean delivery time and late rate by the state of the customer's latest address."""
    return (
        join_deliveries_to_addresses(fact_orders, dim_customer, "state")
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg(as_percent("is_late")).alias("pct_late"),
        )
    )


def join_deliveries_to_addresses(
    fact_orders: DataFrame, dim_customer: DataFrame, *address_cols: str
) -> DataFrame:
    """Inner join deliveries with a non-null delivery time to ``address_cols`` of the customer's latest address."""
    delivered_orders = fact_orders.filter(
        f"{IS_DELIVERED} AND delivery_days IS NOT NULL"
    )
    deliveries = delivered_orders.select(
        "customer_unique_id", "delivery_days", "is_late"
    )
    return lookup(
        deliveries,
        dim_customer.select("customer_unique_id", *address_cols),
        "customer_unique_id",
        "inner",
    )


def filter_reviewed_deliveries(fact_orders: DataFrame) -> DataFrame:
    """Return delivered orders whose delay and review score are both non-null."""
    return fact_orders.filter(IS_DELIVERED).filter(
        isnotnull("delivery_delay_days") & isnotnull("review_score")
    )


def score_by_delay(fact_orders: DataFrame) -> DataFrame:
    """Compute mean review score and bad-review rate by days late. Early deliveries count as 0 days late."""
    return (
        filter_reviewed_deliveries(fact_orders)
        .groupBy(expr("greatest(delivery_delay_days, 0) AS days_late"))
        .agg(
            count("*").alias("orders"),
            avg("review_score").alias("avg_review"),
            expr("avg(int(is_bad_review)) AS bad_rate"),
        )
    )


def revenue_by_category(
    fact_sales: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Aggregate sales by month, product category and seller state, with each group's share of monthly GMV."""
    sales = lookup(
        fact_sales.filter(IS_SALE),
        dim_date.select("date_key", "year_month"),
        "date_key",
        "inner",
    )
    sales = lookup(
        sales, dim_product.select("product_id", "category"), "product_id", "inner"
    )
    sales = lookup(
        sales,
        dim_seller.selectExpr("seller_id", "state AS seller_state"),
        "seller_id",
        "inner",
    )
    totals = sales.groupBy("year_month", "category", "seller_state").agg(
        count("*").alias("items_sold"),
        count_distinct("order_id").alias("orders"),
        F.sum("total_value").cast(MONEY_TOTAL).alias("gmv"),
    )
    return totals.withColumn(
        "month_share",
        _share_of_total("gmv", F.sum("gmv").over(Window.partitionBy("year_month"))),
    )


def _share_of_total(amount_col: str, total: Column) -> Column:
    """Divide ``amount_col`` by an exact decimal total, casting both to double because decimal division rounds."""
    return try_divide(col(amount_col).cast("double"), total.cast("double"))


def approx_monthly_customers(fact_orders: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts with HyperLogLog sketches.

    Only one fixed-size sketch per month and task is shuffled, and the cumulative count merges those sketches.
    """
    monthly_sketches = (
        fact_orders.filter(f"{IS_SALE} AND date_key IS NOT NULL")
        .groupBy(purchase_month())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_unique_id", SKETCH_SIZE_LOG2).alias("buyers"),
        )
    )
    # An unpartitioned window is safe here: there is one row per month regardless of data volume.
    cumulative_sketch = hll_union_agg("buyers").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "orders",
        hll_sketch_estimate("buyers").alias("customers"),
        hll_sketch_estimate(cumulative_sketch).alias("customers_to_date"),
    )


def summarize_repeat_purchases(fact_orders: DataFrame) -> DataFrame:
    """Count unique customers by number of purchases, with the average number of days between purchases."""
    customer_stats = (
        fact_orders.filter(f"{IS_SALE} AND customer_unique_id IS NOT NULL")
        .groupBy("customer_unique_id")
        .agg(
            count("*").alias("purchases"),
            try_divide(
                datediff(F.max("date_key"), F.min("date_key")), count("date_key") - 1
            ).alias("pause"),
        )
    )
    return customer_stats.groupBy("purchases").agg(
        count("*").alias("customers"),
        F.sum("purchases").alias("orders"),
        avg("pause").alias("avg_days_between"),
    )
