"""Gold-layer star schema: four dimension tables and three fact tables.

Each fact table has its own grain. Delivery and review metrics are order-level, so they are excluded from the
item-level fact table, where repeating them for every item would bias averages towards large orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    dayofweek,
    expr,
    isnotnull,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from orderlake.functions.measures import MONEY_TOTAL, rounded_ratio
from orderlake.operators.checks import KeyConstraint
from orderlake.operators.joins import Join, attach, lookup
from orderlake.plans.periods import Period, Periods

# Business definitions as SQL expressions. Each evaluates to null if its input is null.
IS_SALE = "order_status NOT IN ('canceled', 'unavailable')"
IS_DELIVERED = "order_status = 'delivered'"
IS_LATE = "delivery_delay_days > 0"
IS_BAD_REVIEW = "review_score <= 2"
ITEM_VALUE = "price + freight_value"

KEYS = (
    KeyConstraint("pk_customer", "dim_customer", "customer_unique_id"),
    KeyConstraint("pk_seller", "dim_seller", "seller_id"),
    KeyConstraint("pk_product", "dim_product", "product_id"),
    KeyConstraint("pk_date", "dim_date", "date_key"),
    KeyConstraint(
        "fk_sales_customer",
        "fact_sales",
        "customer_unique_id",
        references="dim_customer",
    ),
    KeyConstraint(
        "fk_sales_seller", "fact_sales", "seller_id", references="dim_seller"
    ),
    KeyConstraint(
        "fk_sales_product", "fact_sales", "product_id", references="dim_product"
    ),
    KeyConstraint("fk_sales_date", "fact_sales", "date_key", references="dim_date"),
    KeyConstraint(
        "fk_orders_customer",
        "fact_orders",
        "customer_unique_id",
        references="dim_customer",
    ),
    KeyConstraint("fk_orders_date", "fact_orders", "date_key", references="dim_date"),
)

FACT_ORDERS_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "date_key",
    "order_status",
    "items_qty",
    "sellers_qty",
    "items_value",
    "freight_value",
    "order_value",
    "paid_value",
    "main_payment_type",
    "max_installments",
    "payments_qty",
    "delivery_days",
    "delivery_delay_days",
    "is_late",
    "review_score",
    "is_bad_review",
)


def customer_orders(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add customer, address, purchase date and delivery metrics. Fact tables hold only known customers' orders.

    ``customers`` may be the output of :func:`order_buyers`, which avoids shuffling the orders.
    """
    if "order_id" in customers.columns:
        return with_delivery_metrics(attach(orders, customers, "order_id", how))
    return with_delivery_metrics(lookup(orders, customers, "customer_id", how))


def order_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return known customers keyed by ``order_id``. Only the ID columns of the orders are shuffled."""
    if "order_id" in customers.columns:
        return customers
    return lookup(
        orders.select("order_id", "customer_id"), customers, "customer_id", "inner"
    ).drop("customer_id")


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add each order's purchase date, delivery time in days and late delivery flag."""
    return orders.selectExpr(
        "*",
        "date(purchase_ts) AS date_key",
        "datediff(delivered_ts, purchase_ts) AS delivery_days",
        f"{IS_LATE} AS is_late",
    )


def with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's review timestamp, score and bad-review flag; all are null if it has no review."""
    scores = reviews.selectExpr(
        "order_id", "answered_ts", "review_score", f"{IS_BAD_REVIEW} AS is_bad_review"
    )
    return attach(orders, scores, "order_id")


def with_coordinates(addresses: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` by zip prefix; they are null where the prefix is null or unknown."""
    return lookup(
        addresses, geolocation.select("zip_prefix", "lat", "lng"), "zip_prefix"
    )


def dim_date(spark: SparkSession, date_range: Period = Periods.calendar) -> DataFrame:
    """Build one row per day, with or without sales. ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday)."""
    day, (start_date, end_date) = col("date_key"), date_range
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_key")
    ).withColumns(
        {
            "year": year(day),
            "quarter": quarter(day),
            "month": month(day),
            "year_month": date_format(day, "yyyy-MM"),
            "month_name": date_format(day, "MMMM"),
            "day_of_week": dayofweek(day),
            "day_name": date_format(day, "EEEE"),
            "is_weekend": weekday(day) >= 5,
        }
    )


def dim_customer(customer_orders: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build one row per unique customer, with their latest order's address. ``customer_id`` changes every order."""
    unique_customers = customer_orders.groupBy("customer_unique_id").agg(
        F.max(struct("purchase_ts", "order_id", "zip_prefix", "city", "state")).alias(
            "latest"
        ),
        F.min("purchase_ts").alias("first_purchase_ts"),
        count("*").alias("total_orders"),
    )
    return with_coordinates(
        unique_customers.select("*", "latest.*"), geolocation
    ).select(
        "customer_unique_id",
        "zip_prefix",
        "city",
        "state",
        "lat",
        "lng",
        "first_purchase_ts",
        "total_orders",
        (col("total_orders") > 1).alias("is_repeat_customer"),
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the seller dimension, with coordinates looked up by zip prefix."""
    return with_coordinates(sellers, geolocation).select(*sellers.columns, "lat", "lng")


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension. The volume is null if a measurement is missing or it overflows a bigint."""
    volume = col("length_cm").cast("decimal(10,0)") * col("height_cm") * col("width_cm")
    return products.withColumn("volume_cm3", volume.try_cast("bigint"))


def fact_sales(
    items: DataFrame, customer_orders: DataFrame, join: Join = lookup
) -> DataFrame:
    """Build one row per item of a known order, for reporting revenue by product, category and seller."""
    orders = customer_orders.select(
        "order_id", "customer_unique_id", "date_key", "order_status"
    )
    return join(items, orders, "order_id", "inner").select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "seller_id",
        "product_id",
        "date_key",
        "order_status",
        "price",
        "freight_value",
        expr(ITEM_VALUE).alias("total_value"),
    )


def fact_payments(
    payments: DataFrame, customer_orders: DataFrame, join: Join = lookup
) -> DataFrame:
    """Build one row per payment of a known order, with the amount per installment."""
    orders = customer_orders.select("order_id", "customer_unique_id", "date_key")
    return join(payments, orders, "order_id", "inner").select(
        "order_id",
        "payment_sequential",
        "customer_unique_id",
        "date_key",
        "payment_type",
        "installments",
        "payment_value",
        rounded_ratio("payment_value", "installments", 2, "decimal(12,2)").alias(
            "installment_value"
        ),
    )


def aggregate_shipments(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the item count, item and freight totals, and any ``extra_aggs`` per shipment (order and seller)."""
    return items.groupBy("order_id", "seller_id").agg(
        count("*").alias("items_qty"),
        F.sum("price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
        *extra_aggs,
    )


def aggregate_baskets(shipments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute item and seller counts, item and freight totals, and any ``extra_aggs`` per order."""
    items_total = F.sum("items_value")
    freight_total = F.sum("freight_value")
    return shipments.groupBy("order_id").agg(
        F.sum("items_qty").alias("items_qty"),
        count("seller_id").alias("sellers_qty"),
        items_total.cast(MONEY_TOTAL).alias("items_value"),
        freight_total.cast(MONEY_TOTAL).alias("freight_value"),
        (items_total + freight_total).cast(MONEY_TOTAL).alias("order_value"),
        *extra_aggs,
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. The main payment type comes from the largest payment, the first on ties."""
    rank = when(
        isnotnull("payment_value"),
        struct("payment_value", -col("payment_sequential").cast("bigint")),
    )
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_value"),
        max_by("payment_type", rank).alias("main_payment_type"),
        F.max("installments").alias("max_installments"),
        count("*").alias("payments_qty"),
    )


def with_order_details(
    orders: DataFrame, baskets: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add basket, payment and review columns to each order.

    Child tables are reduced to one row per order before the join to prevent fan-out. Orders without
    items or payments get nulls rather than zeros, which excludes them from sums and averages.
    """
    with_baskets = attach(with_review(orders, reviews), baskets, "order_id")
    return attach(with_baskets, aggregate_payments(payments), "order_id")


def order_details(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build a denormalized row for each order of a known customer; ``fact_orders`` selects from these columns.

    Customers are joined last because that is the only join that requires shuffling the orders.
    """
    baskets = aggregate_baskets(aggregate_shipments(items))
    return customer_orders(
        with_order_details(orders, baskets, payments, reviews), customers
    )
