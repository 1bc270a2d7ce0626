"""Features for predicting a bad review at delivery time.

All features are point-in-time correct. Historical features use only events strictly before the delivery, and
their smoothing priors are computed from data before the test period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    dayofweek,
    explode,
    expr,
    hour,
    isnotnull,
    lit,
    month,
    struct,
    to_date,
    when,
)

from orderlake.functions.geo import great_circle_km
from orderlake.functions.measures import rounded_ratio, smoothed_rate
from orderlake.operators.cumulative import compute_asof_totals
from orderlake.operators.dedup import deduplicate_by_rank
from orderlake.operators.joins import attach, lookup
from orderlake.operators.series import with_trailing_sums
from orderlake.plans import gold
from orderlake.plans.gold import IS_BAD_REVIEW, IS_DELIVERED, IS_LATE
from orderlake.plans.periods import Periods

# Pseudo-counts that smooth seller and state rates towards the overall rate, and the state lookback window.
SELLER_SMOOTHING = 10
STATE_SMOOTHING = 20
STATE_WINDOW_DAYS = 30

BASE_FEATURES = (
    "order_value",
    "freight_value",
    "freight_ratio",
    "items_qty",
    "sellers_qty",
    "max_installments",
    "main_payment_type",
    "promised_days",
    "delivery_days",
    "delivery_delay_days",
    "main_category",
    "customer_state",
    "seller_state",
    "same_state",
    "distance_km",
)
CATEGORICAL_FEATURES = (
    "main_payment_type",
    "main_category",
    "customer_state",
    "seller_state",
)
NUMERIC_FEATURES = tuple(
    name for name in BASE_FEATURES if name not in CATEGORICAL_FEATURES
)

# The numeric features that the extended table adds, by group.
FEATURE_GROUPS = {
    "seller_history": (
        "seller_past_bad_rate",
        "seller_past_late_rate",
        "seller_past_reviews",
        "seller_tenure_days",
    ),
    "shipped_late": ("seller_shipped_late",),
    "regional_logistics": ("state_late_rate_30d",),
    "purchase_calendar": ("purchase_month", "purchase_dow", "purchase_hour"),
    "product_attributes": (
        "photos_qty",
        "description_length",
        "weight_g",
        "volume_cm3",
    ),
}
ADDED_FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

SELLER_COUNT_COLUMNS = ("past_reviews", "past_bad", "past_deliveries", "past_late")
SELLER_HISTORY_COLUMNS = (
    "order_id",
    "seller_id",
    *SELLER_COUNT_COLUMNS,
    "prior_bad",
    "prior_late",
    "seller_past_bad_rate",
    "seller_past_late_rate",
    "seller_tenure_days",
)

# An order is dispatched late if the carrier received it after the earliest shipping deadline of its items.
SHIPPING_DEADLINE_EXPR = "min(shipping_limit_ts) AS shipping_limit_ts"
SHIPPED_LATE_EXPR = "int(carrier_ts > shipping_limit_ts) AS seller_shipped_late"


def _item_rank() -> list[Column]:
    """Return the ranking columns that select an order's main item: highest price, then lowest item ID."""
    return [col("price"), (-col("order_item_id").cast("bigint")).alias("earliness")]


def select_main_item(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's most expensive item, with its seller, product and category."""
    id_cols = ("order_item_id", "seller_id", "product_id")
    main_items = deduplicate_by_rank(items, ["order_id"], [*_item_rank(), *id_cols])
    categorized_items = lookup(
        main_items, products.select("product_id", "category"), "product_id"
    )
    return categorized_items.select("order_id", *id_cols, "category", "price")


def with_late_dispatch_flag(tracked_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``seller_shipped_late``, which is null if ``carrier_ts`` or all shipping deadlines are missing."""
    deadlines = items.groupBy("order_id").agg(expr(SHIPPING_DEADLINE_EXPR))
    return attach(tracked_orders, deadlines, "order_id").selectExpr(
        "*", SHIPPED_LATE_EXPR
    )


def build_order_timeline(tracked_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's purchase, dispatch and delivery timestamps, with late delivery and dispatch flags."""
    return with_late_dispatch_flag(tracked_orders, items).selectExpr(
        "order_id",
        "purchase_ts",
        "carrier_ts",
        "delivered_ts",
        f"{IS_LATE} AS is_late",
        "seller_shipped_late",
    )


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each item's product, which is null only if the product is unknown."""
    return lookup(items, products.select("product_id", "category"), "product_id")


def shipments(categorized_items: DataFrame) -> DataFrame:
    """Aggregate items per order and seller: totals, deadline, top item, and top item among known products."""
    return gold.aggregate_shipments(
        categorized_items,
        expr(SHIPPING_DEADLINE_EXPR),
        F.max(struct(*_item_rank(), "product_id")).alias("top_item"),
        F.max(when(isnotnull("category"), struct(*_item_rank(), "category"))).alias(
            "top_known_item"
        ),
    )


def order_records(
    tracked_orders: DataFrame,
    customers: DataFrame,
    shipments: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one row of feature inputs per order. Orders of unknown customers are kept for historical features.

    ``seller_id`` and ``product_id`` come from the main item. ``origin_id`` (a seller ID) and ``main_category``
    come from the main item among known products. ``seller_ids`` lists the order's distinct sellers. Order IDs
    that appear only in the items also get a row, with a null ``has_order``.
    """
    baskets = gold.aggregate_baskets(
        shipments,
        expr(SHIPPING_DEADLINE_EXPR),
        collect_list("seller_id").alias("seller_ids"),
        F.max(struct("top_item.*", "seller_id")).alias("main"),
        F.max(
            when(isnotnull("top_known_item"), struct("top_known_item.*", "seller_id"))
        ).alias("known"),
    ).selectExpr(
        "* EXCEPT (main, known, items_value)",
        "main.seller_id",
        "main.product_id",
        "known.seller_id AS origin_id",
        "known.category AS main_category",
    )
    # Join only the ID columns to the customers, then join back, to avoid shuffling the wide rows.
    buyers = gold.order_buyers(tracked_orders, customers)
    destinations = buyers.select(
        "order_id", "zip_prefix", "state", lit(True).alias("has_customer")
    )
    with_destinations = attach(
        tracked_orders.withColumn("has_order", lit(True)), destinations, "order_id"
    )
    with_payments = attach(
        gold.with_review(with_destinations, reviews),
        gold.aggregate_payments(payments),
        "order_id",
    )
    orders = attach(with_payments, baskets, "order_id", "full").selectExpr(
        "*", SHIPPED_LATE_EXPR
    )
    unused_cols = (
        "customer_id",
        "approved_ts",
        "carrier_ts",
        "shipping_limit_ts",
        "paid_value",
        "payments_qty",
    )
    return gold.with_delivery_metrics(orders).drop(*unused_cols)


def journeys(order_records: DataFrame) -> DataFrame:
    """Filter :func:`order_records` to orders that exist in the orders table."""
    return order_records.filter("has_order").drop("has_order")


def deliveries(known_orders: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Filter :func:`journeys` to scorable orders: delivered, with a known delivery time, seller and customer."""
    origins = dim_seller.selectExpr(
        "seller_id AS origin_id",
        "state AS seller_state",
        "lat AS seller_lat",
        "lng AS seller_lng",
    )
    delivered = known_orders.filter(
        f"has_customer AND {IS_DELIVERED} AND delivery_days IS NOT NULL"
    )
    return lookup(delivered.drop("seller_ids"), origins, "origin_id", "inner")


def delivery_features(deliveries: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Compute the base features for :func:`deliveries`; ``label`` is null until the order is reviewed.

    Uses the order's own address, because the customer's latest address could leak future information.
    """
    derived_cols = {
        "freight_ratio": rounded_ratio("freight_value", "order_value", 3),
        "promised_days": datediff("estimated_delivery_ts", "purchase_ts"),
        "customer_state": col("state"),
        "same_state": (col("state") == col("seller_state")).cast("int"),
        "distance_km": F.round(
            great_circle_km("seller_lat", "seller_lng", "lat", "lng"), 1
        ),
        "label": col("is_bad_review").cast("int"),
    }
    geocoded = gold.with_coordinates(deliveries, geolocation)
    return geocoded.withColumns(derived_cols).select(
        "order_id", "date_key", *BASE_FEATURES, "label"
    )


def late_prior(orders: DataFrame, cutoff: date = Periods.cutoff) -> Column:
    """Return the late delivery rate before the test period as a scalar subquery."""
    return _rate_before(cutoff, orders, IS_LATE, known_at="delivered_ts")


def bad_review_prior(reviews: DataFrame, cutoff: date = Periods.cutoff) -> Column:
    """Return the bad-review rate before the test period as a scalar subquery."""
    return _rate_before(cutoff, reviews, IS_BAD_REVIEW, known_at="answered_ts")


def _rate_before(cutoff: date, df: DataFrame, condition: str, known_at: str) -> Column:
    return (
        df.filter(f"{known_at} < DATE '{cutoff}'")
        .selectExpr(f"avg(int({condition}))")
        .scalar()
    )


def explode_sellers(orders: DataFrame) -> DataFrame:
    """Explode :func:`order_records` to one row per order and seller, setting ``seller_id`` to that seller."""
    return orders.withColumn("seller_id", explode("seller_ids")).drop("seller_ids")


def build_seller_events(known_orders: DataFrame) -> DataFrame:
    """Build a review event and a delivery event per order and seller, each with a timestamp and count increments."""
    return explode_sellers(known_orders).selectExpr(
        "seller_id",
        "order_id",
        "purchase_ts AS debut_ts",
        f"""stack(2,
            answered_ts, 1, int(is_bad_review), 0, 0,
            if(is_late IS NULL, NULL, delivered_ts), 0, 0, 1, int(is_late)
        ) AS (known_at, {", ".join(SELLER_COUNT_COLUMNS)})""",
    )


def delivery_histories(
    deliveries: DataFrame, events: DataFrame, prior_bad: Column, prior_late: Column
) -> DataFrame:
    """Compute the main seller's history as of just before each of the :func:`deliveries`.

    The history is a running total over :func:`build_seller_events`. A late order is often reviewed before it
    arrives; that review is the order's own label, so it is subtracted to prevent target leakage.
    """
    probes = deliveries.selectExpr(
        "order_id",
        "review_score IS NOT NULL AS is_reviewed",
        "seller_id",
        "product_id",
        "purchase_ts",
        "seller_shipped_late",
        "delivered_ts AS known_at",
        "if(seller_id IS NOT NULL AND answered_ts < delivered_ts, is_bad_review, NULL) AS own_verdict",
    )
    asof_totals = compute_asof_totals(
        probes,
        events,
        ["seller_id"],
        "known_at",
        "order_id",
        SELLER_COUNT_COLUMNS,
        lowest=["debut_ts"],
    )
    rate_inputs = {
        "past_reviews": expr("past_reviews - int(own_verdict IS NOT NULL)"),
        "past_bad": expr("past_bad - int(own_verdict IS TRUE)"),
        "prior_bad": prior_bad,
        "prior_late": prior_late,
    }
    return asof_totals.withColumns(rate_inputs).withColumns(
        {
            "seller_past_bad_rate": smoothed_rate(
                "past_bad", "past_reviews", "prior_bad", SELLER_SMOOTHING
            ),
            "seller_past_late_rate": smoothed_rate(
                "past_late", "past_deliveries", "prior_late", SELLER_SMOOTHING
            ),
            "seller_past_reviews": col("past_reviews"),
            "seller_tenure_days": datediff("purchase_ts", "debut_ts"),
            "day": to_date("known_at"),
        }
    )


def state_deliveries(customer_orders: DataFrame) -> DataFrame:
    """Return deliveries to a known state, with the delivery ``day`` and delivered and late count indicators."""
    return customer_orders.filter(
        "delivered_ts IS NOT NULL AND state IS NOT NULL"
    ).selectExpr(
        "*",
        "date(delivered_ts) AS day",
        "1 AS delivered_n",
        f"if({IS_LATE}, 1, 0) AS late_n",
    )


def with_recent_deliveries(state_days: DataFrame) -> DataFrame:
    """Add trailing sums of each state's daily counts, excluding the current day."""
    measures = {"delivered_30d": "delivered_n", "late_30d": "late_n"}
    return with_trailing_sums(state_days, "day", measures, STATE_WINDOW_DAYS, ["state"])


def compute_state_late_rates(customer_orders: DataFrame, prior: Column) -> DataFrame:
    """Compute each state's smoothed late delivery rate over the 30 days before each delivery day."""
    state_days = (
        state_deliveries(customer_orders)
        .groupBy("state", "day")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("delivered_n", "late_n")
            )
        )
    )
    rate = smoothed_rate("late_30d", "delivered_30d", prior, STATE_SMOOTHING)
    return with_recent_deliveries(state_days).withColumn("state_late_rate_30d", rate)


def build_extended_features(
    base: DataFrame,
    histories: DataFrame,
    state_rates: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Add the five extra feature groups to the base table. All joins are to-one and preserve every row.

    The histories are joined to the products first to avoid shuffling full-width rows.
    """
    rates = state_rates.selectExpr(
        "state AS customer_state", "day", "state_late_rate_30d"
    )
    attributes = dim_product.select("product_id", *FEATURE_GROUPS["product_attributes"])
    calendar_features = {
        "purchase_month": month("purchase_ts"),
        "purchase_dow": dayofweek("purchase_ts"),
        "purchase_hour": hour("purchase_ts"),
    }
    added_features = lookup(
        histories.withColumns(calendar_features), attributes, "product_id"
    )
    extended = lookup(
        attach(base, added_features, "order_id"), rates, ["customer_state", "day"]
    )
    imputed = extended.withColumn(
        "state_late_rate_30d", coalesce("state_late_rate_30d", "prior_late")
    )
    return imputed.select(*base.columns, *ADDED_FEATURES)
