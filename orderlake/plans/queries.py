"""Entry points that build each table and report from a Spark session and a folder of raw Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.checks import audit_keys
from orderlake.operators.quantiles import approx_quantiles
from orderlake.operators.reshape import profile_columns
from orderlake.plans import (
    causes,
    feature_review,
    features,
    gold,
    insights,
    kpis,
    quality,
    reconciliation,
)
from orderlake.plans.tables import Tables


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per order, with parsed timestamps and the delay from the estimated delivery date."""
    return Tables.from_parquet(spark, folder).silver_orders


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer ID, with a normalized address."""
    return Tables.from_parquet(spark, folder).silver_customers


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per seller, with a normalized address."""
    return Tables.from_parquet(spark, folder).silver_sellers


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per order item that has a valid price."""
    return Tables.from_parquet(spark, folder).silver_order_items


def silver_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per payment of a defined type, with at least one installment."""
    return Tables.from_parquet(spark, folder).silver_order_payments


def silver_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid review per order by answer timestamp, with single-line comments."""
    return Tables.from_parquet(spark, folder).silver_order_reviews


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per product, with its category in English."""
    return Tables.from_parquet(spark, folder).silver_products


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one coordinate pair and place name per zip prefix."""
    return Tables.from_parquet(spark, folder).silver_geolocation


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per unique customer, with latest address, coordinates, first purchase and order count."""
    return Tables.from_parquet(spark, folder).dim_customer


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller dimension, with coordinates."""
    return Tables.from_parquet(spark, folder).dim_seller


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension, with category, measurements and volume."""
    return Tables.from_parquet(spark, folder).dim_product


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per item sold."""
    return Tables.from_parquet(spark, folder).fact_sales


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, with value, payment, delivery and review columns."""
    return Tables.from_parquet(spark, folder).fact_orders


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per payment."""
    return Tables.from_parquet(spark, folder).fact_payments


def kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return order and customer counts, GMV, late rate and review score per purchase month."""
    return Tables.from_parquet(spark, folder).kpi_monthly


def kpi_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, GMV, and item-weighted mean delay and review score per seller."""
    return Tables.from_parquet(spark, folder).kpi_sellers


def kpi_sellers_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-weighted seller KPIs, excluding orders that do not count as sales."""
    tables = Tables.from_parquet(spark, folder)
    return kpis.compute_order_weighted_seller_kpis(
        tables.silver_order_items, tables.reviewed_orders, tables.silver_sellers
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment type's share of the total amount paid."""
    return kpis.compute_payment_mix(Tables.from_parquet(spark, folder).fact_payments)


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean delivery time and late rate per customer state."""
    tables = Tables.from_parquet(spark, folder)
    return kpis.delivery_by_state(tables.customer_orders, tables.dim_customer)


def score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean review score and bad-review rate by days late."""
    return kpis.score_by_delay(Tables.from_parquet(spark, folder).reviewed_orders)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return item revenue by month, product category and seller state."""
    tables = Tables.from_parquet(spark, folder)
    return kpis.revenue_by_category(
        tables.fact_sales,
        tables.dim_date,
        tables.silver_products,
        tables.silver_sellers,
    )


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts."""
    return kpis.approx_monthly_customers(
        Tables.from_parquet(spark, folder).customer_orders
    )


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique customers by number of purchases, with the average number of days between purchases."""
    return kpis.summarize_repeat_purchases(
        Tables.from_parquet(spark, folder).customer_orders
    )


def gmv_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile totals across the three fact tables, with counts of the orders that explain the differences."""
    tables = Tables.from_parquet(spark, folder)
    return reconciliation.reconcile_fact_totals(
        tables.fact_sales, tables.fact_orders, tables.fact_payments
    )


def gmv_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconciliation bridge from gross merchandise value (GMV) to total payments."""
    tables = Tables.from_parquet(spark, folder)
    return reconciliation.build_gmv_bridge(tables.fact_orders, tables.fact_payments)


def overpaid_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean installment count of overpaid orders with that of other orders."""
    return reconciliation.compare_overpaid_installments(
        Tables.from_parquet(spark, folder).fact_orders
    )


def overpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose payments exceed their item and freight total."""
    return reconciliation.find_overpaid_orders(
        Tables.from_parquet(spark, folder).fact_orders
    )


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders without items and sum their payments, by status."""
    return reconciliation.summarize_orders_without_items(
        Tables.from_parquet(spark, folder).fact_orders
    )


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return items with no matching order, product or seller."""
    tables = Tables.from_parquet(spark, folder)
    return quality.find_orphan_items(
        tables.silver_order_items,
        tables.silver_orders,
        tables.silver_products,
        tables.silver_sellers,
    )


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the star schema's primary and foreign key constraints against the data."""
    return audit_keys(
        Tables.from_parquet(spark, folder).named(*(key.table for key in gold.KEYS)),
        gold.KEYS,
    )


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values that are nulled, changed or rejected by parsing and validation."""
    return quality.audit_raw_values(Tables.from_parquet(spark, folder).raw)


def zip_prefix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw zip prefixes that are well-formed, missing leading zeros or otherwise invalid."""
    return quality.audit_zip_prefixes(Tables.from_parquet(spark, folder).raw)


def load_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count keys that appear in multiple loads and keys with conflicting rows in their latest load."""
    return quality.audit_load_conflicts(Tables.from_parquet(spark, folder).raw)


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer and seller geocoding coverage per state."""
    tables = Tables.from_parquet(spark, folder)
    return quality.compute_geocode_coverage(
        tables.silver_customers, tables.silver_sellers, tables.zip_coordinates
    )


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily order counts, with a centred seven-day moving average."""
    return insights.daily_orders(Tables.from_parquet(spark, folder).customer_orders)


def peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day with the most orders, compared with the baseline daily median."""
    return insights.find_peak_day(daily_orders(spark, folder))


def weekday_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by weekday and hour of purchase."""
    return insights.count_by_weekday_hour(
        Tables.from_parquet(spark, folder).silver_orders
    )


def delivery_hexbin(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean delivery time per hex cell, binned by customer location."""
    tables = Tables.from_parquet(spark, folder)
    return insights.compute_delivery_hexbin(
        insights.aggregate_delivery_points(tables.customer_orders, tables.dim_customer)
    )


def delay_score_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review score distribution per delivery delay band."""
    return insights.compute_score_shares_by_delay(
        Tables.from_parquet(spark, folder).reviewed_orders
    )


def seller_lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return sellers ranked by GMV, with cumulative seller and GMV shares."""
    return insights.compute_lorenz_curve(_load_ranked_sellers(spark, folder))


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure GMV concentration among the top sellers."""
    return insights.compute_seller_concentration(_load_ranked_sellers(spark, folder))


def _load_ranked_sellers(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.from_parquet(spark, folder)
    return insights.rank_sellers(
        kpis.compute_seller_gmv(tables.fact_sales, tables.silver_sellers)
    )


def category_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return late rate, review score and GMV for the large product categories."""
    return insights.compute_category_quality(_load_large_categories(spark, folder))


def category_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson correlation between late rate and review score across categories."""
    return insights.compute_category_correlation(_load_large_categories(spark, folder))


def _load_large_categories(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.from_parquet(spark, folder)
    return insights.aggregate_large_categories(
        tables.silver_order_items, tables.reviewed_orders, tables.silver_products
    )


def main_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's most expensive item."""
    tables = Tables.from_parquet(spark, folder)
    return features.select_main_item(tables.silver_order_items, tables.silver_products)


def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's purchase, dispatch and delivery times, with a late-dispatch flag."""
    tables = Tables.from_parquet(spark, folder)
    return features.build_order_timeline(
        tables.tracked_orders, tables.silver_order_items
    )


def seller_history_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time seller history for each labelled order, as of just before delivery."""
    tables = Tables.from_parquet(spark, folder).ready_for_history()
    return tables.delivery_histories.select(*features.SELLER_HISTORY_COLUMNS)


def state_late_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's smoothed late-delivery rate over the previous 30 days."""
    tables = Tables.from_parquet(spark, folder)
    return features.compute_state_late_rates(
        tables.customer_orders, features.late_prior(tables.silver_orders)
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate medians and quintile boundaries of the numeric base features."""
    base_features = Tables.from_parquet(spark, folder).features_base
    return approx_quantiles(
        base_features, features.NUMERIC_FEATURES, percents=(20, 40, 50, 60, 80)
    )


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, mean and range of each added feature."""
    return profile_columns(
        Tables.from_parquet(spark, folder).ready_for_extension().features_extended,
        features.ADDED_FEATURES,
    )


def bad_rate_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bad-review rate for five bands of seller-to-customer distance."""
    return feature_review.bad_rate_by_distance(
        Tables.from_parquet(spark, folder).features_base
    )


def bad_rate_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bad-review rate by seller history, regional late rate and late dispatch."""
    tables = (
        Tables.from_parquet(spark, folder)
        .ready_for_extension()
        .staged("features_extended")
    )
    return feature_review.bad_rate_by_feature(tables.features_extended)


def bad_rate_by_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bad-review rates by basket size and split shipment, controlling for late delivery."""
    return feature_review.bad_rate_by_basket(
        Tables.from_parquet(spark, folder).fact_orders
    )


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute late deliveries and delivery time to sellers or carriers, by month and state."""
    tables = Tables.from_parquet(spark, folder)
    return causes.compute_late_delivery_causes(
        tables.tracked_orders, tables.silver_customers, tables.silver_order_items
    )


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return terms associated with bad reviews, comparing multi-item or multi-seller orders with the rest."""
    tables = Tables.from_parquet(spark, folder)
    return causes.compute_complaint_terms(
        tables.silver_order_reviews, tables.fact_orders
    )
