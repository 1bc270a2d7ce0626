"""Data quality gate checks, and audits for diagnosing failures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    trim,
    unix_micros,
    when,
)

from orderlake.functions.parsing import to_degrees, to_int, to_money, to_time
from orderlake.functions.text import ZIP_PREFIX_LENGTH
from orderlake.operators.checks import (
    KeyConstraint,
    apply_rules,
    count_bucketed_key_usage,
    count_key_usage,
)
from orderlake.operators.joins import flag_orphans, combine_summaries, union_by_name
from orderlake.plans import reconciliation, silver
from orderlake.plans.reconciliation import ONE_CENT
from orderlake.plans.tables import Tables
from orderlake.sources.raw import LOAD_TIME_COLUMN, SOURCE_COLUMNS

MIN_PCT_GEOCODED = 99

RULES = {
    "orders_not_empty": "value > 0",
    "order_id_unique": "value = 0",
    "one_review_per_order": "value = 0",
    "items_without_order": "value = 0",
    "items_without_product": "value = 0",
    "items_without_seller": "value = 0",
    "scores_outside_range": "value = 0",
    "negative_prices": "value = 0",
    "pct_customers_geocoded": f"value >= {MIN_PCT_GEOCODED}",
    "gmv_difference": f"value < {ONE_CENT}",
    "bridge_gap": f"value < {ONE_CENT}",
}

# Uniqueness and foreign key constraints, each named after its check in RULES.
ORDER_KEY = KeyConstraint("order_id_unique", "silver_orders", "order_id")
SILVER_KEYS = (
    ORDER_KEY,
    KeyConstraint("one_review_per_order", "review_scores", "order_id"),
    KeyConstraint(
        "items_without_order",
        "silver_order_items",
        "order_id",
        references="silver_orders",
    ),
    KeyConstraint(
        "items_without_product",
        "silver_order_items",
        "product_id",
        references="silver_products",
    ),
    KeyConstraint(
        "items_without_seller",
        "silver_order_items",
        "seller_id",
        references="silver_sellers",
    ),
)
GEOCODING_KEY = KeyConstraint(
    "pct_customers_geocoded",
    "silver_customers",
    "zip_prefix",
    references="zip_coordinates",
)

# Parser for each typed column, by raw source.
RAW_PARSERS = {
    "orders": {
        "order_purchase_timestamp": to_time,
        "order_approved_at": to_time,
        "order_delivered_carrier_date": to_time,
        "order_delivered_customer_date": to_time,
        "order_estimated_delivery_date": to_time,
    },
    "order_items": {
        "order_item_id": to_int,
        "shipping_limit_date": to_time,
        "price": to_money,
        "freight_value": to_money,
    },
    "order_payments": {
        "payment_sequential": to_int,
        "payment_installments": to_int,
        "payment_value": to_money,
    },
    "order_reviews": {
        "review_score": to_int,
        "review_creation_date": to_time,
        "review_answer_timestamp": to_time,
    },
    "products": dict.fromkeys(silver.PRODUCT_MEASURES.values(), to_int),
    "geolocation": {"geolocation_lat": to_degrees, "geolocation_lng": to_degrees},
}

ALLOWED_VALUES = {
    "price": ">= 0",
    "payment_installments": ">= 1",
    "review_score": "BETWEEN {} AND {}".format(*silver.SCORE_RANGE),
    "geolocation_lat": "BETWEEN {} AND {}".format(*silver.LATITUDE_RANGE),
    "geolocation_lng": "BETWEEN {} AND {}".format(*silver.LONGITUDE_RANGE),
}


def check_results(tables: Tables) -> DataFrame:
    """Return each check's value and pass/fail status, evaluated in one plan so no failure masks another."""
    constraints = (*SILVER_KEYS, GEOCODING_KEY)
    fact_totals = combine_summaries(
        reconciliation.compute_item_total(tables.fact_sales),
        reconciliation.compute_order_totals(tables.fact_orders),
        reconciliation.compute_payment_total(tables.fact_payments),
    )
    key_tables = tables.named(
        *(table for constraint in constraints for table in constraint.tables)
    )
    key_usage = (
        count_bucketed_key_usage(key_tables, constraints, "order_id")
        if tables.buckets
        else count_key_usage(key_tables, constraints)
    )
    metrics = [
        key_usage.selectExpr(
            f"{ORDER_KEY.rows()} AS orders_not_empty",
            *(
                f"{constraint.faults()} AS {constraint.name}"
                for constraint in SILVER_KEYS
            ),
            f"try_divide(100 * ({GEOCODING_KEY.rows()} - {GEOCODING_KEY.faults()}), {GEOCODING_KEY.rows()}) AS {GEOCODING_KEY.name}",
        ),
        tables.review_scores.selectExpr(
            f"{_count_out_of_range('review_score')} AS scores_outside_range"
        ),
        tables.silver_order_items.selectExpr(
            f"{_count_out_of_range('price')} AS negative_prices"
        ),
        reconciliation.with_reconciliation_gap(fact_totals).selectExpr(
            "abs(gmv_items - gmv) AS gmv_difference", "gap AS bridge_gap"
        ),
    ]
    return apply_rules(metrics, RULES)


def find_orphan_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return items with a null or unmatched order, product or seller foreign key, with a flag for each."""
    parents = {"order": orders, "product": products, "seller": sellers}
    flag_cols = [f"missing_{parent}" for parent in parents]
    for flag_col, (parent, parent_df) in zip(flag_cols, parents.items()):
        items = flag_orphans(items, parent_df, f"{parent}_id", flag_col)
    return items.filter(" OR ".join(flag_cols)).select(
        "order_id", "order_item_id", "product_id", "seller_id", *flag_cols
    )


def compute_geocode_coverage(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Compute customer and seller geocoding coverage per state and check it against ``MIN_PCT_GEOCODED``."""
    parties = {"customer": customers, "seller": sellers}
    addresses = union_by_name(
        df.selectExpr(f"'{name}' AS party", "state", "zip_prefix")
        for name, df in parties.items()
    )
    return (
        flag_orphans(
            addresses.groupBy(*addresses.columns).count(),
            geolocation,
            "zip_prefix",
            "is_unknown",
        )
        .groupBy("party", "state")
        .agg(
            expr("sum(count) AS addresses"),
            expr("sum(if(is_unknown, 0, count)) AS geocoded"),
        )
        .selectExpr("*", "100 * geocoded / addresses AS pct_geocoded")
        .withColumn("passed", col("pct_geocoded") >= MIN_PCT_GEOCODED)
    )


def audit_raw_values(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count missing, unparseable and out-of-range values in each typed raw column.

    Cleaning silently nulls, changes or rejects these values, so the quality gate does not see them.
    Each source is scanned once.
    """
    return union_by_name(
        _audit_source(read_raw(source), source) for source in RAW_PARSERS
    )


def _audit_source(raw_df: DataFrame, source: str) -> DataFrame:
    parsers = RAW_PARSERS[source]
    audit_sql = ", ".join(f"""named_struct(
            'table_name', 'raw_{source}',
            'column_name', '{col_name}',
            'row_count', count(*),
            'missing', count(*) - count_if(has_{col_name}),
            'unreadable', count_if(has_{col_name}) - count({col_name}),
            'out_of_range', {_count_out_of_range(col_name)})""" for col_name in parsers)
    parsed_df = raw_df.select(
        *(expr(f"trim({col_name}) != '' AS has_{col_name}") for col_name in parsers),
        *(parse(col_name).alias(col_name) for col_name, parse in parsers.items()),
    )
    return parsed_df.selectExpr(f"array({audit_sql}) AS audits").selectExpr(
        "inline(audits)"
    )


def _count_out_of_range(col_name: str) -> str:
    return (
        f"count_if(NOT {col_name} {ALLOWED_VALUES[col_name]})"
        if col_name in ALLOWED_VALUES
        else "0L"
    )


def audit_zip_prefixes(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count zip prefixes by source and format ``condition`` before normalization.

    Normalization never fails, so padded, truncated and unrecoverable prefixes are only reported here.
    """
    column_prefixes = {
        "customers": "customer",
        "sellers": "seller",
        "geolocation": "geolocation",
    }
    zip_prefixes = union_by_name(
        read_raw(source).select(
            lit(f"raw_{source}").alias("table_name"),
            trim(f"{prefix}_zip_code_prefix").alias("zip"),
        )
        for source, prefix in column_prefixes.items()
    )
    length = F.length("zip")
    condition = (
        when(length.isNull() | (length == 0), "missing")
        .when(col("zip").rlike("[^0-9]"), "not_digits")
        .when(length < ZIP_PREFIX_LENGTH, "lost_zeros")
        .when(length > ZIP_PREFIX_LENGTH, "too_long")
        .otherwise("intact")
    )
    return zip_prefixes.groupBy("table_name", condition.alias("condition")).agg(
        count("*").alias("row_count")
    )


def audit_load_conflicts(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count valid, redelivered and conflicting keys for each source deduplicated by load time.

    A key conflicts when its latest load contains rows with different values. Deduplication then falls back to
    the tie-breaker, so the source should be investigated.
    """
    entities = (
        silver.ORDERS,
        silver.CUSTOMERS,
        silver.SELLERS,
        silver.ITEMS,
        silver.PAYMENTS,
        silver.PRODUCTS,
    )
    return union_by_name(
        _count_load_conflicts(read_raw(entity.source), entity) for entity in entities
    )


def _count_load_conflicts(raw_df: DataFrame, entity: silver.Entity) -> DataFrame:
    values = struct(
        *(name for name in SOURCE_COLUMNS[entity.source] if name not in entity.keys)
    ).alias("values")
    load_micros = unix_micros(LOAD_TIME_COLUMN)
    latest_load_max = F.max(struct(load_micros, values))["values"]
    latest_load_min = F.min(struct(-load_micros, values))["values"]
    key_flags = (
        raw_df.filter(entity.is_valid())
        .groupBy(*entity.raw_keys())
        .agg(
            (F.min(load_micros) < F.max(load_micros)).alias("is_redelivered"),
            (latest_load_max != latest_load_min).alias("is_conflicting"),
        )
    )
    return key_flags.select(
        lit(f"raw_{entity.source}").alias("table_name"),
        count("*").alias("valid_keys"),
        count_if("is_redelivered").alias("redelivered_keys"),
        count_if("is_conflicting").alias("conflicting_keys"),
    )
