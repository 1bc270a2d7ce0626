from datetime import date, datetime
from decimal import Decimal

import pytest

from orderlake.plans import kpis, reconciliation
from tests.support.exports import build_marketplace_tables
from tests.support.frames import collect_single_row, collect_sorted_rows


def test_multiple_items_and_payments_do_not_cause_join_fan_out(spark):
    items = [
        {},
        {"order_item_id": "2"},
        {"order_item_id": "3", "seller_id": None, "freight_value": None},
    ]
    payments = [
        {"payment_sequential": None, "payment_type": "debit_card"},
        {"payment_sequential": "2", "payment_type": "bank_slip"},
        {"payment_sequential": "3", "payment_type": "voucher"},
    ]
    order = collect_single_row(
        build_marketplace_tables(
            spark, order_items=items, order_payments=payments
        ).fact_orders
    )
    assert (order["items_qty"], order["sellers_qty"], order["order_value"]) == (
        3,
        1,
        290,
    )
    assert (order["payments_qty"], order["paid_value"], order["main_payment_type"]) == (
        3,
        300,
        "bank_slip",
    )


def test_missing_order_measures_are_null_not_zero(spark):
    undelivered_orders = [{"order_delivered_customer_date": None}]
    tables = build_marketplace_tables(
        spark,
        orders=undelivered_orders,
        order_items=[],
        order_payments=[],
        order_reviews=[],
    )
    non_null_columns = {
        name
        for name, value in collect_single_row(tables.fact_orders).items()
        if value is not None
    }
    assert non_null_columns == {
        "order_id",
        "customer_unique_id",
        "date_key",
        "order_status",
    }


def test_fact_tables_exclude_orders_with_unknown_customer(spark):
    fact_tables = build_marketplace_tables(
        spark, customers=[{"customer_id": "c2"}]
    ).named("fact_sales", "fact_orders", "fact_payments")
    assert [df.count() for df in fact_tables.values()] == [0, 0, 0]


def test_dim_customer_uses_address_from_latest_order(spark):
    latest_order = {
        "order_id": "o2",
        "customer_id": "c2",
        "order_status": "canceled",
        "order_purchase_timestamp": "2018-01-05",
    }
    customers = [
        {},
        {"customer_id": "c2", "customer_zip_code_prefix": "2", "customer_state": None},
    ]
    customer = collect_single_row(
        build_marketplace_tables(
            spark, orders=[{}, latest_order], customers=customers
        ).dim_customer
    )
    assert (customer["zip_prefix"], customer["state"], customer["lat"]) == (
        "00002",
        None,
        None,
    )
    assert (customer["first_purchase_ts"], customer["total_orders"]) == (
        datetime(2017, 6, 1, 10),
        2,
    )


def test_product_volume_is_exact_or_null_on_bigint_overflow(spark):
    size_columns = ("product_length_cm", "product_height_cm", "product_width_cm")
    products = [
        {"product_id": side_length, **dict.fromkeys(size_columns, side_length)}
        for side_length in ("2000000", "3000000")
    ]
    assert collect_sorted_rows(
        build_marketplace_tables(spark, products=products).dim_product, "volume_cm3"
    ) == [(None,), (8 * 10**18,)]


def test_multi_item_order_skews_only_item_weighted_seller_kpis(spark):
    tables = build_marketplace_tables(
        spark,
        orders=[{}, {"order_id": "o2"}],
        order_items=[
            {"order_id": "o2"},
            *({"order_item_id": item_id} for item_id in "123"),
        ],
        order_reviews=[{}, {"order_id": "o2", "review_score": "1"}],
    )
    inputs = tables.silver_order_items, tables.fact_orders, tables.silver_sellers
    assert (
        collect_single_row(kpis.compute_item_weighted_seller_kpis(*inputs))[
            "avg_review"
        ]
        == 4.0
    )
    assert (
        collect_single_row(kpis.compute_order_weighted_seller_kpis(*inputs))[
            "avg_review"
        ]
        == 3.0
    )


def test_gmv_bridge_itemizes_differences_between_gmv_and_payments(spark):
    tables = build_marketplace_tables(
        spark,
        orders=[
            {"order_id": order_id}
            for order_id in ("with_interest", "unpaid", "without_items")
        ],
        order_items=[
            {"order_id": "with_interest"},
            {"order_id": "unpaid", "price": "20"},
        ],
        order_payments=[
            {"order_id": "with_interest", "payment_value": "104.5"},
            {"order_id": "without_items"},
        ],
    )
    assert collect_single_row(
        reconciliation.build_gmv_bridge(tables.fact_orders, tables.fact_payments)
    ) == {
        "gmv": 130,
        "paid_without_items": 100,
        "net_overpayment": Decimal("4.50"),
        "unpaid_items": 30,
        "total_paid": Decimal("204.50"),
        "gap": 0,
        "closes": True,
    }


def test_approx_monthly_customers_counts_returning_customers_once(spark):
    # Each month has 40,000 customers, half of whom also bought in the previous month.
    sales_df = spark.range(120_000).selectExpr(
        "'delivered' AS order_status",
        "add_months(DATE '2018-01-15', int(id div 40000)) AS date_key",
        "string(id - id div 40000 * 20000) AS customer_unique_id",
    )
    assert collect_sorted_rows(kpis.approx_monthly_customers(sales_df)) == [
        (
            date(2018, month, 1),
            40_000,
            pytest.approx(40_000, rel=0.05),
            pytest.approx(cumulative_customers, rel=0.05),
        )
        for month, cumulative_customers in [(1, 40_000), (2, 60_000), (3, 80_000)]
    ]
