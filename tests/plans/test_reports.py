"""Tests that compare reports on small synthetic datasets with hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from orderlake.plans import (
    causes,
    feature_review,
    insights,
    kpis,
    quality,
    reconciliation,
)
from orderlake.sources.literals import create_local_dataframe
from tests.support.exports import build_marketplace_tables
from tests.support.frames import (
    assert_same_rows,
    collect_single_row,
    collect_sorted_rows,
)

CATEGORY_SCHEMA = "category string, orders bigint, pct_late double, avg_review double, gmv decimal(22,2)"


def numbered(*overrides):
    """Return the row overrides with sequential order IDs (``o1``, ``o2``, ...)."""
    return [
        {"order_id": f"o{index}", **override}
        for index, override in enumerate(overrides, 1)
    ]


def test_repeat_purchases(spark):
    purchases = [
        ("a", 1, "delivered"),
        ("a", 11, "shipped"),
        ("b", 2, "delivered"),
        ("b", 6, "delivered"),
    ]
    purchases += [("c", 1, "delivered"), ("c", 2, "canceled"), (None, 3, "delivered")]
    rows = [
        (customer, date(2017, 1, day), status) for customer, day, status in purchases
    ]
    orders_df = create_local_dataframe(
        spark, rows, "customer_unique_id string, date_key date, order_status string"
    )
    assert collect_sorted_rows(kpis.summarize_repeat_purchases(orders_df)) == [
        (1, 1, 1, None),
        (2, 2, 4, 7.0),
    ]


def test_bad_rate_by_basket(spark):
    items = [{"order_id": "o1"}, {"order_id": "o2"}]
    items += [
        {"order_id": "o3", "order_item_id": str(n), "seller_id": f"s{n % 2}"}
        for n in range(7)
    ]
    reviews = numbered(
        {"review_score": "2"}, {"review_score": "3"}, {"review_score": "1"}, {}
    )
    tables = build_marketplace_tables(
        spark, orders=numbered(*[{}] * 4), order_items=items, order_reviews=reviews
    )
    expected = [(1, False, False, 2, 0.5), (5, True, False, 1, 1.0)]
    assert (
        collect_sorted_rows(feature_review.bad_rate_by_basket(tables.fact_orders))
        == expected
    )


def test_zip_prefix_audit(spark):
    prefixes = [" 01000 ", "1000", "7", "010001", "n/a", " ", None]
    audit_df = quality.audit_zip_prefixes(
        build_marketplace_tables(
            spark, sellers=[{"seller_zip_code_prefix": z} for z in prefixes]
        ).raw
    )
    actual = dict(
        collect_sorted_rows(
            audit_df.filter("table_name = 'raw_sellers'"), "condition", "row_count"
        )
    )
    assert actual == {
        "intact": 1,
        "lost_zeros": 2,
        "too_long": 1,
        "not_digits": 1,
        "missing": 2,
    }


def test_raw_value_audit(spark):
    items = [
        {"price": price}
        for price in ("9.90", "0", "-1", "9,90", "$ 9", " ", None, None)
    ]
    audit_df = quality.audit_raw_values(
        build_marketplace_tables(spark, order_items=items).raw
    )
    assert collect_sorted_rows(audit_df.filter("column_name = 'price'")) == [
        ("raw_order_items", "price", 8, 3, 2, 1)
    ]


def test_peak_day_breaks_ties_by_earliest_date(spark):
    daily_orders = [
        (date(2017, 10, 1), 2),
        (date(2017, 11, 15), 6),
        (date(2017, 11, 24), 20),
        (date(2017, 12, 1), 20),
    ]
    peak_df = insights.find_peak_day(
        create_local_dataframe(spark, daily_orders, "date_key date, orders bigint")
    )
    assert collect_sorted_rows(peak_df) == [(date(2017, 11, 24), 20, 4.0, 5.0, True)]


def test_seller_concentration(spark):
    seller_gmv = [
        (f"s{index}", Decimal(gmv)) for index, gmv in enumerate([40, 10, *[5] * 10, 0])
    ]
    ranked_df = insights.rank_sellers(
        create_local_dataframe(spark, seller_gmv, "seller_id string, gmv decimal(22,2)")
    )
    assert collect_sorted_rows(insights.compute_seller_concentration(ranked_df)) == [
        (12, 0.4, 0.5, 0.55, 2 / 12)
    ]


def test_highlighted_categories_break_ties_alphabetically(spark):
    category_metrics = zip(
        "abcdefghi", [4, 4, 4, 4, 4, 3, 3, 3, 4], [100, 50, 50, 50, 50, 25, 25, 25, 25]
    )
    rows = [
        (name, 500, 5.0, float(review), Decimal(gmv))
        for name, review, gmv in category_metrics
    ]
    highlighted_df = insights.compute_category_quality(
        create_local_dataframe(spark, rows, CATEGORY_SCHEMA)
    ).filter("highlighted")
    assert dict(collect_sorted_rows(highlighted_df, "category", "bubble_size")) == dict(
        zip("abcdfg", [1440, 740, 740, 740, 390, 390])
    )


def test_category_correlation(spark):
    rows = [
        (name, 500, *metrics, None)
        for name, metrics in zip("abc", [(1.0, 5.0), (2.0, 3.0), (3.0, 4.0)])
    ]
    correlation_df = insights.compute_category_correlation(
        create_local_dataframe(spark, rows, CATEGORY_SCHEMA)
    )
    assert_same_rows(collect_sorted_rows(correlation_df), [(3, -0.5, 2.0, 4.0)])


def test_payment_mix(spark):
    payment_rows = [
        ("credit_card", "50"),
        ("credit_card", "25"),
        ("voucher", "25"),
        ("voucher", None),
    ]
    payments = [
        {
            "payment_sequential": str(index),
            "payment_type": payment_type,
            "payment_value": value,
        }
        for index, (payment_type, value) in enumerate(payment_rows)
    ]
    mix_df = kpis.compute_payment_mix(
        build_marketplace_tables(spark, order_payments=payments).fact_payments
    )
    assert collect_sorted_rows(mix_df) == [
        ("credit_card", 2, 75, 0.75),
        ("voucher", 2, 25, 0.25),
    ]


def test_revenue_by_category(spark):
    tables = build_marketplace_tables(
        spark,
        orders=numbered({}, {}, {"order_status": "canceled"}),
        order_items=[
            *numbered({}, {}, {}),
            {"order_item_id": "2"},
            {"order_item_id": "3", "product_id": "p2"},
        ],
        products=[{}, {"product_id": "p2", "product_category_name": None}],
    )
    revenue_df = kpis.revenue_by_category(
        tables.fact_sales, tables.dim_date, tables.dim_product, tables.dim_seller
    )
    expected = [
        ("2017-06", "books", "AA", 3, 2, 300, 0.75),
        ("2017-06", "unknown", "AA", 1, 1, 100, 0.25),
    ]
    assert collect_sorted_rows(revenue_df) == expected


def test_one_cent_excess_is_within_overpayment_tolerance(spark):
    payment_rows = [("100.00", "1"), ("100.01", "2"), ("100.02", "6")]
    payments = numbered(
        *(
            {"payment_value": value, "payment_installments": installments}
            for value, installments in payment_rows
        )
    )
    tables = build_marketplace_tables(
        spark,
        orders=numbered({}, {}, {}),
        order_items=numbered({}, {}, {}),
        order_payments=payments,
    )
    overpaid_order = collect_single_row(
        reconciliation.find_overpaid_orders(tables.fact_orders)
    )
    assert (overpaid_order["order_id"], overpaid_order["overpayment"]) == (
        "o3",
        Decimal("0.02"),
    )
    assert collect_sorted_rows(
        reconciliation.compare_overpaid_installments(tables.fact_orders)
    ) == [(False, 2, 1.5), (True, 1, 6.0)]


def test_late_deliveries_are_attributed_to_seller_or_carrier(spark):
    late_order = {"order_delivered_customer_date": "2017-06-12 10:00:00"}
    carrier_date_column = "order_delivered_carrier_date"
    orders = numbered(
        {},
        late_order,
        {**late_order, carrier_date_column: "2017-06-05 10:00:00"},
        {**late_order, carrier_date_column: None},
    )
    tables = build_marketplace_tables(
        spark, orders=orders, order_items=numbered(*[{}] * 4)
    )
    result_df = causes.compute_late_delivery_causes(
        tables.tracked_orders, tables.silver_customers, tables.silver_order_items
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(date(2017, 6, 1), "AA", 4, 3, 1, 1, 1, 3, 23.0, 81.4, 168.0, 226.4)],
    )


def test_complaint_terms_are_counted_once_per_review(spark):
    comments = [
        ("1", "Faltou", "faltou, FALTOU 2x"),
        ("2", None, "péssimo"),
        ("5", "x", None),
        ("1", "123", None),
    ]
    columns = ("review_score", "review_comment_title", "review_comment_message")
    tables = build_marketplace_tables(
        spark,
        orders=numbered(*[{}] * 4),
        order_items=[*numbered(*[{}] * 4), {"order_item_id": "2"}],
        order_reviews=numbered(*(dict(zip(columns, comment)) for comment in comments)),
    )
    expected = [
        ("multi_item", "faltou", 1, 0, 3.0, 9.0),
        ("multi_item", "x", 1, 0, 3.0, 9.0),
        ("single_item", "péssimo", 1, 0, 9.0, 1.0),
        ("single_item", "x", 0, 1, 1 / 9, 1.0),
    ]
    assert_same_rows(
        collect_sorted_rows(
            causes.compute_complaint_terms(
                tables.silver_order_reviews, tables.fact_orders
            )
        ),
        expected,
    )
