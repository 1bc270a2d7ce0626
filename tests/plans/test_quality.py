"""Tests that each data quality check fails on the fault it is meant to detect. All faults are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from orderlake.plans import quality
from tests.support.exports import SECOND_LOAD, build_marketplace_tables
from tests.support.frames import collect_sorted_rows


def failed_checks(tables):
    results = dict(
        collect_sorted_rows(quality.check_results(tables), "check_name", "passed")
    )
    assert results.keys() == quality.RULES.keys()
    return {name for name, passed in results.items() if not passed}


def test_valid_raw_data_passes_all_checks(spark):
    assert failed_checks(build_marketplace_tables(spark)) == set()


@pytest.mark.parametrize(
    ("faults", "expected"),
    [
        ({"order_items": [{}, {"order_id": "lost"}]}, {"items_without_order"}),
        ({"order_items": [{"product_id": None}]}, {"items_without_product"}),
        ({"order_items": [{"seller_id": "S1"}]}, {"items_without_seller"}),
        (
            {"customers": [{"customer_zip_code_prefix": None}]},
            {"pct_customers_geocoded"},
        ),
        (
            {"order_items": [{}, {"order_item_id": "2", "freight_value": ""}]},
            {"gmv_difference"},
        ),
        ({"order_payments": []}, {"bridge_gap"}),
        (
            {"orders": [], "order_items": []},
            {"orders_not_empty", "gmv_difference", "bridge_gap"},
        ),
    ],
)
def test_invalid_raw_data_fails_expected_checks(spark, faults, expected):
    assert failed_checks(build_marketplace_tables(spark, **faults)) == expected


def test_tables_corrupted_after_cleaning_fail_expected_checks(spark):
    tables = build_marketplace_tables(spark)
    corrupted_tables = tables.using(
        silver_orders=tables.silver_orders.union(tables.silver_orders),
        review_scores=tables.review_scores.union(
            tables.review_scores.withColumn("review_score", lit(0))
        ),
        silver_order_items=tables.silver_order_items.withColumn("price", -col("price")),
    )
    direct_failures = {
        "order_id_unique",
        "one_review_per_order",
        "scores_outside_range",
        "negative_prices",
    }
    duplicate_fact_failures = {"gmv_difference", "bridge_gap"}
    assert failed_checks(corrupted_tables) == direct_failures | duplicate_fact_failures


def test_only_differing_rows_within_latest_load_count_as_conflicts(spark):
    sellers = [
        *[{"seller_id": "repeated"}] * 2,
        *({"seller_id": "torn", "seller_city": city} for city in ("here", None)),
        *({"seller_id": "settled", "seller_city": city} for city in ("here", "there")),
        {"seller_id": "settled", "load_ts": SECOND_LOAD},
    ]
    conflicts_df = quality.audit_load_conflicts(
        build_marketplace_tables(spark, sellers=sellers).raw
    )
    assert ("raw_sellers", 3, 1, 1) in collect_sorted_rows(conflicts_df)
