import re

import pytest
from pyspark.sql.functions import expr

from orderlake.plans import feature_review, features
from tests.support.exports import build_marketplace_tables
from tests.support.frames import (
    assert_same_frames,
    collect_single_row,
    get_physical_plan,
    collect_sorted_rows,
)

# One seller's orders as (delivery time, review answer time, review score). All have an estimated delivery of June 10.
ORDER_TIMELINES = {
    "first": ("2017-06-08 18:00:00", "2017-06-12 18:00:00", "1"),
    "at_that_answer": ("2017-06-12 18:00:00", "2017-06-13 09:00:00", "5"),
    "reviewed_early": ("2017-06-20 18:00:00", "2017-06-15 09:00:00", "2"),
    "last": ("2017-06-25 18:00:00", None, "4"),
}


@pytest.fixture(scope="module")
def records(spark):
    tables = build_marketplace_tables(
        spark,
        orders=[
            {"order_id": order_id, "order_delivered_customer_date": timeline[0]}
            for order_id, timeline in ORDER_TIMELINES.items()
        ],
        order_items=[
            {"order_id": order_id, "order_item_id": item_id}
            for order_id in ORDER_TIMELINES
            for item_id in "12"
        ],
        order_reviews=[
            {
                "order_id": order_id,
                "review_answer_timestamp": answered_ts,
                "review_score": score,
            }
            for order_id, (_, answered_ts, score) in ORDER_TIMELINES.items()
        ],
    )
    rows = collect_sorted_rows(
        tables.delivery_histories, "order_id", *features.SELLER_COUNT_COLUMNS
    )
    return {
        order_id: dict(zip(features.SELLER_COUNT_COLUMNS, counts))
        for order_id, *counts in rows
    }


def test_first_delivery_has_empty_seller_history(records):
    assert set(records["first"].values()) == {0}


def test_seller_history_excludes_review_answered_at_delivery_time(records):
    assert records["at_that_answer"] == {
        "past_reviews": 0,
        "past_bad": 0,
        "past_deliveries": 1,
        "past_late": 0,
    }


def test_seller_history_excludes_review_of_current_order(records):
    assert records["reviewed_early"] == {
        "past_reviews": 2,
        "past_bad": 1,
        "past_deliveries": 2,
        "past_late": 1,
    }


def test_seller_history_counts_multi_item_orders_once(records):
    assert records["last"] == {
        "past_reviews": 3,
        "past_bad": 2,
        "past_deliveries": 3,
        "past_late": 2,
    }


def test_unknown_product_can_be_main_item_but_does_not_set_category(spark):
    items = [
        {},
        {
            "order_item_id": "2",
            "product_id": "unlisted",
            "seller_id": "s2",
            "price": "500",
        },
    ]
    tables = build_marketplace_tables(spark, order_items=items).ready_for_history()
    row = collect_single_row(tables.features_extended)
    assert (row["main_category"], row["seller_state"], row["weight_g"]) == (
        "books",
        "AA",
        None,
    )
    assert collect_single_row(tables.delivery_histories)["seller_id"] == "s2"


def test_main_item_with_null_seller_has_empty_history_even_if_reviewed_before_delivery(
    spark,
):
    items = [
        {},
        {"order_item_id": "2", "product_id": None, "seller_id": None, "price": "500"},
    ]
    reviews = [{"review_score": "1", "review_answer_timestamp": "2017-06-05"}]
    histories_df = build_marketplace_tables(
        spark, order_items=items, order_reviews=reviews
    ).delivery_histories
    assert collect_sorted_rows(
        histories_df, *features.SELLER_COUNT_COLUMNS, "seller_tenure_days"
    ) == [(0, 0, 0, 0, None)]


def test_future_reviews_do_not_leak_into_features(small_sample):
    cutoff = "TIMESTAMP '2018-06-01'"
    flipped_score = expr(f"if(answered_ts >= {cutoff}, 6 - review_score, review_score)")
    modified_tables = small_sample.using(
        review_scores=small_sample.review_scores.withColumn(
            "review_score", flipped_score
        )
    )
    delivered_by_cutoff_df = small_sample.silver_orders.filter(
        f"delivered_ts <= {cutoff}"
    )
    before_df, after_df = (
        tables.ready_for_history()
        .features_extended.join(delivered_by_cutoff_df, "order_id", "semi")
        .drop("label")
        for tables in (small_sample, modified_tables)
    )
    assert_same_frames(after_df, before_df)


@pytest.mark.parametrize(
    "answered, checked_orders", [("2017-06-01", 0), ("2017-06-20", 1)]
)
def test_leakage_audit_counts_orphan_reviews_and_joins_only_checked_orders(
    spark, capsys, answered, checked_orders
):
    reviews = [{}, {"order_id": "unlisted", "review_answer_timestamp": answered}]
    tables = build_marketplace_tables(
        spark, order_items=[{}, {"order_id": "unlisted"}], order_reviews=reviews
    ).ready_for_history()
    leaky_features_df = (
        spark.range(1)
        .selectExpr("'o1' AS order_id", "1 AS seller_past_reviews")
        .localCheckpoint()
    )
    audit_df = feature_review.audit_leakage(
        leaky_features_df, leaky_features_df, tables.order_records, tables.review_scores
    )
    assert (
        re.search(r"Join \[(\w+)", get_physical_plan(audit_df, capsys))[1] == "order_id"
    )
    assert collect_sorted_rows(audit_df, "checked_orders", "violations") == [
        (checked_orders, checked_orders)
    ]
    assert collect_sorted_rows(tables.journeys, "order_id") == [("o1",)]
