from decimal import Decimal

from tests.support.exports import SECOND_LOAD, build_marketplace_tables
from tests.support.frames import collect_sorted_rows


def test_deduplication_keeps_entire_row_from_latest_load(spark):
    orders = [
        {},
        {"customer_id": None, "order_status": " Canceled ", "load_ts": SECOND_LOAD},
        {"order_id": None},
    ]
    cleaned_df = build_marketplace_tables(spark, orders=orders).silver_orders
    assert collect_sorted_rows(
        cleaned_df, "order_id", "customer_id", "order_status"
    ) == [("o1", None, "canceled")]


def test_deduplication_breaks_ties_within_load_by_greatest_raw_values(spark):
    sellers = [
        {"seller_city": "Zebu"},
        {"seller_city": "abaré"},
        {"seller_city": None, "seller_state": "ZZ"},
    ]
    assert collect_sorted_rows(
        build_marketplace_tables(spark, sellers=sellers).silver_sellers
    ) == [("s1", "01000", "abare", "AA")]


def test_delivery_delay_uses_calendar_days(spark):
    order = {
        "order_estimated_delivery_date": "2017-06-10 23:59",
        "order_delivered_customer_date": "2017-06-11 00:01",
    }
    assert collect_sorted_rows(
        build_marketplace_tables(spark, orders=[order]).silver_orders,
        "delivery_delay_days",
    ) == [(1,)]


def test_invalid_item_never_replaces_valid_item(spark):
    items = [
        {"price": "5"},
        {"price": "-1", "load_ts": SECOND_LOAD},
        {"order_item_id": "2", "price": "9"},
        {"order_item_id": "02", "price": "7", "load_ts": SECOND_LOAD},
        {"order_item_id": "x", "price": "3"},
        {"order_item_id": None, "price": "4"},
    ]
    cleaned_df = build_marketplace_tables(spark, order_items=items).silver_order_items
    assert collect_sorted_rows(cleaned_df, "order_item_id", "price") == [
        (None, Decimal(3)),
        (1, Decimal(5)),
        (2, Decimal(7)),
    ]


def test_payments_require_type_and_have_at_least_one_installment(spark):
    payments = [
        {
            "payment_sequential": "1",
            "payment_type": " Voucher",
            "payment_installments": "0",
        },
        {"payment_sequential": "2", "payment_installments": "many"},
        {"payment_sequential": "3", "payment_type": "NOT_DEFINED "},
        {"payment_sequential": "4", "payment_type": None},
    ]
    cleaned_df = build_marketplace_tables(
        spark, order_payments=payments
    ).silver_order_payments
    assert collect_sorted_rows(cleaned_df, "payment_type", "installments") == [
        ("credit_card", 1),
        ("voucher", 1),
    ]


def test_deduplication_keeps_latest_answered_valid_review_regardless_of_load_time(
    spark,
):
    reviews = [
        {"review_score": "2", "review_answer_timestamp": "2017-07-01T08:00:00"},
        {"review_score": "3", "review_answer_timestamp": "2017-07-01 09:00:00"},
        {"review_score": "4", "review_answer_timestamp": "n/a", "load_ts": SECOND_LOAD},
        {"review_score": "6", "review_answer_timestamp": "2017-08-01 00:00:00"},
    ]
    tables = build_marketplace_tables(spark, order_reviews=reviews)
    assert collect_sorted_rows(tables.silver_order_reviews, "review_score") == [(3,)]
    assert collect_sorted_rows(tables.review_scores, "review_score") == [(3,)]


def test_category_falls_back_to_untranslated_name_then_unknown(spark):
    category_by_product = {"padded": " livros ", "upper": "LIVROS", "nameless": None}
    products = [
        {"product_id": product_id, "product_category_name": category}
        for product_id, category in category_by_product.items()
    ]
    translations = [
        {},
        {
            "product_category_name": "livros ",
            "product_category_name_english": "atlases",
            "load_ts": SECOND_LOAD,
        },
        {"product_category_name": None},
    ]
    cleaned_df = build_marketplace_tables(
        spark, products=products, category_translation=translations
    ).silver_products
    expected = [("nameless", "unknown"), ("padded", "atlases"), ("upper", "LIVROS")]
    assert collect_sorted_rows(cleaned_df, "product_id", "category") == expected


def test_geolocation_aggregates_to_mean_coordinates_and_most_frequent_city_and_state(
    spark,
):
    def make_geolocation_row(lat, city, state, zip_prefix="01000"):
        columns = (
            "geolocation_lat",
            "geolocation_city",
            "geolocation_state",
            "geolocation_zip_code_prefix",
        )
        return dict(zip(columns, (lat, city, state, zip_prefix)))

    rows = [
        make_geolocation_row("6", "Três Rios", "bb", zip_prefix="1000"),
        make_geolocation_row("-34", "tres rios", "aa"),
        make_geolocation_row("-2", "abare", None),
        make_geolocation_row("6.1", "abare", "bb"),
        make_geolocation_row("NaN", "abare", "bb", zip_prefix="99999"),
    ]
    tables = build_marketplace_tables(spark, geolocation=rows)
    assert collect_sorted_rows(tables.silver_geolocation) == [
        ("01000", -10.0, -45.0, "tres rios", "AA")
    ]
    assert collect_sorted_rows(tables.zip_coordinates) == [("01000", -10.0, -45.0)]
