"""Silver layer: validated, typed rows, deduplicated by key.

Raw loads are appended, so a key can have duplicates. Invalid rows are filtered out first so they never replace a
valid row. The latest remaining row is kept in full, with ties broken by the greatest raw values in column order.
The result is therefore independent of row order and duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    trim,
    when,
)

from orderlake.functions import ColumnOrName
from orderlake.functions.parsing import to_degrees, to_int, to_money, to_time
from orderlake.functions.text import (
    blank_to_null,
    normalize_city,
    normalize_keyword,
    normalize_state,
    normalize_zip,
    one_line,
)
from orderlake.operators.dedup import deduplicate_by_rank, most_frequent
from orderlake.operators.joins import repartition_by_key, lookup
from orderlake.sources.raw import LOAD_TIME_COLUMN, SOURCE_COLUMNS

VERSION_COLUMN = "_version"
COORDINATE_COLUMNS = ("lat", "lng")

# Validation rules: the review score range, the country's bounding box, and the placeholder payment type.
SCORE_RANGE = (1, 5)
LATITUDE_RANGE = (-34, 6)
LONGITUDE_RANGE = (-74, -34)
UNDEFINED_PAYMENT = "not_defined"
UNKNOWN_CATEGORY = "unknown"

PRODUCT_MEASURES = {
    "name_length": "product_name_lenght",
    "description_length": "product_description_lenght",
    "photos_qty": "product_photos_qty",
    "weight_g": "product_weight_g",
    "length_cm": "product_length_cm",
    "height_cm": "product_height_cm",
    "width_cm": "product_width_cm",
}


@dataclass(frozen=True)
class Entity:
    """Cleaning and deduplication rules for one source, shared by full builds, merges and streams.

    The key is ``id_column`` plus the optional integer ``sequence_column``. ``recency`` overrides the load time
    for ranking duplicates. If set, ``compared`` limits tie-breaking to that many leading source columns.
    """

    source: str
    id_column: str
    columns: Callable[[], list[ColumnOrName]]
    sequence_column: str | None = None
    rule: Callable[[], Column] | None = None
    recency: Callable[[], Column] | None = None
    compared: int | None = None

    @property
    def keys(self) -> list[str]:
        return (
            [self.id_column, self.sequence_column]
            if self.sequence_column
            else [self.id_column]
        )

    def is_valid(self) -> Column:
        """Return the predicate that selects valid raw rows."""
        has_id = isnotnull(self.id_column)
        return has_id & self.rule() if self.rule else has_id

    def raw_keys(self) -> list[ColumnOrName]:
        """Return the deduplication key. The sequence number is cast to an integer, so ``01`` equals ``1``."""
        sequence = (
            [to_int(self.sequence_column).alias("_sequence")]
            if self.sequence_column
            else []
        )
        return [self.id_column, *sequence]

    def versioned(self, raw_df: DataFrame) -> DataFrame:
        """Return the silver table with a ``_version`` column. The highest version of a key takes precedence."""
        return self._winners(raw_df).select(*self.columns(), VERSION_COLUMN)

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the silver table for this source."""
        return self._winners(raw_df).select(*self.columns())

    def gathered(
        self,
        raw_df: DataFrame,
        carried: Sequence[str] = (),
        before: date | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Return the silver table partitioned by ``id_column``, so joins and aggregations on it avoid another shuffle.

        All raw rows for an id are sorted in a single task. The ``carried`` columns are passed through to the output.
        If ``before`` is set, only rows loaded before that date are considered.
        """
        load_filter = col(LOAD_TIME_COLUMN) < before if before else None
        return self._winners(
            repartition_by_key(raw_df, self.id_column, partitions), carried, load_filter
        ).select(*self.columns(), *carried)

    def _winners(
        self,
        raw_df: DataFrame,
        carried: Sequence[str] = (),
        row_filter: Column | None = None,
    ) -> DataFrame:
        recency = self.recency() if self.recency else LOAD_TIME_COLUMN
        tie_breakers = [
            name
            for name in SOURCE_COLUMNS[self.source][: self.compared]
            if name != self.id_column
        ]
        rank_columns = [recency, *tie_breakers, *carried]
        return deduplicate_by_rank(
            raw_df.filter(self.is_valid()),
            self.raw_keys(),
            rank_columns,
            VERSION_COLUMN,
            row_filter,
        )


def _order_columns() -> list[ColumnOrName]:
    delivered_ts = to_time("order_delivered_customer_date")
    estimated_ts = to_time("order_estimated_delivery_date")
    return [
        "order_id",
        "customer_id",
        normalize_keyword("order_status").alias("order_status"),
        to_time("order_purchase_timestamp").alias("purchase_ts"),
        to_time("order_approved_at").alias("approved_ts"),
        delivered_ts.alias("delivered_ts"),
        estimated_ts.alias("estimated_delivery_ts"),
        datediff(delivered_ts, estimated_ts).alias("delivery_delay_days"),
    ]


def _tracked_order_columns() -> list[ColumnOrName]:
    return [
        *_order_columns(),
        to_time("order_delivered_carrier_date").alias("carrier_ts"),
    ]


def _address_columns(prefix: str) -> list[Column]:
    return [
        normalize_zip(f"{prefix}_zip_code_prefix").alias("zip_prefix"),
        normalize_city(f"{prefix}_city").alias("city"),
        normalize_state(f"{prefix}_state").alias("state"),
    ]


def _item_columns() -> list[ColumnOrName]:
    return [
        "order_id",
        col("_sequence").alias("order_item_id"),
        "product_id",
        "seller_id",
        to_time("shipping_limit_date").alias("shipping_limit_ts"),
        *(to_money(name).alias(name) for name in ("price", "freight_value")),
    ]


def _payment_columns() -> list[ColumnOrName]:
    return [
        "order_id",
        col("_sequence").alias("payment_sequential"),
        normalize_keyword("payment_type").alias("payment_type"),
        greatest(lit(1), to_int("payment_installments")).alias("installments"),
        to_money("payment_value").alias("payment_value"),
    ]


def _review_columns() -> list[ColumnOrName]:
    return [
        "review_id",
        "order_id",
        to_int("review_score").alias("review_score"),
        blank_to_null("review_comment_title").alias("comment_title"),
        one_line("review_comment_message").alias("comment_message"),
        to_time("review_creation_date").alias("created_ts"),
        "answered_ts",
    ]


def _product_columns() -> list[ColumnOrName]:
    measures = [
        to_int(raw_name).alias(name) for name, raw_name in PRODUCT_MEASURES.items()
    ]
    return ["product_id", "product_category_name", *measures]


ORDERS = Entity("orders", "order_id", _order_columns)
CUSTOMERS = Entity(
    "customers",
    "customer_id",
    lambda: ["customer_id", "customer_unique_id", *_address_columns("customer")],
)
SELLERS = Entity(
    "sellers", "seller_id", lambda: ["seller_id", *_address_columns("seller")]
)
PRODUCTS = Entity("products", "product_id", _product_columns)
ITEMS = Entity(
    "order_items",
    "order_id",
    _item_columns,
    sequence_column="order_item_id",
    # Keep the predicate non-nullable: Spark optimizes a nullable one differently per consumer, preventing shuffle reuse.
    rule=lambda: coalesce(to_money("price") >= 0, lit(False)),
)
PAYMENTS = Entity(
    "order_payments",
    "order_id",
    _payment_columns,
    sequence_column="payment_sequential",
    rule=lambda: normalize_keyword("payment_type") != UNDEFINED_PAYMENT,
)
REVIEWS = Entity(
    "order_reviews",
    "order_id",
    _review_columns,
    rule=lambda: to_int("review_score").between(*SCORE_RANGE),
    recency=lambda: to_time("review_answer_timestamp").alias("answered_ts"),
)

# Orders with the carrier handoff timestamp.
TRACKED_ORDERS = replace(ORDERS, columns=_tracked_order_columns)
# Reviews without the text columns. The score is the third source column, so later tie-breakers cannot change the
# selected score. Omitting them avoids reading and shuffling the comments.
REVIEW_SCORES = replace(
    REVIEWS,
    columns=lambda: [
        "order_id",
        to_int("review_score").alias("review_score"),
        "answered_ts",
    ],
    compared=3,
)


def build_products(raw_products: DataFrame, raw_translations: DataFrame) -> DataFrame:
    """Build silver products with English category names, falling back to the local name and then ``unknown``."""
    local_column, english_column = SOURCE_COLUMNS["category_translation"]
    category_key = trim(local_column).alias("category_key")
    translations = deduplicate_by_rank(
        raw_translations,
        [category_key],
        [LOAD_TIME_COLUMN, local_column, english_column],
    )
    translated_products = lookup(
        PRODUCTS.clean(raw_products).select("*", category_key),
        translations.select("category_key", english_column),
        "category_key",
    )
    category = coalesce(english_column, local_column, lit(UNKNOWN_CATEGORY))
    return translated_products.select(
        "product_id", category.alias("category"), *PRODUCT_MEASURES
    )


def is_valid_reading() -> Column:
    """Return the predicate that selects raw coordinates inside the country's bounding box."""
    return _is_in_country(to_degrees("geolocation_lat"), to_degrees("geolocation_lng"))


def _is_in_country(lat: Column, lng: Column) -> Column:
    return lat.between(*LATITUDE_RANGE) & lng.between(*LONGITUDE_RANGE)


def _aggregate_readings(raw_readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count the valid ``readings`` and sum their coordinates for each key.

    Uses conditional aggregation because filtering first would make Spark parse every coordinate twice.
    """
    points = raw_readings.withColumns(
        {axis: to_degrees(f"geolocation_{axis}") for axis in COORDINATE_COLUMNS}
    )
    is_valid = _is_in_country(*map(col, COORDINATE_COLUMNS))
    sums = (F.sum(when(is_valid, col(axis))).alias(axis) for axis in COORDINATE_COLUMNS)
    return (
        points.groupBy(*keys)
        .agg(count_if(is_valid).alias("readings"), *sums)
        .filter("readings > 0")
    )


def zip_coordinates(raw_readings: DataFrame) -> DataFrame:
    """Return mean coordinates per zip prefix for geocoding, like :func:`build_geolocation` without city and state."""
    zip_totals = _aggregate_readings(
        raw_readings, normalize_zip("geolocation_zip_code_prefix").alias("zip_prefix")
    )
    return zip_totals.selectExpr(
        "zip_prefix", *(f"{axis} / readings AS {axis}" for axis in COORDINATE_COLUMNS)
    )


def build_geolocation(raw_readings: DataFrame) -> DataFrame:
    """Build one row per zip prefix with its mean coordinates and most frequent city and state.

    Readings are pre-aggregated so each distinct raw address is normalized only once. Cities and states are then
    counted in two grouping sets. Every reading appears in both, so the means are unaffected.
    """
    address_totals = _aggregate_readings(
        raw_readings,
        "geolocation_zip_code_prefix",
        "geolocation_city",
        "geolocation_state",
    )
    measures = ("readings", *COORDINATE_COLUMNS)
    place_columns = ("city", "state")
    return (
        address_totals.select(*_address_columns("geolocation"), *measures)
        .groupingSets(
            [["zip_prefix", name] for name in place_columns],
            "zip_prefix",
            *place_columns,
        )
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .groupBy("zip_prefix")
        .agg(
            *(
                (F.sum(axis) / F.sum("readings")).alias(axis)
                for axis in COORDINATE_COLUMNS
            ),
            *(most_frequent(name, "readings").alias(name) for name in place_columns),
        )
    )
