"""Schemas and readers for the nine raw marketplace exports, which have string columns and a load timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderlake.errors import SourceError
from orderlake.sources.files import glob_paths

LOAD_TIME_COLUMN = "load_ts"

# The columns of each export, in their original order and spelling. Column order also breaks ties between
# rows with the same key in the same load.
SOURCE_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def get_raw_schema(source: str) -> StructType:
    """Return the declared schema of an export. Schemas are never inferred from the data."""
    string_fields = [StructField(name, StringType()) for name in SOURCE_COLUMNS[source]]
    return StructType([*string_fields, StructField(LOAD_TIME_COLUMN, TimestampType())])


def read_raw(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read ``raw_<source>.parquet``, which may be a file or a directory, from ``folder``."""
    return spark.read.schema(get_raw_schema(source)).parquet(
        _get_raw_path(folder, source)
    )


def read_raw_sources(
    spark: SparkSession, folder: str, sources: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the ``sources`` that exist in ``folder``. Raises ``SourceError`` if none do."""
    available_sources = [
        source for source in sources if glob_paths(spark, _get_raw_path(folder, source))
    ]
    if not available_sources:
        raise SourceError(
            f"None of {', '.join(sources)} found as {_get_raw_path(folder, '<source>')}"
        )
    return {source: read_raw(spark, folder, source) for source in available_sources}


def _get_raw_path(folder: str, source: str) -> str:
    return f"{folder}/raw_{source}.parquet"
