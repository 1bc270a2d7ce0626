"""Feature diagnostics to run before training: data leakage, completeness and predictive power."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, least, lit

from orderlake.functions.measures import bucket_by_edges, bucket_by_rank
from orderlake.operators.cumulative import with_approx_position
from orderlake.operators.joins import attach, lookup, combine_summaries, union_by_name
from orderlake.operators.quantiles import exact_quantiles
from orderlake.operators.reshape import melt
from orderlake.plans.features import journeys, explode_sellers
from orderlake.plans.kpis import filter_reviewed_deliveries
from orderlake.session import materialize

QUINTILES = 5
LARGE_BASKET_SIZE = 5
RANKED_FEATURES = ("seller_past_bad_rate", "state_late_rate_30d")
FLAG_FEATURES = ("seller_shipped_late",)
IS_GRAIN_PRESERVED = "base_rows = extended_rows AND extended_rows = distinct_orders"


def compute_grain_counts(base: DataFrame, extended: DataFrame) -> DataFrame:
    """Return three counts that are equal if extending the feature table neither dropped nor duplicated orders."""
    return combine_summaries(
        base.selectExpr("count(*) AS base_rows"),
        extended.selectExpr(
            "count(*) AS extended_rows", "count(DISTINCT order_id) AS distinct_orders"
        ),
    )


def audit_leakage(
    base: DataFrame, extended: DataFrame, order_records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Check the grain, and that orders delivered no later than their seller's first review have no review history.

    First review times use a plain ``min``, independent of the running totals behind the history. Known orders
    already have ``answered_ts``, so only the records of orphaned items are joined to the reviews.
    """
    known_orders = journeys(order_records)
    orphans = order_records.filter("has_order IS NULL").select("order_id", "seller_ids")
    review_sources = (known_orders, lookup(orphans, reviews, "order_id", "inner"))
    seller_reviews = explode_sellers(
        union_by_name(
            orders.select("seller_ids", "answered_ts") for orders in review_sources
        )
    )
    first_reviews = seller_reviews.groupBy("seller_id").agg(
        F.min("answered_ts").alias("first_answer")
    )
    without_history = lookup(known_orders, first_reviews, "seller_id", "inner").filter(
        "delivered_ts <= first_answer"
    )
    checked = attach(
        without_history,
        extended.select("order_id", "seller_past_reviews"),
        "order_id",
        "inner",
    )
    leakage_counts = checked.selectExpr(
        "count(*) AS checked_orders", "count_if(seller_past_reviews > 0) AS violations"
    )
    return combine_summaries(
        compute_grain_counts(base, extended), leakage_counts
    ).selectExpr("*", f"violations = 0 AND {IS_GRAIN_PRESERVED} AS passed")


def bad_rate_by_distance(
    labelled: DataFrame, num_buckets: int = QUINTILES
) -> DataFrame:
    """Compute the bad-review rate per equal-frequency distance bucket. Equal distances share a bucket."""
    distance_counts = (
        labelled.filter("distance_km IS NOT NULL")
        .groupBy("distance_km")
        .agg(count("*").alias("orders"), F.sum("label").alias("bad"))
    )
    distance_counts = materialize(distance_counts)
    levels = {
        f"edge_{step}": Fraction(step, num_buckets) for step in range(num_buckets + 1)
    }
    edges = list(
        exact_quantiles(distance_counts, "distance_km", levels, weight="orders").first()
    )
    edge_array = lit(edges).cast("array<double>")
    return (
        distance_counts.groupBy(
            bucket_by_edges("distance_km", edges[1:-1]).alias("bucket")
        )
        .agg(
            F.sum("orders").alias("orders"), expr("sum(bad) / sum(orders) AS bad_rate")
        )
        .select(
            "bucket",
            get(edge_array, col("bucket") - 1).alias("lower_km"),
            get(edge_array, "bucket").alias("upper_km"),
            "orders",
            "bad_rate",
        )
    )


def bad_rate_by_feature(
    extended: DataFrame,
    ranked_features: Sequence[str] = RANKED_FEATURES,
    flag_features: Sequence[str] = FLAG_FEATURES,
    num_buckets: int = QUINTILES,
) -> DataFrame:
    """Compute the bad-review rate per equal-frequency bucket of each ranked feature and per value of each flag."""
    values, flag_values = (
        melt(extended, ["order_id", "label"], features, "feature", "value").filter(
            "value IS NOT NULL"
        )
        for features in (ranked_features, flag_features)
    )
    bucket_end_positions = [
        f"1 + {bucket} * (position_total - 1) div {num_buckets}"
        for bucket in range(1, num_buckets)
    ]
    ranked = with_approx_position(
        values, "value", "order_id", bucket_end_positions, ["feature"]
    )
    bucketed = union_by_name(
        [
            ranked.withColumn(
                "bucket", bucket_by_rank("position", "position_total", num_buckets)
            ),
            flag_values.withColumn("bucket", col("value").cast("int")),
        ]
    )
    return (
        bucketed.groupBy("feature", "bucket")
        .agg(count("*").alias("orders"), avg("label").alias("bad_rate"))
        .withColumn("overall_bad_rate", extended.select(avg("label")).scalar())
    )


def bad_rate_by_basket(fact_orders: DataFrame) -> DataFrame:
    """Compute the bad-review rate by basket size, multi-seller flag and late delivery flag.

    Results are stratified by lateness because it is the dominant factor. ``basket_size`` is capped at ``LARGE_BASKET_SIZE``.
    """
    return (
        filter_reviewed_deliveries(fact_orders)
        .filter("items_qty IS NOT NULL")
        .groupBy(
            least("items_qty", lit(LARGE_BASKET_SIZE)).cast("int").alias("basket_size"),
            (col("sellers_qty") > 1).alias("has_several_sellers"),
            "is_late",
        )
        .agg(
            count("*").alias("orders"),
            avg(col("is_bad_review").cast("int")).alias("bad_rate"),
        )
    )
