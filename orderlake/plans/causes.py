"""Root cause analysis of late deliveries and customer complaints."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    unix_micros,
    when,
)

from orderlake.operators.joins import attach, union_by_name
from orderlake.operators.quantiles import MEDIAN, exact_quantiles
from orderlake.operators.reshape import melt
from orderlake.plans import features, gold
from orderlake.plans.gold import IS_BAD_REVIEW, IS_DELIVERED
from orderlake.plans.kpis import purchase_month
from orderlake.session import materialize

DELIVERY_STAGES = {
    "dispatch": ("purchase_ts", "carrier_ts"),
    "transit": ("carrier_ts", "delivered_ts"),
}
QUANTILE_LEVELS = {"median": MEDIAN, "p90": Fraction(9, 10)}
MICROSECONDS_PER_HOUR = 3.6e9

SEGMENTS = ("single_item", "multi_item", "multi_seller")
TERM_PATTERN = r"[\p{L}\p{M}]+"


def compute_late_delivery_causes(
    tracked_orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Summarize late deliveries by cause, and dispatch and transit times, per purchase month and customer state.

    A late delivery is attributed to the seller if the carrier received it after the shipping deadline. Durations
    include only orders whose purchase, carrier and delivery timestamps are non-null and in chronological order.
    """
    keys = ["month", "state"]
    is_chronological = expr("purchase_ts <= carrier_ts AND carrier_ts <= delivered_ts")
    stage_hours = [
        when(
            is_chronological,
            (unix_micros(end) - unix_micros(start)) / MICROSECONDS_PER_HOUR,
        ).alias(stage)
        for stage, (start, end) in DELIVERY_STAGES.items()
    ]
    orders = gold.customer_orders(
        features.with_late_dispatch_flag(tracked_orders, items), customers
    )
    eligible_orders = orders.filter(f"{IS_DELIVERED} AND is_late IS NOT NULL")
    deliveries = materialize(
        eligible_orders.select(
            purchase_month(), "state", "is_late", "seller_shipped_late", *stage_hours
        )
    )

    counts = deliveries.groupBy(*keys).agg(
        expr("count(*) AS orders"),
        expr("count_if(is_late) AS late_orders"),
        expr("count_if(is_late AND seller_shipped_late = 1) AS late_by_seller"),
        expr("count_if(is_late AND seller_shipped_late = 0) AS late_by_carrier"),
        expr("count_if(is_late AND seller_shipped_late IS NULL) AS late_unexplained"),
        expr("count(dispatch) AS timed_orders"),
    )
    quantiles = exact_quantiles(
        melt(deliveries, keys, list(DELIVERY_STAGES), "leg", "hours"),
        "hours",
        QUANTILE_LEVELS,
        [*keys, "leg"],
    )
    pivot_exprs = [
        f"if(leg = '{stage}', {level}, NULL) AS {level}_{stage}_hours"
        for stage in DELIVERY_STAGES
        for level in QUANTILE_LEVELS
    ]
    metrics = union_by_name([counts, quantiles.selectExpr(*keys, *pivot_exprs)])
    return metrics.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in metrics.columns if name not in keys)
    )


def compute_complaint_terms(reviews: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Compute bad and good review counts and two odds ratios per basket segment and comment term.

    ``bad_odds_ratio`` compares bad reviews with good reviews in the same segment, and ``segment_odds_ratio``
    compares them with bad reviews of single-item orders. Reviews with no terms are excluded.
    """
    segment_expr = "CASE WHEN sellers_qty > 1 THEN 'multi_seller' WHEN items_qty > 1 THEN 'multi_item' ELSE 'single_item' END"
    baskets = fact_orders.filter(
        f"{IS_DELIVERED} AND items_qty IS NOT NULL"
    ).selectExpr("order_id", f"{segment_expr} AS kind")
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "comment_title", "comment_message")), lit(TERM_PATTERN), 0
    )
    tokenized = reviews.select(
        "order_id",
        expr(IS_BAD_REVIEW).alias("is_bad"),
        array_distinct(tokens).alias("terms"),
    )

    # Append an empty-string sentinel to every review that has terms; its counts give the review totals.
    terms_with_sentinel = when(size("terms") > 0, array_append("terms", ""))
    review_terms = attach(tokenized, baskets, "order_id", "inner").withColumn(
        "term", explode(terms_with_sentinel)
    )
    segment_counts = struct(
        *(
            expr(f"count_if(kind = '{name}' AND is_bad) AS bad_{name}")
            for name in SEGMENTS
        ),
        *(
            expr(f"count_if(kind = '{name}' AND NOT is_bad) AS good_{name}")
            for name in SEGMENTS
        ),
    )
    term_counts = materialize(
        review_terms.groupBy("term").agg(segment_counts.alias("own"))
    )
    terms = term_counts.filter("term != ''").withColumn(
        "total", term_counts.filter("term = ''").select("own").scalar()
    )
    per_segment = inline(array(*map(_segment_metrics, SEGMENTS)))
    term_metrics = terms.select("term", per_segment).filter(
        "bad_reviews + good_reviews > 0"
    )
    return term_metrics.selectExpr("segment", "* EXCEPT (segment)")


def _segment_metrics(segment: str) -> Column:
    def smoothed_odds(group: str) -> Column:
        return (col("own")[group] + 0.5) / (
            col("total")[group] - col("own")[group] + 0.5
        )

    bad_field = f"bad_{segment}"
    good_field = f"good_{segment}"
    return struct(
        lit(segment).alias("segment"),
        col("own")[bad_field].alias("bad_reviews"),
        col("own")[good_field].alias("good_reviews"),
        (smoothed_odds(bad_field) / smoothed_odds(good_field)).alias("bad_odds_ratio"),
        (smoothed_odds(bad_field) / smoothed_odds("bad_single_item")).alias(
            "segment_odds_ratio"
        ),
    )
