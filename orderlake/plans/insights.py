"""Datasets and caption metrics for six charts. This module does not render the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    hour,
    lit,
    median,
    stddev_pop,
    translate,
    try_divide,
    weekday,
    when,
)

from orderlake.functions.measures import (
    MONEY_TOTAL,
    as_percent,
    bucket_by_edges,
    ratio_or_zero,
)
from orderlake.operators.cumulative import running_totals
from orderlake.operators.hexbin import with_hex_cell
from orderlake.operators.joins import (
    flag_orphans,
    lookup,
    combine_summaries,
    union_by_name,
)
from orderlake.operators.quantiles import MEDIAN, exact_quantiles
from orderlake.operators.reshape import count_on_grid, melt
from orderlake.operators.series import fill_missing_days, with_centred_mean
from orderlake.plans.gold import IS_BAD_REVIEW, IS_DELIVERED, IS_SALE, ITEM_VALUE
from orderlake.plans.kpis import (
    join_deliveries_to_addresses,
    filter_reviewed_deliveries,
)
from orderlake.plans.periods import Period, Periods
from orderlake.plans.silver import SCORE_RANGE, UNKNOWN_CATEGORY
from orderlake.session import materialize

# Inclusive upper bound of each delay band, in days. A final open-ended band holds longer delays.
DELAY_BAND_UPPER_BOUNDS = (-7, -1, 0, 3, 7, 14)

# Hexbin grid size (x, y) and the minimum order count required to show a cell.
MAP_GRID = (70, 40)
MIN_CELL_ORDERS = 3

TOP_SELLER_PERCENTS = (1, 10, 20)

# Minimum order count required to show a category, minimum bubble area, and maximum area added for GMV.
MIN_CATEGORY_ORDERS = 500
BUBBLE_BASE, BUBBLE_SPAN = 40, 1400


def daily_orders(fact_orders: DataFrame, period: Period = Periods.charted) -> DataFrame:
    """Count sales per day in ``period``, filling missing days and adding a centred seven-day moving average."""
    sales = fact_orders.filter(IS_SALE).filter(col("date_key").between(*period))
    counts = sales.groupBy("date_key").agg(count("*").alias("orders"))
    return with_centred_mean(
        fill_missing_days(counts, "date_key", "orders"),
        "date_key",
        "orders",
        "avg_7d",
        reach=3,
    )


def find_peak_day(
    daily_counts: DataFrame, baseline_period: Period = Periods.typical
) -> DataFrame:
    """Find the day with the most orders (earliest on ties) and compare it with the ``baseline_period`` median."""
    peak = daily_counts.agg(
        expr("min_by(date_key, struct(-orders, date_key)) AS peak_date"),
        F.max("orders").alias("peak_orders"),
        median(when(col("date_key").between(*baseline_period), col("orders"))).alias(
            "typical_orders"
        ),
    )
    return peak.filter("peak_date IS NOT NULL").selectExpr(
        "*",
        "try_divide(peak_orders, typical_orders) AS peak_ratio",
        "month(peak_date) = 11 AND day(peak_date) BETWEEN 22 AND 28 AS is_black_friday",
    )


def count_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Count purchases for each of the 168 hours of the week. Monday is weekday 0."""
    weekday_hours = orders.filter("purchase_ts IS NOT NULL").select(
        weekday("purchase_ts").alias("weekday"), hour("purchase_ts").alias("hour")
    )
    return count_on_grid(
        weekday_hours, {"weekday": range(7), "hour": range(24)}, "orders"
    )


def summarize_purchase_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return the peak hour of the week (earliest on ties) and the shares of weekend and night purchases."""
    return hourly_counts.selectExpr(
        "min(struct(-orders, weekday, hour)).weekday AS busiest_weekday",
        "min(struct(-orders, weekday, hour)).hour AS busiest_hour",
        "try_divide(sum(orders) FILTER (WHERE weekday >= 5), sum(orders)) AS weekend_share",
        "try_divide(sum(orders) FILTER (WHERE hour <= 5), sum(orders)) AS night_share",
    )


def aggregate_delivery_points(
    fact_orders: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Count delivered orders by coordinates and delivery time, and materialize the result for reuse."""
    geocoded = join_deliveries_to_addresses(
        fact_orders, dim_customer, "lat", "lng"
    ).dropna(subset=["lat", "lng"])
    return materialize(
        geocoded.groupBy("lng", "lat", "delivery_days").agg(count("*").alias("orders"))
    )


def compute_delivery_hexbin(
    points: DataFrame,
    grid_size: tuple[int, int] = MAP_GRID,
    min_orders: int = MIN_CELL_ORDERS,
) -> DataFrame:
    """Compute the mean delivery time per hex cell from the output of :func:`aggregate_delivery_points`."""
    return (
        with_hex_cell(points, "lng", "lat", *grid_size)
        .groupBy("hex_x", "hex_y", "center_lng", "center_lat")
        .agg(
            F.sum("orders").alias("orders"),
            expr("sum(orders * delivery_days) / sum(orders) AS avg_delivery_days"),
        )
        .filter(col("orders") >= min_orders)
    )


def summarize_delivery_time(points: DataFrame) -> DataFrame:
    """Return the number of geocoded deliveries and their exact median delivery time."""
    return combine_summaries(
        points.selectExpr("coalesce(sum(orders), 0) AS mapped_orders"),
        exact_quantiles(
            points, "delivery_days", {"median_delivery_days": MEDIAN}, weight="orders"
        ),
    )


def compute_score_shares_by_delay(fact_orders: DataFrame) -> DataFrame:
    """Compute the review score distribution per delay band, including combinations with no orders."""
    binned = filter_reviewed_deliveries(fact_orders).withColumn(
        "bucket", bucket_by_edges("delivery_delay_days", DELAY_BAND_UPPER_BOUNDS)
    )
    min_score, max_score = SCORE_RANGE
    axes = {
        "bucket": range(1, len(DELAY_BAND_UPPER_BOUNDS) + 2),
        "review_score": range(min_score, max_score + 1),
    }
    return (
        count_on_grid(binned, axes, "orders")
        .withColumn("bucket_orders", F.sum("orders").over(Window.partitionBy("bucket")))
        .withColumn("share", ratio_or_zero("orders", "bucket_orders"))
    )


def compute_bad_review_shares(score_shares: DataFrame) -> DataFrame:
    """Compute the share of bad reviews for on-time deliveries and for the highest delay band."""
    band_filters = {
        "bad_share_on_time": f"bucket <= {DELAY_BAND_UPPER_BOUNDS.index(0) + 1}",
        "bad_share_very_late": f"bucket > {len(DELAY_BAND_UPPER_BOUNDS)}",
    }
    share_sql = "try_divide(sum(orders) FILTER (WHERE {0} AND {1}), sum(orders) FILTER (WHERE {0})) AS {2}"
    return score_shares.selectExpr(
        *(
            share_sql.format(condition, IS_BAD_REVIEW, name)
            for name, condition in band_filters.items()
        )
    )


def rank_sellers(seller_gmv: DataFrame) -> DataFrame:
    """Rank sellers with positive ``gmv`` in descending order and add cumulative seller and GMV shares."""
    positive_gmv = seller_gmv.filter("gmv > 0").select("seller_id", "gmv")
    ranked = running_totals(
        positive_gmv,
        [desc("gmv"), "seller_id"],
        {"position": lit(1), "running_gmv": "gmv"},
    )
    return ranked.selectExpr(
        "*",
        "position / position_total AS seller_share",
        "double(running_gmv) / double(running_gmv_total) AS gmv_share",
    )


def compute_lorenz_curve(ranked_sellers: DataFrame) -> DataFrame:
    """Select the Lorenz curve points from the output of :func:`rank_sellers`."""
    return ranked_sellers.select(
        "seller_id", "position", "gmv", "seller_share", "gmv_share"
    )


def compute_seller_concentration(ranked_sellers: DataFrame) -> DataFrame:
    """Compute top-seller GMV shares and the share of sellers generating half of GMV, from :func:`rank_sellers`."""
    return ranked_sellers.selectExpr(
        "count(*) AS sellers",
        *(
            f"min(gmv_share) FILTER (WHERE 100 * position >= {percent} * position_total) AS top_{percent}_share"
            for percent in TOP_SELLER_PERCENTS
        ),
        "min(seller_share) FILTER (WHERE running_gmv >= running_gmv_total - running_gmv) AS half_gmv_seller_share",
    )


def aggregate_large_categories(
    items: DataFrame,
    fact_orders: DataFrame,
    dim_product: DataFrame,
    min_orders: int = MIN_CATEGORY_ORDERS,
) -> DataFrame:
    """Aggregate late rate, review score and GMV for categories with at least ``min_orders`` delivered orders.

    Each order counts once per category, regardless of its item count. The result is materialized for reuse.
    """
    categories = dim_product.filter(col("category") != UNKNOWN_CATEGORY).select(
        "product_id", "category"
    )
    order_category_gmv = (
        lookup(items, categories, "product_id", "inner")
        .groupBy("order_id", "category")
        .agg(expr(f"sum({ITEM_VALUE}) AS gmv"))
    )
    deliveries = fact_orders.filter(IS_DELIVERED).select(
        "order_id", "is_late", "review_score"
    )
    category_metrics = (
        lookup(order_category_gmv, deliveries, "order_id", "inner")
        .groupBy("category")
        .agg(
            count("*").alias("orders"),
            avg(as_percent("is_late")).alias("pct_late"),
            avg("review_score").alias("avg_review"),
            F.sum("gmv").cast(MONEY_TOTAL).alias("gmv"),
        )
    )
    return materialize(category_metrics.filter(col("orders") >= min_orders))


def compute_category_quality(categories: DataFrame) -> DataFrame:
    """Build bubble chart data from the output of :func:`aggregate_large_categories`.

    Highlights the top four categories by GMV, the two lowest rated and the highest rated.
    """
    highlight_rules = [
        ("gmv", desc, 4),
        ("avg_review", asc, 2),
        ("avg_review", desc, 1),
    ]
    highlighted = union_by_name(
        categories.dropna(subset=metric)
        .orderBy(sort_order(metric), "category")
        .limit(top_n)
        for metric, sort_order, top_n in highlight_rules
    )
    max_gmv = categories.selectExpr("double(max(gmv))").scalar()
    return flag_orphans(categories, highlighted, "category", "is_ordinary").select(
        "category",
        translate("category", "_", " ").alias("label"),
        "orders",
        "pct_late",
        "avg_review",
        "gmv",
        (try_divide("gmv", max_gmv) * BUBBLE_SPAN + BUBBLE_BASE).alias("bubble_size"),
        (~col("is_ordinary")).alias("highlighted"),
    )


def compute_category_correlation(categories: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between late rate and review score, and the median of each.

    Expects the output of :func:`aggregate_large_categories`.
    """
    metrics = ("pct_late", "avg_review")
    medians = exact_quantiles(
        melt(categories, [], metrics, "name", "value"),
        "value",
        {"median": MEDIAN},
        ["name"],
    )
    pct_late, avg_review = map(col, metrics)
    both_have_variance = (F.min(pct_late) < F.max(pct_late)) & (
        F.min(avg_review) < F.max(avg_review)
    )
    pearson = try_divide(
        covar_pop(pct_late, avg_review), stddev_pop(pct_late) * stddev_pop(avg_review)
    )
    return combine_summaries(
        categories.selectExpr("count(*) AS categories"),
        categories.dropna(subset=metrics).select(
            when(both_have_variance, pearson).alias("correlation")
        ),
        medians.selectExpr(
            *(
                f"max(median) FILTER (WHERE name = '{name}') AS median_{name}"
                for name in metrics
            )
        ),
    )
