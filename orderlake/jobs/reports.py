"""Publish the datasets for the dashboard and the insight charts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.functions.measures import MONEY_TOTAL
from orderlake.operators.joins import combine_summaries
from orderlake.plans import insights, kpis
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently
from orderlake.sources.warehouse import Warehouse

INSIGHTS = "insights"


def refresh_dashboard(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the five dashboard datasets and the headline KPIs, and return the headline KPIs."""
    datasets = {
        **tables.named("kpi_monthly", "kpi_sellers"),
        "payment_mix": kpis.compute_payment_mix(tables.fact_payments),
        "delivery_by_state": kpis.delivery_by_state(
            tables.fact_orders, tables.dim_customer
        ),
        "score_by_delay": kpis.score_by_delay(tables.fact_orders),
        "headline": kpis.compute_overall_kpis(tables.fact_orders),
    }
    return warehouse.area("dashboard").replace_all(datasets)["headline"]


def build_insights(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite the six chart datasets and their caption metrics, and return one row of overall caption metrics."""
    area = warehouse.area(INSIGHTS)
    chart_writers = (
        orders_over_time,
        _write_weekday_hour_grid,
        _write_delivery_map,
        _write_delay_score_share,
        _write_seller_concentration,
        _write_category_correlation,
    )
    caption_dfs = run_concurrently(
        tables.spark, lambda writer: writer(tables, area), chart_writers
    )
    return area.replace(
        "captions", combine_summaries(*caption_dfs).drop("typical_orders")
    )


def orders_over_time(tables: Tables, area: Warehouse) -> DataFrame:
    """Overwrite the charted period's daily order counts and peak day; return the total and typical daily counts."""
    daily_df = area.replace(
        "daily_orders",
        insights.daily_orders(tables.order_outcomes, tables.periods.charted),
    )
    peak_df = area.replace(
        "peak_day", insights.find_peak_day(daily_df, tables.periods.typical)
    )
    return combine_summaries(
        daily_df.selectExpr("coalesce(sum(orders), 0) AS charted_orders"),
        peak_df.select("typical_orders"),
    )


def revenue_slices(tables: Tables, area: Warehouse) -> DataFrame:
    """Overwrite revenue by month, category and seller state for the date dimension's range, and return the total."""
    revenue_df = kpis.revenue_by_category(
        tables.fact_sales, tables.dim_date, tables.dim_product, tables.dim_seller
    )
    return area.replace("revenue_by_category", revenue_df).selectExpr(
        f"cast(sum(gmv) AS {MONEY_TOTAL}) AS revenue"
    )


def _write_weekday_hour_grid(tables: Tables, area: Warehouse) -> DataFrame:
    return insights.summarize_purchase_hours(
        area.replace(
            "weekday_hour_grid", insights.count_by_weekday_hour(tables.silver_orders)
        )
    )


def _write_delivery_map(tables: Tables, area: Warehouse) -> DataFrame:
    points_df = insights.aggregate_delivery_points(
        tables.order_outcomes, tables.dim_customer
    )
    area.replace("delivery_hexbin", insights.compute_delivery_hexbin(points_df))
    return insights.summarize_delivery_time(points_df)


def _write_delay_score_share(tables: Tables, area: Warehouse) -> DataFrame:
    return insights.compute_bad_review_shares(
        area.replace(
            "delay_score_share",
            insights.compute_score_shares_by_delay(tables.order_outcomes),
        )
    )


def _write_seller_concentration(tables: Tables, area: Warehouse) -> DataFrame:
    ranked_sellers_df = insights.rank_sellers(
        kpis.compute_seller_gmv(tables.fact_sales, tables.dim_seller)
    )
    area.replace(
        "seller_lorenz_curve", insights.compute_lorenz_curve(ranked_sellers_df)
    )
    return area.replace(
        "seller_concentration", insights.compute_seller_concentration(ranked_sellers_df)
    ).select("sellers")


def _write_category_correlation(tables: Tables, area: Warehouse) -> DataFrame:
    categories_df = insights.aggregate_large_categories(
        tables.fact_sales, tables.order_outcomes, tables.dim_product
    )
    area.replace("category_quality", insights.compute_category_quality(categories_df))
    return area.replace(
        "category_correlation", insights.compute_category_correlation(categories_df)
    ).select("categories")
