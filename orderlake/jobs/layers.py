"""Build the silver and gold layers."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from orderlake.functions.measures import MONEY_TOTAL
from orderlake.jobs.bronze import open_bronze
from orderlake.operators.joins import union_by_name
from orderlake.plans import gold, silver
from orderlake.plans.periods import Periods
from orderlake.plans.tables import Tables
from orderlake.sources.files import write_text
from orderlake.sources.warehouse import Warehouse

# Maps each silver table to its raw source and the validity predicate for the source rows.
SILVER_TABLES = {
    "silver_orders": ("orders", silver.ORDERS.is_valid),
    "silver_customers": ("customers", silver.CUSTOMERS.is_valid),
    "silver_sellers": ("sellers", silver.SELLERS.is_valid),
    "silver_order_items": ("order_items", silver.ITEMS.is_valid),
    "silver_order_payments": ("order_payments", silver.PAYMENTS.is_valid),
    "silver_order_reviews": ("order_reviews", silver.REVIEWS.is_valid),
    "silver_products": ("products", silver.PRODUCTS.is_valid),
    "silver_geolocation": ("geolocation", silver.is_valid_reading),
}

DIMENSIONS = ("dim_date", "dim_customer", "dim_seller", "dim_product")
# Maps each fact and KPI table to its monetary column.
FACTS = {
    "fact_sales": "total_value",
    "fact_orders": "order_value",
    "fact_payments": "payment_value",
}
KPIS = {"kpi_monthly": "gmv", "kpi_sellers": "gmv"}
GOLD_TABLES = (*DIMENSIONS, *FACTS, *KPIS)
KEYS_FILE = "keys.json"
# Subdirectory of the gold area for intermediate results shared by several gold tables.
STAGING = "staging"


def build_silver(tables: Tables, warehouse: Warehouse) -> Tables:
    """Overwrite the eight silver tables. Orders retain ``carrier_ts`` so downstream jobs need not read bronze."""
    tables = tables.bucketed()
    return tables.using(silver_orders=tables.tracked_orders).written(
        warehouse.area("silver"), *SILVER_TABLES
    )


def silver_accounts(tables: Tables) -> DataFrame:
    """Return the input, rejected, merged and output row counts for each silver table.

    Rows are counted in a separate scan because write-time counters could double-count retried tasks.
    """
    count_dfs = []
    for name, (source, is_valid) in SILVER_TABLES.items():
        table_name = lit(name).alias("table_name")
        valid_count = count_if(is_valid()).alias("rows_valid")
        count_dfs.append(
            tables.raw(source).select(
                table_name, count("*").alias("rows_in"), valid_count
            )
        )
        count_dfs.append(
            getattr(tables, name).select(table_name, count("*").alias("rows_out"))
        )
    grouped_counts = union_by_name(count_dfs).groupBy("table_name")
    return grouped_counts.agg(
        expr("sum(rows_in) AS rows_in"),
        expr("sum(rows_in) - sum(rows_valid) AS rows_rejected"),
        expr("sum(rows_valid) - sum(rows_out) AS rows_merged"),
        expr("sum(rows_out) AS rows_out"),
    )


def build_gold(tables: Tables, warehouse: Warehouse) -> Tables:
    """Overwrite the dimensions and the order fact, then their dependent tables, and write the key metadata.

    Key constraints are informational, for tools and the key audit; violations do not drop rows. If the silver layer
    is bucketed, customers are first co-bucketed with their orders so that no fact table needs a shuffle.
    """
    area = warehouse.area("gold")
    if tables.buckets:
        tables = tables.written(area.area(STAGING), "order_buyers")
    gold_tables = tables.written(area, *DIMENSIONS, "fact_orders").written(
        area, "fact_sales", "fact_payments", *KPIS
    )
    write_text(
        area.spark,
        area.path(KEYS_FILE),
        json.dumps([asdict(key) for key in gold.KEYS], indent=2),
    )
    return gold_tables


def gold_totals(tables: Tables) -> DataFrame:
    """Return each gold table's row count and the sum of its monetary column, if it has one."""
    amount_columns = {**FACTS, **KPIS}
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"cast(sum({amount_columns.get(name, 'NULL')}) AS {MONEY_TOTAL}) AS amount",
        )
        for name, df in tables.named(*GOLD_TABLES).items()
    )


def open_silver(warehouse: Warehouse, periods: Periods = Periods()) -> Tables:
    """Return ``Tables`` backed by the stored silver layer."""
    area = warehouse.area("silver")
    tables = (
        open_bronze(warehouse).during(periods).using(**area.read_all(SILVER_TABLES))
    )
    return (
        tables.bucketed(buckets.number)
        if (buckets := area.buckets("silver_orders"))
        else tables
    )


def open_gold(warehouse: Warehouse, periods: Periods = Periods()) -> Tables:
    """Return ``Tables`` backed by the stored silver and gold layers."""
    return open_silver(warehouse, periods).using(
        **warehouse.area("gold").read_all(GOLD_TABLES)
    )
