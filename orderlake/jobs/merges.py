"""Incrementally merge a batch of raw rows into stored tables instead of rebuilding them.

Merges are idempotent: batches may arrive out of order or more than once, and an interrupted merge can be retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlake.operators.joins import union_by_name
from orderlake.plans import gold, silver
from orderlake.plans.silver import VERSION_COLUMN, Entity
from orderlake.session import run_concurrently, configure_session, materialize
from orderlake.sources.keyed_table import CHANGE_COLUMN, KeyedTable
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.raw import get_raw_schema
from orderlake.sources.warehouse import Warehouse

ORDER_FACT_SOURCES = (
    silver.ORDERS,
    silver.CUSTOMERS,
    silver.ITEMS,
    silver.PAYMENTS,
    silver.REVIEW_SCORES,
)
# Source columns that the order fact does not use.
FACT_EXCLUDED_COLUMNS = (
    "approved_ts",
    "estimated_delivery_ts",
    "zip_prefix",
    "city",
    "state",
    "product_id",
    "shipping_limit_ts",
)
# Columns whose previous values are needed to retract an order from the monthly KPIs.
KPI_INPUTS = (
    "customer_unique_id",
    "date_key",
    "order_status",
    "order_value",
    "is_late",
    "review_score",
)


class SilverStore:
    """A stored silver table. Each row carries its version, so a merge never needs earlier batches."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self.entity = entity
        self.table = KeyedTable(
            configure_session(warehouse.spark),
            warehouse.path(entity.source),
            entity.keys,
            in_place=True,
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the batch's valid rows, inserting new keys and replacing stored rows that have an older version."""
        self.table.merge_newer(self.entity.versioned(batch_df), VERSION_COLUMN)

    def read(
        self, ids_df: DataFrame | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``ids_df``, which must be distinct.

        Columns in ``without`` are pruned on read, so they are never shuffled.
        """
        columns = [
            name
            for name in self.table.columns()
            if name not in (VERSION_COLUMN, *without)
        ]
        return (
            self.table.read(columns=columns)
            if ids_df is None
            else self.table.find(ids_df, columns)
        )

    def read_with_load_date(self) -> DataFrame:
        """Read the table with a ``load_date`` column. Only available for entities versioned by load time."""
        if self.entity.recency:
            raise ValueError(
                f"The rows of {self.entity.source} do not go by load time, so it is not stored."
            )
        return (
            self.table.read()
            .selectExpr("*", f"date({VERSION_COLUMN}.load_ts) AS load_date")
            .drop(VERSION_COLUMN)
        )


class OrderFactStore:
    """The stored order fact table and the five silver tables it is recomputed from."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.sources = {
            entity.source: SilverStore(warehouse.area("sources"), entity)
            for entity in ORDER_FACT_SOURCES
        }
        create_keyed_table = partial(KeyedTable, self.spark, in_place=True)
        self.table = create_keyed_table(
            warehouse.path("fact_orders"), ["order_id"], remembered=KPI_INPUTS
        )
        # Index of every customer-order pair ever seen, used to look up a changed customer's orders without a scan.
        self.customer_orders = create_keyed_table(
            warehouse.path("customer_orders"), ["customer_id", "order_id"]
        )

    def merge(self, batch: Mapping[str, DataFrame]) -> None:
        """Merge a batch of raw rows, keyed by source, and insert, update or delete the affected orders.

        Affected orders are derived from the batch itself, not from the resulting source changes. If a merge fails
        after updating the sources, a retry therefore still updates the fact table.
        """
        if self.table.last_commit():
            self._merge_sources(batch)
            affected_ids_df = materialize(self._touched_orders(batch))
            self.table.merge_recomputed(
                affected_ids_df, self._recompute(affected_ids_df)
            )
        else:
            empty_batch = {
                source: create_local_dataframe(
                    self.spark, [], get_raw_schema(source).toDDL()
                )
                for source in self.sources
            }
            self._merge_sources({**empty_batch, **batch})
            fact_df = self._recompute(None)
            self.table.merge_recomputed(fact_df.select("order_id"), fact_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def last_changes(self) -> DataFrame:
        """Return the orders changed by the last merge. ``change`` is ``inserted``, ``updated`` or ``deleted``."""
        return self.table.changes(self.table.last_commit()).selectExpr(
            "order_id", f"{CHANGE_COLUMN} AS change"
        )

    def read_with_change(self) -> DataFrame:
        """Read the fact table with the last merge's ``change``: ``unchanged``, ``updated`` or ``inserted``."""
        return (
            self.read()
            .join(self.last_changes(), "order_id", "left")
            .fillna("unchanged", "change")
        )

    def _merge_sources(self, batch: Mapping[str, DataFrame]) -> None:
        merge_tasks = [
            partial(self.sources[source].merge, df) for source, df in batch.items()
        ]
        if "orders" in batch:
            customer_orders_df = (
                batch["orders"].select(*self.customer_orders.keys).dropna().distinct()
            )
            merge_tasks.append(
                partial(
                    self.customer_orders.merge_newer,
                    customer_orders_df.withColumn(VERSION_COLUMN, lit(1)),
                    VERSION_COLUMN,
                )
            )
        run_concurrently(self.spark, lambda task: task(), merge_tasks)

    def _touched_orders(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        order_dfs = [df for source, df in batch.items() if source != "customers"]
        if "customers" in batch:
            order_dfs.append(
                self.customer_orders.find(
                    batch["customers"].select("customer_id").distinct()
                )
            )
        return union_by_name(df.select("order_id") for df in order_dfs).distinct()

    def _recompute(self, order_ids_df: DataFrame | None) -> DataFrame:
        order_sources = ("orders", "order_items", "order_payments", "order_reviews")
        orders_df, *child_dfs = run_concurrently(
            self.spark,
            lambda source: self.sources[source].read(
                order_ids_df, FACT_EXCLUDED_COLUMNS
            ),
            order_sources,
        )
        orders_df = orders_df if order_ids_df is None else materialize(orders_df)
        customer_ids_df = (
            None if order_ids_df is None else orders_df.select("customer_id").distinct()
        )
        details_df = gold.order_details(
            orders_df,
            self.sources["customers"].read(customer_ids_df, FACT_EXCLUDED_COLUMNS),
            *child_dfs,
        )
        return details_df.select(*gold.FACT_ORDERS_COLUMNS)
