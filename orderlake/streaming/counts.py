"""Incremental order counts that stay correct when an order is canceled or updated."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.joins import union_by_name
from orderlake.plans import features, gold
from orderlake.plans.silver import ORDERS, VERSION_COLUMN
from orderlake.session import materialize
from orderlake.sources.keyed_table import PREVIOUS_COLUMN, KeyedTable
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.inbox import LandingZone


class OrderCounts:
    """Maintains sums of ``measures`` grouped by ``keys``, using the latest version of each order.

    ``contributions_fn`` maps orders joined with their ``customers`` to at most one row per order; the first measure
    counts those rows. ``finalize_fn`` may add columns to the totals before they are written.

    A ledger stores each order's contribution, so a batch subtracts superseded values and adds new ones without
    a full recompute. Commit n of the totals corresponds to commit n of the ledger, which lets a run that failed
    between the two writes catch up, and makes replaying a batch idempotent.
    """

    def __init__(
        self,
        customers: DataFrame,
        target: Warehouse,
        keys: Sequence[str],
        measures: Sequence[str],
        contributions_fn: Callable[[DataFrame], DataFrame],
        finalize_fn: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ):
        self.target = target
        self.keys = list(keys)
        self.measures = list(measures)
        self.contributions = contributions_fn
        self.finish = finalize_fn
        self.customers = KeyedTable.indexing(customers, ["customer_id"])
        self.ledger = KeyedTable(
            target.spark,
            target.path("ledger"),
            ["order_id"],
            remembered=[*keys, *measures],
        )
        self.totals = KeyedTable(
            target.spark, target.path("totals"), keys, partitions=1
        )

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start or resume ingesting order files from ``landing_zone``."""
        return landing_zone.feed("orders", self.target, self.take_in)

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch, for groups with at least one contributing order."""
        return self.totals.read()

    def take_in(self, raw_orders: DataFrame) -> None:
        """Apply one micro-batch to the ledger and the totals."""
        orders = materialize(ORDERS.versioned(raw_orders))
        customer_orders = gold.customer_orders(
            orders, self.customers.find(orders.select("customer_id").distinct())
        )
        contributions = self.contributions(customer_orders).select(
            "order_id", *self.keys, *self.measures
        )
        self.ledger.merge_newer(
            orders.select("order_id", VERSION_COLUMN).join(
                contributions, "order_id", "left"
            ),
            VERSION_COLUMN,
        )
        for commit in range(
            self.totals.last_commit() + 1, self.ledger.last_commit() + 1
        ):
            self.totals.replace(self.finish(self._totals_after(commit)))

    def _totals_after(self, commit: int) -> DataFrame:
        columns = [*self.keys, *self.measures]
        changes = self.ledger.changes(commit)
        retractions = changes.select(f"{PREVIOUS_COLUMN}.*").withColumns(
            {name: -col(name) for name in self.measures}
        )
        inputs = [changes, retractions, self.totals.read()] if commit > 1 else [changes]
        grouped = union_by_name(df.select(*columns) for df in inputs).groupBy(
            *self.keys
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in self.measures)).filter(
            col(self.measures[0]) > 0
        )


def daily_orders(customers: DataFrame, target: Warehouse) -> OrderCounts:
    """Build an aggregation that counts sales to known ``customers`` by purchase date."""

    def select_sales(orders: DataFrame) -> DataFrame:
        return orders.filter(f"{gold.IS_SALE} AND date_key IS NOT NULL").withColumn(
            "orders", lit(1)
        )

    return OrderCounts(customers, target, ["date_key"], ["orders"], select_sales)


def state_lateness(customers: DataFrame, target: Warehouse) -> OrderCounts:
    """Build an aggregation of total and late deliveries by state and day, with rolling counts for the prior 30 days."""
    keys = ["state", "day"]
    measures = ["delivered_n", "late_n"]
    return OrderCounts(
        customers,
        target,
        keys,
        measures,
        features.state_deliveries,
        features.with_recent_deliveries,
    )
