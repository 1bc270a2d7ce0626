"""Score each order for the risk of a bad review as its delivery is reported."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderlake.ml.models import DEFAULT_THRESHOLD, Model
from orderlake.plans.silver import ORDERS, VERSION_COLUMN
from orderlake.plans.tables import Tables
from orderlake.session import Result, run_concurrently, materialize
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.inbox import LandingZone

# Key columns of the static tables that grow with order volume. Each batch looks up its rows by the first key.
LOOKUP_TABLE_KEYS = {
    "shipments": ["order_id", "seller_id"],
    "silver_order_payments": ["order_id", "payment_sequential"],
    "silver_customers": ["customer_id"],
}
DIMENSIONS = ("zip_coordinates", "dim_seller")


class DeliveryAlerts:
    """Maintains a table of delivered orders scored by ``model``, with an alert for scores at or above ``threshold``.

    Only orders are streamed; all other inputs come from the static ``tables``. An updated order is rescored.
    If it no longer qualifies, its score is retracted, but its version is kept so that a late-arriving older
    record cannot restore it.
    """

    def __init__(
        self,
        model: Model,
        tables: Tables,
        target: Warehouse,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        self.model = model
        self.threshold = threshold
        self.target = target
        self.tables = tables.staged(*DIMENSIONS)
        self.indexes = self._per_table(
            lambda name: KeyedTable.indexing(
                getattr(tables, name), LOOKUP_TABLE_KEYS[name]
            )
        )
        self.scores = KeyedTable(target.spark, target.path("scores"), ["order_id"])

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start or resume ingesting order files from ``landing_zone``."""
        return landing_zone.feed("orders", self.target, self.take_in)

    def read(self) -> DataFrame:
        """Return each delivered order's bad-review probability and alert flag."""
        return self.scores.read().filter("probability IS NOT NULL").drop(VERSION_COLUMN)

    def take_in(self, raw_orders: DataFrame) -> None:
        """Insert, update or retract the scores for one micro-batch of orders."""
        orders = materialize(ORDERS.versioned(raw_orders))
        scored = self.model.score(self._features(orders), "order_id")
        predictions = scored.withColumn("alert", col("probability") >= self.threshold)
        order_states = orders.select(
            "order_id", "delivered_ts", "delivery_delay_days", VERSION_COLUMN
        )
        self.scores.merge_newer(
            order_states.join(predictions, "order_id", "left"), VERSION_COLUMN
        )

    def _features(self, orders: DataFrame) -> DataFrame:
        """Build features with the batch plan, filtering the static tables to the rows for these orders."""
        filtered_tables = self._per_table(
            lambda name: self.indexes[name].find(
                orders.select(LOOKUP_TABLE_KEYS[name][0]).distinct()
            )
        )
        inputs = {
            "silver_orders": orders,
            **filtered_tables,
            **self.tables.named(*DIMENSIONS),
        }
        return Tables(self.tables.spark, self.tables.raw, inputs).delivery_features

    def _per_table(self, func: Callable[[str], Result]) -> dict[str, Result]:
        return dict(
            zip(
                LOOKUP_TABLE_KEYS,
                run_concurrently(self.target.spark, func, LOOKUP_TABLE_KEYS),
            )
        )
