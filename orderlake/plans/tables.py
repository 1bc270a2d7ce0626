"""Table dependency graph: the single place where the layers are wired together."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.operators.joins import Join, attach, repartition_by_key, lookup
from orderlake.plans import features, gold, kpis, silver
from orderlake.plans.periods import Periods
from orderlake.session import run_concurrently, configure_session
from orderlake.sources.buckets import BucketSpec, choose_bucket_count
from orderlake.sources.raw import LOAD_TIME_COLUMN, read_raw
from orderlake.sources.warehouse import Warehouse

# Tables that grow over time and are queried by date.
PARTITIONED_BY_MONTH = (
    "fact_sales",
    "fact_orders",
    "fact_payments",
    "features_base",
    "features_extended",
)
# Sources keyed by order, and the tables that can share the same bucketing on order_id.
ORDER_SOURCES = ("orders", "order_items", "order_payments", "order_reviews")
BUCKETED_BY_ORDER = (*(f"silver_{source}" for source in ORDER_SOURCES), "order_buyers")
DATE_DEPENDENT_TABLES = (
    "dim_date",
    "seller_histories",
    "delivery_histories",
    "state_rates",
    "features_extended",
)
# Silver tables that reuse a single shuffle of their raw rows across all snapshots.
SHARED_BY_SNAPSHOTS = {
    "silver_orders": silver.ORDERS,
    "silver_customers": silver.CUSTOMERS,
    "silver_order_items": silver.ITEMS,
    "silver_order_payments": silver.PAYMENTS,
}


class Tables:
    """Exposes every table, from the silver layer to the feature tables, as an attribute.

    Each table is a lazy plan over the raw sources unless overridden in ``stored``, in which case downstream tables
    read the stored version. Ad-hoc queries, layered jobs, merges and streams therefore share one definition.
    ``buckets`` is the bucket count set by :meth:`bucketed`, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_reader: Callable[[str], DataFrame],
        stored: Mapping[str, DataFrame] | None = None,
        periods: Periods = Periods(),
        buckets: int | None = None,
    ):
        self.spark = configure_session(spark)
        self.raw = cache(raw_reader)
        self.periods = periods
        self.buckets = buckets
        self.stored = dict(stored or {})
        if unknown_tables := [
            name for name in self.stored if not hasattr(Tables, name)
        ]:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
        # Instance attributes shadow the cached properties of the same name.
        vars(self).update(self.stored)

    @classmethod
    def from_parquet(cls, spark: SparkSession, raw_dir: str) -> Tables:
        """Create an instance backed by the ``raw_<source>.parquet`` exports in ``raw_dir``."""
        return cls(spark, partial(read_raw, spark, raw_dir))

    def named(self, *names: str) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in names}

    def using(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark,
            self.raw,
            {**self.stored, **overrides},
            self.periods,
            self.buckets,
        )

    def during(self, periods: Periods) -> Tables:
        """Return a copy for ``periods``, invalidating stored date-dependent tables if the periods changed."""
        stale_names = () if periods == self.periods else DATE_DEPENDENT_TABLES
        reusable_tables = {
            name: self.stored[name] for name in self.stored.keys() - stale_names
        }
        return Tables(self.spark, self.raw, reusable_tables, periods, self.buckets)

    def bucketed(self, num_buckets: int | None = None) -> Tables:
        """Return a copy that cleans and stores the order tables in ``num_buckets`` buckets on ``order_id``.

        Joins and aggregations by order then need no shuffle, and all rows for an order are sorted in a single task.
        By default the bucket count scales with the largest source so those sorts fit in memory.
        """
        if num_buckets is None:
            max_row_count = max(
                run_concurrently(
                    self.spark, lambda source: self.raw(source).count(), ORDER_SOURCES
                )
            )
            num_buckets = choose_bucket_count(
                max_row_count, self.spark.sparkContext.defaultParallelism
            )
        return Tables(self.spark, self.raw, self.stored, self.periods, num_buckets)

    def written(self, target: Warehouse, *names: str) -> Tables:
        """Overwrite the named tables in ``target`` concurrently and return a copy that reads them from there."""
        return self._written(target, names, PARTITIONED_BY_MONTH)

    def staged(self, *names: str) -> Tables:
        """Materialize the named tables in scratch space for reuse across jobs, skipping any already stored."""
        return self._written(
            Warehouse.scratch(self.spark),
            [name for name in names if name not in self.stored],
            (),
        )

    def ready_for_features(self) -> Tables:
        """Stage the zip coordinates so Spark knows their size and can broadcast them instead of shuffling orders."""
        return (
            self
            if self.stored.keys() & {"features_base", "silver_geolocation"}
            else self.staged("zip_coordinates")
        )

    def ready_for_history(self) -> Tables:
        """Stage the zip coordinates and the tables that the seller histories read more than once."""
        score_tables = (
            () if "silver_order_reviews" in self.stored else ("review_scores",)
        )
        return self.staged(*score_tables, "zip_coordinates").staged(
            "order_records", "dim_seller"
        )

    def ready_for_extension(self) -> Tables:
        """Stage the history inputs, the small state rates table, and deliveries, which feed base and history features."""
        return self.ready_for_history().staged("deliveries", "state_rates")

    def loaded_before(self, cutoff: date) -> Tables:
        """Return a point-in-time snapshot built only from rows loaded before ``cutoff``."""
        return Tables(
            self.spark,
            lambda source: self.raw(source).filter(col(LOAD_TIME_COLUMN) < cutoff),
            periods=self.periods,
        )

    def snapshots(self, cutoffs: Sequence[date]) -> list[Tables]:
        """Return a :meth:`loaded_before` snapshot for each cutoff date, followed by the current tables.

        Each snapshot is cleaned independently, but snapshots in the same query plan reuse the shuffle.
        """

        def build_silver_tables(cutoff: date | None) -> dict[str, DataFrame]:
            return {
                name: entity.gathered(self.raw(entity.source), before=cutoff)
                for name, entity in SHARED_BY_SNAPSHOTS.items()
            }

        past_snapshots = [
            self.loaded_before(cutoff).using(**build_silver_tables(cutoff))
            for cutoff in cutoffs
        ]
        return [
            *past_snapshots,
            self.using(**(build_silver_tables(None) | self.stored)),
        ]

    def _written(
        self,
        target: Warehouse,
        names: Sequence[str],
        partitioned_by_month: Sequence[str],
    ) -> Tables:
        def write_table(name: str) -> DataFrame:
            df = getattr(self, name)
            bucket_spec = (
                BucketSpec(self.buckets, "order_id")
                if self.buckets and name in BUCKETED_BY_ORDER
                else None
            )
            # Stored versions are immutable, so their file paths identify their contents.
            inputs = [*df.inputFiles(), str(bucket_spec)] if target.run else ()
            return target.replace(
                name, df, name in partitioned_by_month, bucket_spec, inputs
            )

        return self.using(
            **dict(zip(names, run_concurrently(self.spark, write_table, names)))
        )

    def _cleaned_by_order(self, entity: silver.Entity) -> DataFrame:
        raw_df = self.raw(entity.source)
        return (
            entity.gathered(raw_df, partitions=self.buckets)
            if self.buckets
            else entity.clean(raw_df)
        )

    @property
    def _buyers(self) -> DataFrame:
        """The customer table that is cheapest to join to orders."""
        return (
            self.order_buyers
            if "order_buyers" in self.stored
            else self.silver_customers
        )

    @property
    def _join_by_order(self) -> Join:
        return attach if "order_buyers" in self.stored else lookup

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self._cleaned_by_order(silver.ORDERS)

    @cached_property
    def tracked_orders(self) -> DataFrame:
        """Silver orders with the carrier handoff timestamp."""
        if (
            "silver_orders" in self.stored
            and "carrier_ts" in self.silver_orders.columns
        ):
            return self.silver_orders
        tracked_orders = self._cleaned_by_order(silver.TRACKED_ORDERS)
        if "silver_orders" in self.stored:
            return attach(
                self.silver_orders,
                tracked_orders.select("order_id", "carrier_ts"),
                "order_id",
            )
        return tracked_orders

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.CUSTOMERS.clean(self.raw("customers"))

    @cached_property
    def silver_sellers(self) -> DataFrame:
        return silver.SELLERS.clean(self.raw("sellers"))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return self._cleaned_by_order(silver.ITEMS)

    @cached_property
    def silver_order_payments(self) -> DataFrame:
        return self._cleaned_by_order(silver.PAYMENTS)

    @cached_property
    def silver_order_reviews(self) -> DataFrame:
        return self._cleaned_by_order(silver.REVIEWS)

    @cached_property
    def review_scores(self) -> DataFrame:
        """Silver reviews without the text columns."""
        if "silver_order_reviews" in self.stored:
            return self.silver_order_reviews.select(
                "order_id", "review_score", "answered_ts"
            )
        return silver.REVIEW_SCORES.clean(self.raw("order_reviews"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.build_products(
            self.raw("products"), self.raw("category_translation")
        )

    @cached_property
    def silver_geolocation(self) -> DataFrame:
        return silver.build_geolocation(self.raw("geolocation"))

    @cached_property
    def zip_coordinates(self) -> DataFrame:
        """Silver geolocation without the city and state columns."""
        if "silver_geolocation" in self.stored:
            return self.silver_geolocation.select(
                "zip_prefix", *silver.COORDINATE_COLUMNS
            )
        return silver.zip_coordinates(self.raw("geolocation"))

    @cached_property
    def order_buyers(self) -> DataFrame:
        """The customer for each order, partitioned by ``order_id``."""
        return repartition_by_key(
            gold.order_buyers(self.silver_orders, self.silver_customers),
            "order_id",
            self.buckets,
        )

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Order fact rows with at least the order and customer columns."""
        if self.stored.keys() & {"reviewed_orders", "order_details"}:
            return self.reviewed_orders
        return gold.customer_orders(self.silver_orders, self._buyers)

    @cached_property
    def reviewed_orders(self) -> DataFrame:
        """Order fact rows with at least the order, customer and review columns."""
        if "order_details" in self.stored:
            return self.order_details
        return gold.customer_orders(
            gold.with_review(self.silver_orders, self.review_scores), self._buyers
        )

    @cached_property
    def order_details(self) -> DataFrame:
        """Order fact rows with the order, customer, review, basket and payment columns."""
        items = self.silver_order_items
        payments = self.silver_order_payments
        return gold.order_details(
            self.silver_orders, self._buyers, items, payments, self.review_scores
        )

    @cached_property
    def _order_headers(self) -> DataFrame:
        """The cheapest source of each order's customer, date and status for the item and payment facts."""
        if "order_buyers" in self.stored:
            return self.customer_orders
        return (
            self.fact_orders if "fact_orders" in self.stored else self.customer_orders
        )

    @cached_property
    def order_outcomes(self) -> DataFrame:
        """Order fact rows for reports that need delivery and review columns but no basket or payment columns."""
        return (
            self.fact_orders if "fact_orders" in self.stored else self.reviewed_orders
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.periods.calendar)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customer_orders, self.zip_coordinates)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return gold.dim_seller(self.silver_sellers, self.zip_coordinates)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver_order_items, self._order_headers, self._join_by_order
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.order_details.select(*gold.FACT_ORDERS_COLUMNS)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return gold.fact_payments(
            self.silver_order_payments, self._order_headers, self._join_by_order
        )

    @cached_property
    def kpi_monthly(self) -> DataFrame:
        return kpis.compute_monthly_kpis(self.fact_orders)

    @cached_property
    def kpi_sellers(self) -> DataFrame:
        orders = (
            self.reviewed_orders if "order_buyers" in self.stored else self.fact_orders
        )
        return kpis.compute_item_weighted_seller_kpis(
            self.silver_order_items, orders, self.silver_sellers, self._join_by_order
        )

    @cached_property
    def shipments(self) -> DataFrame:
        """Shipments partitioned by ``order_id``. Products are joined first so items are repartitioned only once."""
        if "silver_order_items" in self.stored:
            items = repartition_by_key(
                features.with_category(self.silver_order_items, self.dim_product),
                "order_id",
                self.buckets,
            )
        else:
            raw_items = features.with_category(
                self.raw("order_items"), self.dim_product
            )
            items = silver.ITEMS.gathered(raw_items, carried=["category"])
        return features.shipments(items)

    @cached_property
    def order_records(self) -> DataFrame:
        if (payments := self.stored.get("silver_order_payments")) is None:
            payments = silver.PAYMENTS.gathered(self.raw("order_payments"))
        return features.order_records(
            self.tracked_orders,
            self._buyers,
            self.shipments,
            payments,
            self.review_scores,
        )

    @cached_property
    def journeys(self) -> DataFrame:
        return features.journeys(self.order_records)

    @cached_property
    def deliveries(self) -> DataFrame:
        return features.deliveries(self.journeys, self.dim_seller)

    @cached_property
    def delivery_features(self) -> DataFrame:
        return features.delivery_features(self.deliveries, self.zip_coordinates)

    @cached_property
    def features_base(self) -> DataFrame:
        return self.delivery_features.filter("label IS NOT NULL")

    @property
    def prior_bad(self) -> Column:
        return features.bad_review_prior(self.review_scores, self.periods.cutoff)

    @property
    def prior_late(self) -> Column:
        return features.late_prior(self.journeys, self.periods.cutoff)

    @cached_property
    def seller_histories(self) -> DataFrame:
        """All deliveries, reviewed or not, with seller history features."""
        events = features.build_seller_events(self.journeys)
        return features.delivery_histories(
            self.deliveries, events, self.prior_bad, self.prior_late
        )

    @cached_property
    def delivery_histories(self) -> DataFrame:
        return self.seller_histories.filter("is_reviewed")

    @cached_property
    def state_rates(self) -> DataFrame:
        return features.compute_state_late_rates(self.journeys, self.prior_late)

    @cached_property
    def features_extended(self) -> DataFrame:
        histories = self.delivery_histories
        return features.build_extended_features(
            self.features_base, histories, self.state_rates, self.dim_product
        )

    @cached_property
    def unreviewed_features(self) -> DataFrame:
        """Base and seller history features for deliveries that have no review yet."""
        histories = self.seller_histories.filter("NOT is_reviewed")
        return attach(
            self.delivery_features.filter("label IS NULL"), histories, "order_id"
        )
