from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from orderlake.jobs.merges import SilverStore
from orderlake.jobs.training import fit_boosting
from orderlake.plans import features, silver
from orderlake.sources.raw import SOURCE_COLUMNS
from orderlake.streaming import counts, layers
from orderlake.streaming.alerts import DeliveryAlerts
from orderlake.streaming.inbox import LandingZone
from tests.support.exports import SECOND_LOAD, export, build_marketplace_tables
from tests.support.frames import assert_same_frames, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(str(tmp_path / "inbox"), files_per_batch=1)


def ingest_batches(inbox, start_stream, *batches):
    """Write one file per batch to the landing zone, then run the stream until it processes them all and stops."""
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(inbox.path)
    start_stream(inbox).awaitTermination()


def ingest_out_of_order(inbox, start_stream, raw_df):
    """Ingest three hash-split batches regardless of load order, restarting the stream before the last."""
    first_df, second_df, third_df = (
        raw_df.filter(f"pmod(hash(*), 3) = {bucket}") for bucket in range(3)
    )
    ingest_batches(inbox, start_stream, first_df, second_df)
    ingest_batches(inbox, start_stream, third_df)


def test_bronze_ingests_every_row_exactly_once(small_sample, inbox, warehouse):
    raw_df = small_sample.raw("order_items")
    columns = SOURCE_COLUMNS["order_items"]
    ingest_out_of_order(
        inbox,
        lambda inbox: layers.stream_bronze(inbox, "order_items", warehouse),
        raw_df,
    )
    bronze_df = warehouse.read("order_items").dropna(
        subset=["_ingest_ts", "_source_file"]
    )
    assert collect_sorted_rows(bronze_df, *columns) == collect_sorted_rows(
        raw_df, *columns
    )
    assert bronze_df.select("_source_file").distinct().count() == 3


def test_streamed_silver_orders_match_batch_build(small_sample, inbox, warehouse):
    raw_df = small_sample.raw("orders")
    ingest_out_of_order(
        inbox,
        lambda inbox: layers.stream_silver(inbox, silver.ORDERS, warehouse),
        raw_df,
    )
    assert_same_frames(
        SilverStore(warehouse, silver.ORDERS).read(), small_sample.silver_orders
    )


def test_streamed_state_lateness_counts_match_batch_build(
    small_sample, inbox, warehouse
):
    lateness_counts = counts.state_lateness(small_sample.silver_customers, warehouse)
    ingest_out_of_order(inbox, lateness_counts.start, small_sample.raw("orders"))
    late_rates_df = features.compute_state_late_rates(
        small_sample.customer_orders, features.late_prior(small_sample.silver_orders)
    )
    assert_same_frames(
        lateness_counts.read(), late_rates_df.drop("state_late_rate_30d")
    )


def test_daily_counts_reflect_updated_and_canceled_orders(spark, inbox, warehouse):
    daily_counts = counts.daily_orders(
        build_marketplace_tables(spark).silver_customers, warehouse
    )
    original_df = export(spark, "orders", {}, {"order_id": "o2"})
    date_update = {"order_purchase_timestamp": "2017-06-05", "load_ts": SECOND_LOAD}
    cancellation = {
        "order_id": "o2",
        "order_status": "canceled",
        "load_ts": SECOND_LOAD,
    }
    ingest_batches(inbox, daily_counts.start, original_df)
    assert collect_sorted_rows(daily_counts.read()) == [(date(2017, 6, 1), 2)]
    ingest_batches(
        inbox,
        daily_counts.start,
        export(spark, "orders", date_update, cancellation),
        original_df,
    )
    assert collect_sorted_rows(daily_counts.read()) == [(date(2017, 6, 5), 1)]


def test_partially_processed_batch_is_counted_once_after_restart(
    spark, inbox, warehouse
):
    customers_df = build_marketplace_tables(spark).silver_customers
    failing_job = counts.daily_orders(customers_df, warehouse)
    with patch.object(
        failing_job.totals, "replace", side_effect=OSError("gone")
    ), pytest.raises(Exception, match="gone"):
        ingest_batches(inbox, failing_job.start, export(spark, "orders", {}))

    restarted_job = counts.daily_orders(customers_df, warehouse)
    ingest_batches(inbox, restarted_job.start)
    assert collect_sorted_rows(restarted_job.read()) == [(date(2017, 6, 1), 1)]


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, tmp_path, warehouse
):
    inbox = LandingZone(str(tmp_path / "inbox"), interval="100 milliseconds")
    export(spark, "sellers", {}).write.parquet(inbox.path)
    stream = layers.stream_bronze(inbox, "sellers", warehouse)
    try:
        stream.processAllAvailable()
        export(spark, "sellers", {"seller_id": "s2"}).write.mode("append").parquet(
            inbox.path
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(warehouse.read("sellers"), "seller_id") == [
        ("s1",),
        ("s2",),
    ]
