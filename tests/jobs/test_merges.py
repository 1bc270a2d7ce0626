from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from orderlake.jobs.kpi_merges import MonthlyKpiStore
from orderlake.jobs.merges import OrderFactStore, SilverStore
from orderlake.plans import silver
from orderlake.plans.periods import Periods
from orderlake.sources.raw import LOAD_TIME_COLUMN
from tests.support.exports import SECOND_LOAD, THIRD_LOAD, export
from tests.support.frames import (
    assert_same_frames,
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    collect_sorted_rows,
)


def test_out_of_order_and_replayed_batches_match_full_build(small_sample, warehouse):
    raw_df = small_sample.raw("order_items")
    store = SilverStore(warehouse, silver.ITEMS)
    for batch_id in (2, 0, 1, 2):
        store.merge(raw_df.filter(f"pmod(hash(*), 3) = {batch_id}"))
    assert_same_frames(store.read(), small_sample.silver_order_items)
    assert store.table.changes(4).count() == 0


def test_incremental_order_fact_matches_full_build_and_reports_change_type(
    small_sample, warehouse
):
    store = OrderFactStore(warehouse)
    for batch_filter in (
        col(LOAD_TIME_COLUMN) < Periods.cutoff,
        col(LOAD_TIME_COLUMN) >= Periods.cutoff,
    ):
        store.merge(
            {
                source: small_sample.raw(source).filter(batch_filter)
                for source in store.sources
            }
        )
    previous_rows = {
        row[0]: row
        for row in collect_sorted_rows(
            small_sample.loaded_before(Periods.cutoff).fact_orders
        )
    }

    def get_change_type(row):
        if row[0] not in previous_rows:
            return "inserted"
        return "unchanged" if previous_rows[row[0]] == row else "updated"

    expected = [
        (*row, get_change_type(row))
        for row in collect_sorted_rows(small_sample.fact_orders)
    ]
    assert_same_rows(collect_sorted_rows(store.read_with_change()), expected)

    kpi_store = MonthlyKpiStore(store, warehouse)
    kpi_store.catch_up()
    previous_rows = {
        row[0]: row
        for row in collect_sorted_rows(
            small_sample.loaded_before(Periods.cutoff).kpi_monthly
        )
    }
    assert_same_frames(kpi_store.read(), small_sample.kpi_monthly)
    assert collect_sorted_rows(kpi_store.read_with_change()) == [
        (*row, get_change_type(row))
        for row in collect_sorted_rows(small_sample.kpi_monthly)
    ]


@pytest.fixture
def store(spark, warehouse):
    """Return an order fact store with two orders, plus an item whose order has not been loaded yet."""
    store = OrderFactStore(warehouse)
    overrides = {
        "orders": [{}, {"order_id": "o2"}],
        "order_items": [{}, {"order_id": "late"}],
    }
    store.merge(
        {
            source: export(spark, source, *overrides.get(source, [{}]))
            for source in store.sources
        }
    )
    return store


def test_order_fact_applies_customer_updates_and_joins_early_arriving_items(
    spark, store
):
    store.merge(
        {
            "customers": export(
                spark,
                "customers",
                {"customer_unique_id": "person2", "load_ts": SECOND_LOAD},
            )
        }
    )
    orphaned_order = {
        "order_id": "o2",
        "customer_id": "unknown",
        "load_ts": SECOND_LOAD,
    }
    store.merge(
        {"orders": export(spark, "orders", orphaned_order, {"order_id": "late"})}
    )
    expected = [("late", "person2", 1), ("o1", "person2", 1)]
    assert (
        collect_sorted_rows(store.read(), "order_id", "customer_unique_id", "items_qty")
        == expected
    )


def test_retry_updates_fact_when_sources_were_already_merged(spark, store, warehouse):
    updated_items_df = export(
        spark, "order_items", {"price": "40", "load_ts": SECOND_LOAD}
    )
    store.sources["order_items"].merge(updated_items_df)
    OrderFactStore(warehouse).merge({"order_items": updated_items_df})
    assert collect_sorted_rows(store.read(), "order_id", "order_value") == [
        ("o1", 50),
        ("o2", None),
    ]


def test_monthly_kpis_keep_customers_with_remaining_orders_and_update_idempotently(
    spark, store, warehouse
):
    kpi_store = MonthlyKpiStore(store, warehouse)
    june = date(2017, 6, 1)
    july = date(2017, 7, 1)
    kpi_store.catch_up()
    store.merge(
        {
            "orders": export(
                spark,
                "orders",
                {"order_purchase_timestamp": "2017-07-03", "load_ts": SECOND_LOAD},
            )
        }
    )
    with patch.object(
        kpi_store.months, "merge_recomputed", side_effect=OSError
    ), pytest.raises(OSError):
        kpi_store.catch_up()
    kpi_store.catch_up()
    kpi_store.catch_up()
    columns = ("month", "orders", "customers", "gmv", "change")
    assert collect_sorted_rows(kpi_store.read_with_change(), *columns) == [
        (june, 1, 1, None, "updated"),
        (july, 1, 1, 100, "inserted"),
    ]

    store.merge(
        {
            "orders": export(
                spark,
                "orders",
                {"order_id": "o2", "customer_id": "gone", "load_ts": THIRD_LOAD},
            )
        }
    )
    kpi_store.catch_up()
    assert collect_sorted_rows(kpi_store.read_with_change(), *columns) == [
        (july, 1, 1, 100, "unchanged")
    ]


def test_read_with_load_date_raises_for_reviews(warehouse):
    with pytest.raises(ValueError, match="order_reviews do not go by load time"):
        SilverStore(warehouse, silver.REVIEWS).read_with_load_date()


def test_reading_current_rows_prunes_version_and_excluded_columns(
    spark, warehouse, capsys
):
    store = SilverStore(warehouse, silver.ITEMS)
    for overrides in ({}, {"price": "7.00", LOAD_TIME_COLUMN: SECOND_LOAD}):
        store.merge(export(spark, "order_items", overrides))
    current_df = store.read(
        export(spark, "order_items", {}).select("order_id"), without=["product_id"]
    )
    plan = get_physical_plan(current_df, capsys)
    assert silver.VERSION_COLUMN + "#" not in plan and "product_id#" not in plan
    assert collect_sorted_rows(current_df, "price") == [(7,)]


def test_buyers_are_written_without_rebalance(store, warehouse, capsys):
    with recorded_writes() as written_dfs:
        MonthlyKpiStore(store, warehouse).catch_up()
    (buyers_df,) = (df for df in written_dfs if "customer_unique_id" in df.columns)
    assert "REBALANCE" not in get_physical_plan(buyers_df, capsys)
