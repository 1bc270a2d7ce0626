"""Test that a restarted refresh rebuilds only affected tables and that bucketing by order avoids shuffles."""

import csv
from datetime import date
from pathlib import Path

import pytest

from orderlake.jobs import bronze, layers, refresh
from orderlake.plans import quality
from orderlake.plans.periods import Periods
from orderlake.session import run_concurrently
from orderlake.sources import buckets
from orderlake.sources.raw import SOURCE_COLUMNS
from tests.support.exports import VALID_ROWS, SECOND_LOAD, build_marketplace_tables
from tests.support.frames import assert_same_frames, get_physical_plan


def write_raw_row(raw_dir, source, **overrides):
    """Write a CSV with one synthetic row: the source's valid row with ``overrides`` applied."""
    row = dict(zip(SOURCE_COLUMNS[source], VALID_ROWS[source])) | overrides
    with (raw_dir / f"{source}.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([row, row.values()])


@pytest.fixture
def attempt(spark, warehouse, tmp_path, monkeypatch):
    """Provide a callable that refreshes through the quality gate and returns its status and the tables written."""
    for source in SOURCE_COLUMNS:
        write_raw_row(tmp_path, source)
    for branch, tasks in (
        ("_run_dashboard", ["dashboard"]),
        ("_run_modelling", ["model", "features"]),
    ):

        def mark_succeeded(tables, target, report, tasks=tasks):
            for task in tasks:
                report.tasks[task].status = "succeeded"

        monkeypatch.setattr(refresh, branch, mark_succeeded)

    def run_refresh(**options):
        existing_versions = set(Path(warehouse.root).glob("*/*/v0*"))
        report = refresh.full_refresh(spark, str(tmp_path), warehouse.root, **options)
        new_versions = set(Path(warehouse.root).glob("*/*/v0*")) - existing_versions
        return report.tasks["quality"].status, {
            version.parent.name for version in new_versions
        }

    return run_refresh


def test_restart_rebuilds_only_affected_tables_and_new_run_rebuilds_all(
    attempt, warehouse, tmp_path
):
    all_tables = {*SOURCE_COLUMNS, *layers.SILVER_TABLES, *layers.GOLD_TABLES}
    write_raw_row(tmp_path, "order_items", seller_id="s2")
    assert attempt() == ("failed", all_tables)

    write_raw_row(tmp_path, "order_items", price="80.00")
    assert attempt() == (
        "succeeded",
        {
            "order_items",
            "silver_order_items",
            "fact_sales",
            "fact_orders",
            *layers.KPIS,
        },
    )
    stored_tables = layers.open_gold(warehouse)
    recomputed_tables = bronze.open_bronze(warehouse)
    pairs = [
        (getattr(stored_tables, name), getattr(recomputed_tables, name))
        for name in layers.GOLD_TABLES
    ]
    run_concurrently(warehouse.spark, lambda pair: assert_same_frames(*pair), pairs)

    assert attempt() == ("succeeded", all_tables)


def test_run_name_depends_on_periods(warehouse):
    extended_periods = Periods(calendar=(date(2016, 1, 1), date(2020, 12, 31)))
    assert refresh._build_run_name(
        warehouse, extended_periods
    ) != refresh._build_run_name(warehouse, Periods())


def test_facts_and_checks_on_bucketed_layers_avoid_order_id_shuffle(
    spark, warehouse, set_conf, monkeypatch, capsys
):
    monkeypatch.setattr(buckets, "MOST_ROWS", 8)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    order_keys = [
        {"order_id": order_id} for order_id in (None, *(f"o{i}" for i in range(9)))
    ]
    unbucketed = build_marketplace_tables(
        spark,
        orders=[
            *order_keys[:7],
            {"order_id": "o2", "customer_id": None, "load_ts": SECOND_LOAD},
        ],
        order_items=[
            *order_keys[2:],
            *order_keys[2:],
            {"order_item_id": "2", "seller_id": None},
            {"order_item_id": None},
        ],
        order_payments=[
            *order_keys[::2],
            {"order_id": "o3", "payment_sequential": "2"},
        ],
        order_reviews=[*order_keys[::3], {"order_id": "o99"}],
    )
    bucketed = layers.build_gold(layers.build_silver(unbucketed, warehouse), warehouse)
    for name in layers.FACTS:
        assert_same_frames(getattr(bucketed, name), getattr(unbucketed, name))
        assert "Exchange" not in get_physical_plan(
            getattr(type(bucketed), name).func(bucketed), capsys
        )
    assert_same_frames(bucketed.kpi_sellers, unbucketed.kpi_sellers)
    assert_same_frames(bucketed.dim_customer, unbucketed.dim_customer)
    assert_same_frames(
        quality.check_results(bucketed), quality.check_results(unbucketed)
    )
    assert "hashpartitioning(order_id" not in get_physical_plan(
        quality.check_results(bucketed), capsys
    )
