"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from orderlake.jobs import period_refresh
from orderlake.jobs.layers import build_silver
from orderlake.jobs.reports import orders_over_time
from orderlake.plans import features, kpis, queries
from tests.support.frames import get_physical_plan, recorded_writes


@pytest.fixture
def plan(spark, data_root, set_conf, capsys):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda query: get_physical_plan(
        query(spark, str(data_root / "sf0.001")), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_orders,
        queries.dim_customer,
        queries.kpi_sellers,
        queries.gmv_bridge,
        queries.key_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_single_node_bottlenecks_and_python_udfs(plan, query):
    assert not re.findall("Broadcast|Cartesian|Window|Python|collect_", plan(query))


def test_deduplication_uses_partial_aggregation_before_single_shuffle(plan):
    operators = re.findall(
        "Exchange|partial_max|FileScan", plan(queries.silver_order_items)
    )
    assert operators == ["Exchange", "partial_max", "FileScan"]


def test_report_prunes_unused_inputs_and_pushes_down_filters(plan):
    monthly_plan = plan(queries.kpi_monthly)
    assert set(re.findall(r"raw_(\w+)\.parquet", monthly_plan)) == {
        "orders",
        "customers",
        "order_items",
        "order_reviews",
    }
    assert "review_comment_message" not in monthly_plan
    assert "PushedFilters: [IsNotNull(order_id)" in monthly_plan


def test_materialized_table_is_not_recomputed(small_sample, warehouse, capsys):
    materialized_tables = small_sample.written(warehouse, "fact_orders")
    assert (
        get_physical_plan(
            kpis.compute_overall_kpis(materialized_tables.fact_orders), capsys
        ).count("FileScan")
        == 1
    )


def test_zip_prefix_and_state_day_joins_do_not_shuffle_orders(small_sample, capsys):
    base_tables = small_sample.ready_for_features()
    extended_tables = small_sample.ready_for_extension()
    for df in (base_tables.features_base, extended_tables.features_extended):
        assert not re.findall(
            r"Exchange hashpartitioning\([^)]*(?:zip_prefix|customer_state)",
            get_physical_plan(df, capsys),
        )


def test_extended_features_shuffle_count_is_bounded_without_auto_broadcast(
    small_sample, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_physical_plan(
            small_sample.ready_for_extension().features_extended, capsys
        ).count("Exchange")
        <= 19
    )


def test_features_do_not_scan_raw_files_after_silver_build(small_sample, warehouse):
    assert not [
        file
        for file in build_silver(small_sample, warehouse).journeys.inputFiles()
        if "/raw_" in file
    ]


def test_product_join_does_not_reshuffle_base_features(small_sample, set_conf, capsys):
    tables = small_sample.ready_for_extension()
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    extended_df = tables.using(
        state_rates=tables.state_rates.hint("broadcast")
    ).features_extended
    assert (
        re.search(r"SortMergeJoin \[(\w+)", get_physical_plan(extended_df, capsys))[1]
        == "order_id"
    )


def test_chart_reads_staged_orders_instead_of_raw_files(small_sample, warehouse):
    tables = small_sample.staged("reviewed_orders")
    with recorded_writes() as written_dfs:
        orders_over_time(tables, warehouse)
    assert written_dfs and not [
        file for df in written_dfs for file in df.inputFiles() if "/raw_" in file
    ]


def test_period_reports_and_model_share_materialized_silver_items(
    small_sample, warehouse, monkeypatch
):
    input_files = []

    def record_input_files(tables, _):
        input_files.append(tables.silver_order_items.inputFiles())
        return tables.spark.range(1)

    for step_name in ("_reports", "_model"):
        monkeypatch.setattr(period_refresh, step_name, record_input_files)
    period_refresh.refresh_periods(small_sample, warehouse)
    assert input_files[0] == input_files[1] and not [
        file for file in input_files[0] if "/raw_" in file
    ]


def test_item_cleaning_and_aggregation_by_seller_and_order_share_one_shuffle(
    small_sample, capsys
):
    plan = get_physical_plan(
        small_sample.shipments.groupBy("order_id").sum("items_value"), capsys
    )
    assert len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 1


def test_seller_events_do_not_rejoin_shipments_and_orders(small_sample, capsys):
    plan = get_physical_plan(
        features.build_seller_events(small_sample.ready_for_history().journeys), capsys
    )
    assert re.findall("Exchange|Join|FileScan", plan) == ["FileScan"]


def test_payment_cleaning_aggregation_and_join_share_one_shuffle(small_sample, capsys):
    with_payments_df = small_sample.journeys
    without_payments_df = small_sample.journeys.drop(
        "main_payment_type", "max_installments"
    )
    assert (
        get_physical_plan(with_payments_df, capsys).count("Exchange")
        - get_physical_plan(without_payments_df, capsys).count("Exchange")
        == 1
    )
