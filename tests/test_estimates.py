"""Check queries that have no exact SQL equivalent against reference values computed in SQL."""

import numpy as np
import pandas as pd
import pytest

from orderlake.definitions import SqlDefinitions
from orderlake.jobs.queries import quality_history
from orderlake.ml.queries import bootstrap_ap_gap, evaluation_sample
from orderlake.plans.queries import approx_feature_quantiles, approx_monthly_customers
from tests.support.brute_force import average_precision
from tests.support.frames import assert_same_rows, collect_sorted_rows, run_in_duckdb


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def run_reference_query(name, folder):
    columns, rows = run_in_duckdb(SqlDefinitions().statement(name), folder)
    return pd.DataFrame(rows, columns=columns)


def test_approx_customer_counts_are_close_to_exact_counts(spark, folder):
    exact_pdf = (
        run_reference_query("kpi_monthly", folder)
        .dropna(subset="month")
        .sort_values("month")
    )
    approx_pdf = approx_monthly_customers(spark, folder).toPandas().sort_values("month")
    assert list(approx_pdf.orders) == list(exact_pdf.orders)
    assert list(approx_pdf.customers) == pytest.approx(
        list(exact_pdf.customers), rel=0.05, abs=2
    )
    total_customers = run_reference_query("dashboard_refresh", folder).customers.item()
    assert approx_pdf.customers_to_date.iloc[-1] == pytest.approx(
        total_customers, rel=0.05
    )


def test_evaluation_sample_includes_all_rows_of_small_test_split(spark, folder):
    test_pdf = run_reference_query("split_features", folder).query("split == 'test'")
    assert collect_sorted_rows(evaluation_sample(spark, folder), "order_id") == sorted(
        zip(test_pdf.order_id)
    )


def test_bootstrap_intervals_contain_observed_ap_gaps(spark, folder):
    test_pdf = run_reference_query("split_features", folder).query("split == 'test'")
    test_pdf = test_pdf.dropna(subset=["delivery_delay_days", "order_value"])
    baseline_ap = average_precision(test_pdf.label, test_pdf.delivery_delay_days)
    intervals = bootstrap_ap_gap(spark, folder).collect()
    assert {row.score_name for row in intervals} == {"delivery_days", "order_value"}
    for row in intervals:
        assert row.observed_gap == pytest.approx(
            average_precision(test_pdf.label, test_pdf[row.score_name]) - baseline_ap
        )
        assert row.low < row.observed_gap < row.high


def test_last_quality_history_run_matches_full_dataset_checks(spark, folder):
    history_df = quality_history(spark, folder)
    _, expected_rows = run_in_duckdb(SqlDefinitions().statement("quality_gate"), folder)
    assert history_df.count() == 33
    assert_same_rows(
        collect_sorted_rows(
            history_df.where("run_no = 3"), "check_name", "value", "passed"
        ),
        expected_rows,
    )
