import re
from datetime import date

import pytest

from orderlake.errors import QualityGateError
from orderlake.jobs import gate
from orderlake.plans.quality import check_results
from orderlake.session import materialize
from tests.support.exports import SECOND_LOAD, build_marketplace_tables
from tests.support.frames import (
    assert_same_frames,
    get_physical_plan,
    collect_sorted_rows,
)


def test_failing_run_records_all_checks_and_reports_every_failure(spark, warehouse):
    results = gate.run_checks(
        build_marketplace_tables(spark, sellers=[], products=[]), warehouse
    )
    with pytest.raises(QualityGateError) as exc_info:
        gate.enforce(results)
    assert sorted(exc_info.value.failed_checks) == [
        "items_without_product",
        "items_without_seller",
    ]
    assert gate.read_history(warehouse).count() == 11


def test_history_reports_orphans_until_late_parent_is_loaded(spark, warehouse):
    gate.backfill_history(
        build_marketplace_tables(spark, sellers=[{"load_ts": SECOND_LOAD}]),
        warehouse,
        [SECOND_LOAD.date()],
    )
    history_df = gate.read_history(warehouse)
    orphan_check_df = history_df.filter("check_name = 'items_without_seller'")
    assert collect_sorted_rows(
        orphan_check_df, "run_no", "value", "passed", "previous_value"
    ) == [(1, 1, False, None), (2, 0, True, 1)]
    assert [
        run_no
        for _, run_no in collect_sorted_rows(
            history_df.select("run_ts", "run_no").distinct()
        )
    ] == [1, 2]


def test_backfill_scans_items_once_and_matches_separate_runs(
    small_sample, warehouse, monkeypatch, capsys
):
    materialized_dfs, cutoff = [], date(2018, 1, 1)
    monkeypatch.setattr(
        gate, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    gate.backfill_history(small_sample, warehouse, [cutoff])
    plans = "".join(get_physical_plan(df, capsys) for df in materialized_dfs)
    assert len(re.findall(r"FileScan parquet \[order_id#\d+,order_item_id", plans)) == 1
    for run_no, tables in enumerate(
        [small_sample.loaded_before(cutoff), small_sample], 1
    ):
        recorded_df = (
            warehouse.read(gate.HISTORY_TABLE)
            .filter(f"run_no = {run_no}")
            .drop("run_no", "run_ts")
        )
        assert_same_frames(recorded_df, check_results(tables))
