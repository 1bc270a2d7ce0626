"""Data quality gate: run all checks and record the results before blocking downstream jobs on a failure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit

from orderlake.errors import QualityGateError
from orderlake.operators.joins import union_by_name
from orderlake.plans.quality import check_results
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently, materialize
from orderlake.sources.warehouse import Warehouse

HISTORY_TABLE = "quality/history"
# Number of backfill runs evaluated in one query plan, where they reuse the shuffles of the raw exports.
MAX_CONCURRENT_RUNS = 4


def run_checks(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Evaluate all checks and append the results to the history as a new run, whether they pass or fail."""
    results_df = materialize(check_results(tables))
    _append_history(results_df, warehouse)
    return results_df


def enforce(results_df: DataFrame) -> None:
    """Raise ``QualityGateError`` listing the failed checks, if there are any."""
    if failed_checks := [
        row.check_name for row in results_df.filter("NOT passed").collect()
    ]:
        raise QualityGateError(failed_checks)


def backfill_history(
    tables: Tables, warehouse: Warehouse, days: Sequence[date]
) -> None:
    """Record a run for the snapshot of data loaded before each of ``days``, then one for the full dataset."""
    snapshots = tables.snapshots(sorted(days))
    for start in range(0, len(snapshots), MAX_CONCURRENT_RUNS):
        run_dfs = run_concurrently(
            tables.spark, check_results, snapshots[start : start + MAX_CONCURRENT_RUNS]
        )
        results_df = materialize(
            union_by_name(
                df.withColumn("_run", lit(index)) for index, df in enumerate(run_dfs)
            )
        )
        for index in range(len(run_dfs)):
            _append_history(
                results_df.filter(col("_run") == index).drop("_run"), warehouse
            )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return all recorded check results, each with the check's value from the previous run."""
    window = Window.partitionBy("check_name").orderBy("run_no")
    return warehouse.read(HISTORY_TABLE).withColumn(
        "previous_value", lag("value").over(window)
    )


def _append_history(results_df: DataFrame, warehouse: Warehouse) -> None:
    last_run = (
        warehouse.read(HISTORY_TABLE).selectExpr("max(run_no)").first()[0]
        if warehouse.exists(HISTORY_TABLE)
        else 0
    )
    run_df = results_df.selectExpr(
        f"{last_run + 1} AS run_no", "current_timestamp() AS run_ts", "*"
    )
    warehouse.append(HISTORY_TABLE, run_df.coalesce(1))
