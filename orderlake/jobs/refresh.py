"""Run the end-to-end pipeline, from CSV files to dashboard and model.

Nothing downstream is published unless the quality gate passes. After a failure, fix the source data and call
:func:`full_refresh` again: it reuses the bronze, silver and gold tables unaffected by the fix and overwrites the
rest. After a successful run, the next run overwrites every table. Only history and log tables are appended to.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlake import __version__
from orderlake.errors import OrderlakeError
from orderlake.jobs import bronze, feature_tables, gate, layers, reports, training
from orderlake.operators.joins import union_by_name
from orderlake.plans.periods import Periods
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently
from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

TASKS = ("bronze", "silver", "gold", "quality", "dashboard", "model", "features")
TASK_LOG = "runs/task_log"


@dataclass
class Task:
    """The result of a pipeline task: ``succeeded``, ``failed``, or ``skipped`` after an upstream failure."""

    name: str
    status: str = "skipped"
    output_rows: int | None = None
    failed_checks: int | None = None


@dataclass
class RunReport:
    """The result of each task and the data error that stopped the run, if any."""

    tasks: dict[str, Task] = field(
        default_factory=lambda: {name: Task(name) for name in TASKS}
    )
    error: OrderlakeError | None = None

    @contextmanager
    def running(self, task_name: str) -> Iterator[Task]:
        """Yield the task, marking it as succeeded if the block completes and as failed otherwise."""
        task = self.tasks[task_name]
        task.status = "failed"
        yield task
        task.status = "succeeded"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "task string, status string, output_rows bigint, failed_checks int"
        return create_local_dataframe(spark, map(astuple, self.tasks.values()), schema)


def full_refresh(
    spark: SparkSession,
    landing: str,
    target: str,
    files: Mapping[str, str] = bronze.DEFAULT_FILES,
    periods: Periods = Periods(),
) -> RunReport:
    """Run all tasks on the CSV sources in ``landing``, write to ``target``, and log each task's status.

    A data error stops the run and is returned in the report. Any other error is raised.
    """
    warehouse = Warehouse(spark, target)
    report = RunReport()
    try:
        _run_tasks(landing, files, periods, warehouse, report)
    except OrderlakeError as error:
        report.error = error
    finally:
        warehouse.append(
            TASK_LOG,
            report.to_frame(spark)
            .selectExpr("current_timestamp() AS run_ts", "*")
            .coalesce(1),
        )
    return report


def _run_tasks(
    landing: str,
    files: Mapping[str, str],
    periods: Periods,
    warehouse: Warehouse,
    report: RunReport,
) -> None:
    resumable_warehouse = Warehouse(
        warehouse.spark, warehouse.root, _build_run_name(warehouse, periods)
    )
    with report.running("bronze") as task:
        task.output_rows = (
            bronze.load_bronze(landing, resumable_warehouse, files)
            .selectExpr("sum(row_count)")
            .first()[0]
        )
    with report.running("silver") as task:
        tables = layers.build_silver(
            bronze.open_bronze(warehouse).during(periods), resumable_warehouse
        )
        task.output_rows = _count_total_rows(tables.named(*layers.SILVER_TABLES))
    with report.running("gold") as task:
        tables = layers.build_gold(tables, resumable_warehouse)
        task.output_rows = _count_total_rows(tables.named(*layers.GOLD_TABLES))
    with report.running("quality") as task:
        results_df = gate.run_checks(tables, warehouse)
        task.output_rows = warehouse.read(gate.HISTORY_TABLE).count()
        task.failed_checks = results_df.filter("NOT passed").count()
        gate.enforce(results_df)
    run_concurrently(
        warehouse.spark,
        lambda branch: branch(tables, warehouse, report),
        (_run_dashboard, _run_modelling),
    )


def _build_run_name(warehouse: Warehouse, periods: Periods) -> str:
    """Build a run name that is stable across retries until one succeeds or the library version or periods change."""
    completed_runs = 0
    if warehouse.exists(TASK_LOG):
        success_counts_df = (
            warehouse.read(TASK_LOG)
            .filter("status = 'succeeded'")
            .groupBy("run_ts")
            .count()
        )
        completed_runs = success_counts_df.filter(f"count = {len(TASKS)}").count()
    return f"refresh {completed_runs + 1} by version {__version__} for {periods}"


def _run_dashboard(tables: Tables, warehouse: Warehouse, report: RunReport) -> None:
    with report.running("dashboard"):
        reports.refresh_dashboard(tables, warehouse)


def _run_modelling(tables: Tables, warehouse: Warehouse, report: RunReport) -> None:
    with report.running("model") as task:
        tables = feature_tables.build_base_features(
            tables.ready_for_history(), warehouse
        )
        task.output_rows = tables.features_base.count()
        training.release_final_model(tables, warehouse)
    with report.running("features") as task:
        tables = feature_tables.build_extended_features(tables, warehouse)
        task.output_rows = feature_tables.audit_features(tables).first().extended_rows


def _count_total_rows(tables: Mapping[str, DataFrame]) -> int:
    return union_by_name(df.select() for df in tables.values()).count()
