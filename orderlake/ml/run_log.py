"""An append-only log of model runs, so that they can be compared later with plain SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from orderlake.sources.literals import create_local_dataframe
from orderlake.sources.warehouse import Warehouse

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = "run_ts timestamp, run string, parameters map<string,string>, metrics map<string,double>"


@dataclass(frozen=True)
class Run:
    name: str
    parameters: Mapping[str, object]
    metrics: Mapping[str, float | None]


def log_runs(warehouse: Warehouse, runs: Iterable[Run]) -> None:
    """Append one row per run to the run log table in the model warehouse."""
    now = datetime.now(UTC)
    rows = [
        (
            now,
            run.name,
            {name: str(value) for name, value in run.parameters.items()},
            {
                name: None if value is None else float(value)
                for name, value in run.metrics.items()
            },
        )
        for run in runs
    ]
    warehouse.append(
        RUN_LOG,
        create_local_dataframe(warehouse.spark, rows, RUN_LOG_SCHEMA).coalesce(1),
    )
