"""End-to-end CLI tests: fail the quality gate, rerun with repaired data, then use the published outputs."""

import json
import re
from pathlib import Path

import pytest

from orderlake.cli import main
from orderlake.functions.parsing import to_money
from orderlake.jobs import gate, layers
from orderlake.jobs.refresh import TASK_LOG, TASKS
from orderlake.plans.tables import Tables
from orderlake.session import run_concurrently
from orderlake.sources.csv_files import write_csv
from orderlake.sources.raw import SOURCE_COLUMNS
from orderlake.sources.warehouse import Warehouse
from tests.support.exports import export
from tests.support.frames import assert_same_frames, collect_sorted_rows


@pytest.fixture(scope="module")
def repaired(spark, small_sample):
    """Return the sample tables without the order items that fail the quality gate."""
    valid_items_df = small_sample.raw("order_items").filter(
        to_money("freight_value").isNotNull()
    )
    for parent in ("order", "product", "seller"):
        valid_items_df = valid_items_df.join(
            getattr(small_sample, f"silver_{parent}s"), f"{parent}_id", "semi"
        )
    return Tables(
        spark,
        lambda source: (
            valid_items_df if source == "order_items" else small_sample.raw(source)
        ),
    )


@pytest.fixture(scope="module")
def target(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("target")))


@pytest.fixture(scope="module")
def attempts(spark, small_sample, repaired, target, tmp_path_factory):
    """Refresh the original, then the repaired sample; return each run's exit code, task statuses and output directories."""
    landing_dir = tmp_path_factory.mktemp("landing")
    run_concurrently(
        spark,
        lambda source: write_csv(
            small_sample.raw(source), f"{landing_dir}/{source}.csv"
        ),
        SOURCE_COLUMNS,
    )
    write_csv(repaired.raw("order_items"), f"{landing_dir}/repaired")

    def run_refresh(*options):
        exit_code = main(
            [
                "refresh",
                "--landing",
                str(landing_dir),
                "--warehouse",
                target.root,
                *options,
            ]
        )
        statuses = {
            task: status
            for _, task, status in collect_sorted_rows(
                target.read(TASK_LOG), "run_ts", "task", "status"
            )
        }
        return (
            exit_code,
            [statuses[task] for task in TASKS],
            {subdir.name for subdir in Path(target.root).iterdir()},
        )

    return run_refresh(), run_refresh("--file", "order_items=repaired")


@pytest.fixture
def run(capsys):
    """Return a helper that runs a command, asserts success and parses the printed table into rows of cells."""

    def run_command(warehouse, *args):
        capsys.readouterr()
        assert main([*args, "--warehouse", warehouse.root]) == 0
        _, *rows = re.findall(r"^\|(.*)\|$", capsys.readouterr().out, re.MULTILINE)
        return [[cell.strip() for cell in row.split("|")] for row in rows]

    return run_command


def test_failed_quality_gate_blocks_publishing(attempts):
    expected_statuses = ["succeeded"] * 3 + ["failed"] + ["skipped"] * 3
    assert attempts[0] == (
        1,
        expected_statuses,
        {"bronze", "silver", "gold", "quality", "runs"},
    )


def test_rerun_with_repaired_data_matches_fresh_run(attempts, repaired, target):
    assert attempts[1][:2] == (0, ["succeeded"] * 7)
    assert target.read(gate.HISTORY_TABLE).count() == 22
    assert (
        len(json.loads(Path(target.root, "gold", layers.KEYS_FILE).read_text())) == 10
    )
    assert_same_frames(target.read("gold/fact_sales"), repaired.fact_sales)
    assert_same_frames(target.read("dashboard/kpi_monthly"), repaired.kpi_monthly)
    assert_same_frames(
        target.read("features/features_extended"),
        repaired.ready_for_history().features_extended,
    )


@pytest.mark.usefixtures("attempts")
def test_published_model_scores_are_queryable_in_sql(run, target):
    scored_rows = run(target, "score")
    assert scored_rows
    assert run(target, "sql", "SELECT count(*) FROM alerts_unreviewed_deliveries") == [
        [str(len(scored_rows))]
    ]
    assert {row[-2] for row in run(target, "score", "--threshold", "0.25")} == {"0.25"}


@pytest.mark.usefixtures("attempts")
def test_calendar_option_sets_dim_date_range(run, target):
    assert ["dim_date", "1826", "NULL"] in run(
        target, "gold", "--calendar", "2015-01-01/2019-12-31"
    )


@pytest.mark.usefixtures("attempts")
def test_stream_counts_orders_of_published_customers(spark, run, target, tmp_path):
    customer_id = target.read("silver/silver_customers").first().customer_id
    export(
        spark, "orders", {"customer_id": customer_id}, {"order_id": "o2"}
    ).write.parquet(f"{tmp_path}/inbox")
    assert run(target, "stream", "daily_orders", "--inbox", f"{tmp_path}/inbox") == [
        ["2017-06-01", "1"]
    ]


def test_merge_accepts_subset_of_sources(spark, run, warehouse, tmp_path):
    for source in ("orders", "customers"):
        export(spark, source, {}).write.parquet(
            f"{tmp_path}/{source}/raw_{source}.parquet"
        )
    assert run(warehouse, "merge", "--delivery", f"{tmp_path}/orders") == []
    assert run(warehouse, "merge", "--delivery", f"{tmp_path}/customers") == [
        ["inserted", "1"]
    ]


def test_job_reports_missing_input_tables(warehouse, capsys):
    assert main(["gold", "--warehouse", warehouse.root]) == 1
    assert "Missing or unfinished tables" in capsys.readouterr().err


def test_unknown_source_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "bronze",
                "--landing",
                "in",
                "--warehouse",
                "out",
                "--file",
                "shops=shops.csv",
            ]
        )
    assert "SOURCE=NAME" in capsys.readouterr().err
