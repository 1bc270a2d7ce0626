"""CLI with one subcommand per job, for use from a shell or scheduler. Data errors exit with status 1."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from orderlake.errors import OrderlakeError
from orderlake.jobs import (
    backtest,
    bronze,
    gate,
    layers,
    outreach,
    reports,
    scoring,
    training,
)
from orderlake.jobs.feature_study import study_features
from orderlake.jobs.kpi_merges import MonthlyKpiStore
from orderlake.jobs.merges import OrderFactStore
from orderlake.jobs.period_refresh import refresh_periods
from orderlake.jobs.refresh import full_refresh
from orderlake.ml.classifiers import DEEPEST
from orderlake.ml.models import DEFAULT_THRESHOLD
from orderlake.ml.preparation import MAX_BINS
from orderlake.plans.periods import Period, Periods
from orderlake.session import build_session
from orderlake.sources.raw import read_raw_sources
from orderlake.sources.views import register_views
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import counts
from orderlake.streaming.alerts import DeliveryAlerts
from orderlake.streaming.inbox import LandingZone

MAX_DISPLAY_ROWS = 40
# Warehouse area for tables updated incrementally by merge and streaming jobs.
LIVE = "live"

DATE_OPTIONS = {
    "calendar": "the span of the date dimension",
    "charted": "the period of the chart of daily orders",
    "typical": "the calm weeks that the peak day is compared with",
    "cutoff": "the first purchase day that models do not learn from",
}

Command = Callable[[Warehouse, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    try:
        options.command(warehouse, options)
    except OrderlakeError as error:
        print(f"orderlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderlake", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, command: Command, description: str, date_options: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds all tables and models",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option in date_options:
            parse, metavar = (
                (date.fromisoformat, "DAY")
                if option == "cutoff"
                else (_parse_period, "FIRST/LAST")
            )
            help_text = (
                f"{DATE_OPTIONS[option]} (default {Periods().described()[option]})"
            )
            subparser.add_argument(
                f"--{option}", type=parse, metavar=metavar, help=help_text
            )
        subparser.set_defaults(command=command)
        return subparser

    ingest_parsers = (
        add_command(
            "refresh",
            _run_refresh,
            "run everything from CSV files to dashboard and model",
            ["calendar", "cutoff"],
        ),
        add_command("bronze", _run_bronze, "load the CSV files as they are"),
    )
    for subparser in ingest_parsers:
        subparser.add_argument(
            "--landing", required=True, help="the folder with the CSV sources"
        )
        subparser.add_argument(
            "--file",
            action="append",
            default=[],
            type=_source_file,
            metavar="SOURCE=NAME",
            help="the file, folder or pattern of a source, if it is not SOURCE.csv",
        )
    add_command("silver", _run_silver, "clean, type and deduplicate the bronze layer")
    add_command(
        "gold", _run_gold, "build the star schema and the KPI tables", ["calendar"]
    )
    add_command(
        "gate",
        _run_quality_gate,
        "run and record the quality checks, and fail if one does",
    )
    add_command(
        "dashboard",
        _make_gold_command(reports.refresh_dashboard),
        "refresh the dashboard's data",
    )
    add_command(
        "insights",
        _make_gold_command(reports.build_insights),
        "write the data of the insight charts",
        ["charted", "typical"],
    )
    add_command(
        "periods",
        _make_gold_command(refresh_periods),
        "rebuild all that depends on a date",
        list(DATE_OPTIONS),
    )
    compare_command = _make_gold_command(
        training.compare_models, "forest_depth", "max_bins"
    )
    compare_parser = add_command(
        "compare-models",
        compare_command,
        "train four models and release the final one",
        ["cutoff"],
    )
    compare_parser.add_argument(
        "--forest-depth",
        type=int,
        default=DEEPEST,
        help="the depth at which forest trees end",
    )
    compare_parser.add_argument(
        "--max-bins",
        type=int,
        default=MAX_BINS,
        help="the bins of a number in boosted models",
    )
    add_command(
        "study-features",
        _make_gold_command(study_features),
        "measure what each group of features adds",
        ["cutoff"],
    )
    add_command(
        "backtest",
        _make_gold_command(backtest.backtest_retraining),
        "compare monthly retraining with none",
        ["cutoff"],
    )
    score_parser = add_command(
        "score",
        _make_gold_command(scoring.score_unreviewed, "threshold"),
        "flag unreviewed deliveries",
    )
    score_parser.add_argument(
        "--threshold",
        type=_parse_threshold,
        help="a probability, or 'saved' for the model's own (default)",
    )
    add_command(
        "train-outreach",
        _make_gold_command(outreach.release_outreach_model),
        "save the seller-history model",
        ["cutoff"],
    )
    outreach_parser = add_command(
        "outreach",
        _run_outreach,
        "queue unreviewed deliveries for follow-up by that model",
        ["cutoff"],
    )
    for action, threshold in outreach.ACTIONS.items():
        help_text = f"the threshold of this queue: a probability or 'saved' (default {threshold or 'saved'})"
        outreach_parser.add_argument(
            f"--{action}", type=_parse_threshold, default=threshold, help=help_text
        )
    add_command("sql", _run_sql, "query the stored tables").add_argument(
        "statement", help="try SHOW VIEWS"
    )

    merge_parser = add_command(
        "merge",
        _run_merge,
        "bring a stored order fact and its monthly figures up to date",
    )
    merge_parser.add_argument(
        "--delivery",
        required=True,
        help="the folder with the new rows, as raw_SOURCE.parquet",
    )
    stream_parser = add_command(
        "stream", _run_stream, "keep a table current while order files arrive"
    )
    stream_parser.add_argument(
        "table", choices=("daily_orders", "state_lateness", "delivery_alerts")
    )
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which Parquet files of raw orders arrive",
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )
    stream_parser.add_argument(
        "--threshold",
        type=_parse_threshold,
        default=DEFAULT_THRESHOLD,
        help="for alerts: a probability (0.5) or 'saved'",
    )
    return parser


def _source_file(text: str) -> tuple[str, str]:
    source, _, name = text.partition("=")
    if source not in bronze.DEFAULT_FILES or not name:
        raise ArgumentTypeError(
            f"expected SOURCE=NAME with one of {', '.join(bronze.DEFAULT_FILES)}"
        )
    return source, name


def _parse_period(text: str) -> Period:
    start_date, end_date = map(date.fromisoformat, text.split("/"))
    if start_date > end_date:
        raise ArgumentTypeError("the period ends before it begins")
    return start_date, end_date


def _parse_threshold(text: str) -> float | None:
    if text != "saved" and not 0 <= float(text) <= 1:
        raise ArgumentTypeError("expected a probability from 0 to 1, or 'saved'")
    return None if text == "saved" else float(text)


def _build_periods(options: Namespace) -> Periods:
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Periods)
    }
    return Periods(**{name: value for name, value in overrides.items() if value})


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_refresh(warehouse: Warehouse, options: Namespace) -> None:
    files = bronze.DEFAULT_FILES | dict(options.file)
    report = full_refresh(
        warehouse.spark, options.landing, warehouse.root, files, _build_periods(options)
    )
    _show(report.to_frame(warehouse.spark))
    if report.error:
        raise report.error


def _run_bronze(warehouse: Warehouse, options: Namespace) -> None:
    _show(
        bronze.load_bronze(
            options.landing, warehouse, bronze.DEFAULT_FILES | dict(options.file)
        )
    )


def _run_silver(warehouse: Warehouse, _: Namespace) -> None:
    _show(
        layers.silver_accounts(
            layers.build_silver(bronze.open_bronze(warehouse), warehouse)
        )
    )


def _run_gold(warehouse: Warehouse, options: Namespace) -> None:
    _show(
        layers.gold_totals(
            layers.build_gold(
                layers.open_silver(warehouse, _build_periods(options)), warehouse
            )
        )
    )


def _run_quality_gate(warehouse: Warehouse, _: Namespace) -> None:
    results_df = gate.run_checks(layers.open_gold(warehouse), warehouse)
    _show(results_df)
    gate.enforce(results_df)


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    register_views(warehouse)
    _show(warehouse.spark.sql(options.statement))


def _run_outreach(warehouse: Warehouse, options: Namespace) -> None:
    thresholds = {action: getattr(options, action) for action in outreach.ACTIONS}
    _show(
        outreach.queue_outreach(
            layers.open_gold(warehouse, _build_periods(options)), warehouse, thresholds
        )
    )


def _run_merge(warehouse: Warehouse, options: Namespace) -> None:
    fact_store = OrderFactStore(warehouse.area(LIVE).area("order_fact"))
    fact_store.merge(
        read_raw_sources(warehouse.spark, options.delivery, list(fact_store.sources))
    )
    MonthlyKpiStore(fact_store, warehouse.area(LIVE).area("kpi_monthly")).catch_up()
    _show(fact_store.last_changes().groupBy("change").count())


def _run_stream(warehouse: Warehouse, options: Namespace) -> None:
    tables = layers.open_gold(warehouse)
    target = warehouse.area(LIVE).area(options.table)
    if options.table == "daily_orders":
        job = counts.daily_orders(tables.silver_customers, target)
    elif options.table == "state_lateness":
        job = counts.state_lateness(tables.silver_customers, target)
    else:
        model = scoring.load_final_model(warehouse)
        job = DeliveryAlerts(
            model,
            tables,
            target,
            model.threshold if options.threshold is None else options.threshold,
        )
    job.start(LandingZone(options.inbox, interval=options.interval)).awaitTermination()
    _show(job.read())


def _make_gold_command(job: Callable[..., DataFrame], *option_names: str) -> Command:
    """Build a command that calls ``job`` with the gold tables, the warehouse, and the named options as kwargs."""

    def command(warehouse: Warehouse, options: Namespace) -> None:
        tables = layers.open_gold(warehouse, _build_periods(options))
        _show(
            job(
                tables,
                warehouse,
                **{name: getattr(options, name) for name in option_names},
            )
        )

    return command
