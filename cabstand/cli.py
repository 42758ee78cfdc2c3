"""Command-line entry point for scheduled jobs. A failed command exits with a non-zero status."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.audits.files import month_distribution, detect_schema_drift
from cabstand.audits.validation import QUARANTINE_TABLE, quarantine_invalid_trips
from cabstand.audits.verification import verify_files
from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.jobs import all_jobs
from cabstand.plans import loads
from cabstand.plans.application import RunReport, run_pipeline
from cabstand.plans.attempts import RetryPolicy
from cabstand.plans.declared import migrate_and_load_tables
from cabstand.plans.maintenance import maintain, read_corrections
from cabstand.plans.resume import MonthOutcome, resume
from cabstand.plans.studies import ANALYSES, MODELS, Study
from cabstand.plans.zones import ZoneReport, refresh_zones
from cabstand.reports.adhoc import register_views, run_sql
from cabstand.reports.charts import REPORTS, get_report_charts
from cabstand.reports.dashboards import evaluate_dashboard, save_dashboard
from cabstand.reports.publish import PublishResult, publish_all
from cabstand.reports.summary import current_summary, datasets_from_summary
from cabstand.session import build_session
from cabstand.sources.monthly_files import list_latest_files, read_files
from cabstand.sources.storage import StoragePath
from cabstand.streaming.ingest import watch_folder
from cabstand.warehouse import catalog, upkeep
from cabstand.warehouse.inspection import table_health

_CHARTS = get_report_charts(*REPORTS)

_ARGUMENTS = {
    "root": {"help": "the warehouse's folder"},
    "--database": {
        "default": catalog.DEFAULT_DATABASE,
        "help": "its name in the catalog",
    },
    "--schema-version": {
        "type": int,
        "default": catalog.BASE_VERSION,
        "help": "apply schema steps up to this one",
    },
    "--split-by-source": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "in a new warehouse, keep each file's rows apart so that a correction rewrites no others",
    },
    "--declarations": {
        "help": "a folder of numbered JSON files that declare further tables and their sources"
    },
    "--retries": {
        "type": int,
        "default": 0,
        "help": "how often to try a failed month again",
    },
    "--pause": {
        "type": float,
        "default": 60,
        "help": "the seconds to wait before each of those tries",
    },
    "corrections": {"help": "the folder of corrected monthly files"},
    "dashboard": {"help": "the dashboard's name"},
    "definition": {"help": "a JSON file with the dashboard's datasets and charts"},
    "source": {"help": "the folder of monthly files and the zone lookup"},
    "interval_start": {
        "type": datetime.fromisoformat,
        "help": "any date or time in the month to load",
    },
    "first": {"type": int, "help": "the first month, as YYYYMM"},
    "last": {"type": int, "help": "the last month, as YYYYMM"},
    "month": {"type": int, "help": "a month, as YYYYMM"},
    "months": {"type": int, "nargs": "+", "help": "months, as YYYYMM"},
    "--start": {
        "type": datetime.fromisoformat,
        "default": REPORT_PERIOD.start,
        "help": "take pickups from here",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "default": REPORT_PERIOD.end,
        "help": "until just before here",
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "query": {
        "help": "a SELECT over trips, taxi_zones, report_trips and the ten datasets"
    },
    "--parameters": {
        "type": json.loads,
        "help": "a JSON object with values for the :name markers",
    },
    "chart": {"choices": _CHARTS, "metavar": "chart", "help": "one of %(choices)s"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "model": {"choices": MODELS, "metavar": "model", "help": "one of %(choices)s"},
    "model_path": {"help": "the model's folder"},
    "name": {"choices": all_jobs(), "metavar": "name", "help": "one of %(choices)s"},
    "data_dir": {"help": "the folder of input tables"},
    "--show": {
        "type": int,
        "default": 50,
        "help": "the rows of a result table to print",
    },
    "--output": {"help": "write a result table to this new Parquet folder instead"},
}
_WAREHOUSE_ARGS = ("root", "--database", "--schema-version", "--split-by-source")
_PERIOD_ARGS = ("--start", "--end")
_RETRY_ARGS = ("--retries", "--pause")
_OUTPUT_ARGS = ("--show", "--output")

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Callable], Callable]:
    """Register a `(spark, args)` handler as a subcommand. Its docstring is used as the help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _warehouse_options(args: Namespace) -> dict[str, object]:
    layout = (
        catalog.BY_PICKUP_AND_SOURCE_MONTH
        if args.split_by_source
        else catalog.BY_PICKUP_MONTH
    )
    return {"database": args.database, "version": args.schema_version, "layout": layout}


def _open_warehouse(spark: SparkSession, args: Namespace) -> catalog.Warehouse:
    return catalog.open_warehouse(spark, args.root, **_warehouse_options(args))


def _build_analysis_context(spark: SparkSession, args: Namespace) -> Study:
    return Study.of(_open_warehouse(spark, args), Period(args.start, args.end))


@_command("set-up", *_WAREHOUSE_ARGS, "--declarations", *_OUTPUT_ARGS)
def _set_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create missing tables, load new data from any declared sources, then check table health."""
    warehouse = _open_warehouse(spark, args)
    if args.declarations:
        print(migrate_and_load_tables(warehouse, args.declarations))
    return table_health(warehouse)


@_command("run", *_WAREHOUSE_ARGS, "source", *_PERIOD_ARGS)
def _run(spark: SparkSession, args: Namespace) -> RunReport:
    """Set up the warehouse, load the zones and all months, and publish the reports."""
    return run_pipeline(
        spark,
        args.source,
        args.root,
        Period(args.start, args.end),
        **_warehouse_options(args),
    )


@_command("load-month", *_WAREHOUSE_ARGS, "source", "interval_start", *_RETRY_ARGS)
def _load_month(spark: SparkSession, args: Namespace) -> int:
    """Drop one pickup month partition, load that month's file and report the month's row count."""
    return loads.load_month(
        _open_warehouse(spark, args),
        args.source,
        args.interval_start,
        RetryPolicy(args.retries, args.pause),
    )


@_command("catch-up", *_WAREHOUSE_ARGS, "source", "first", "last", *_RETRY_ARGS)
def _catch_up(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Run load-month for a range of months. Each month succeeds or fails independently."""
    report = loads.catch_up(
        _open_warehouse(spark, args),
        args.source,
        args.first,
        args.last,
        RetryPolicy(args.retries, args.pause),
    )
    if report.failed:
        raise SystemExit(str(report))
    return report


@_command("backfill", *_WAREHOUSE_ARGS, "source", "first", "last")
def _backfill(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Backfill a range of monthly files, separating out their out-of-month rows."""
    return loads.backfill(
        _open_warehouse(spark, args), args.source, args.first, args.last
    )


@_command("load-new", *_WAREHOUSE_ARGS, "source")
def _load_new(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Load the files that have not been ingested yet."""
    return loads.load_new_months(_open_warehouse(spark, args), args.source)


@_command("sync", *_WAREHOUSE_ARGS, "source")
def _sync(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Load the files that are new, corrected or incomplete in the warehouse."""
    return loads.sync_files(_open_warehouse(spark, args), args.source)


@_command("resume", *_WAREHOUSE_ARGS, "source", *_RETRY_ARGS)
def _resume(spark: SparkSession, args: Namespace) -> list[MonthOutcome]:
    """Load the months that are not marked as finished in the run log."""
    outcomes = resume(
        _open_warehouse(spark, args),
        args.source,
        retries=RetryPolicy(args.retries, args.pause),
    )
    if any(outcome.action == "failed" for outcome in outcomes):
        raise SystemExit(str(outcomes))
    return outcomes


@_command("reload", *_WAREHOUSE_ARGS, "source", "months")
def _reload(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Replace source months with their latest revision."""
    files = list_latest_files(spark, args.source, args.months)
    if missing := sorted(set(args.months) - {file.month for file in files}):
        raise FileNotFoundError(f"{args.source} has no file for {missing}.")
    return loads.reload_files(_open_warehouse(spark, args), files)


@_command("watch", *_WAREHOUSE_ARGS, "source", "--every", *_OUTPUT_ARGS)
def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new and corrected files of any layout as they arrive in a directory."""
    warehouse = _open_warehouse(spark, args)
    watch_folder(warehouse, args.source, args.every).awaitTermination()
    return table_health(warehouse)


@_command("refresh-zones", *_WAREHOUSE_ARGS, "source")
def _refresh_zones(spark: SparkSession, args: Namespace) -> ZoneReport:
    """Overwrite the zone table from the lookup file."""
    return refresh_zones(_open_warehouse(spark, args), args.source)


@_command("drop-month", *_WAREHOUSE_ARGS, "month")
def _drop_month(spark: SparkSession, args: Namespace) -> None:
    """Drop one pickup month partition."""
    upkeep.drop_pickup_month(_open_warehouse(spark, args), args.month)


@_command("compact", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the trip table."""
    return upkeep.compact_trips(_open_warehouse(spark, args))


@_command("validate", *_WAREHOUSE_ARGS, "corrections", *_OUTPUT_ARGS)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine invalid rows from correction files, and count all quarantined rows by source month and reason."""
    warehouse = _open_warehouse(spark, args)
    quarantine_invalid_trips(warehouse, read_corrections(spark, args.corrections))
    return (
        warehouse.read(QUARANTINE_TABLE)
        .groupBy("source_month", "verdict")
        .count()
        .orderBy("source_month")
    )


@_command("upsert", *_WAREHOUSE_ARGS, "corrections", *_OUTPUT_ARGS)
def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert corrected trips into the trip table by key."""
    return upkeep.merge_corrections(
        _open_warehouse(spark, args), read_corrections(spark, args.corrections)
    )


@_command("dedupe", *_WAREHOUSE_ARGS)
def _dedupe(spark: SparkSession, args: Namespace) -> dict[int, int]:
    """Deduplicate the trip table and count the removed rows by pickup month."""
    return upkeep.deduplicate_trips(_open_warehouse(spark, args))


@_command("distribution", *_WAREHOUSE_ARGS, *_OUTPUT_ARGS)
def _distribution(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the distribution of stored rows by pickup month."""
    return month_distribution(_open_warehouse(spark, args).trips.read()).orderBy(
        "pickup_month"
    )


@_command("maintain", *_WAREHOUSE_ARGS, "corrections", *_OUTPUT_ARGS)
def _maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run validate, upsert, dedupe and distribution in order."""
    return maintain(
        _open_warehouse(spark, args), read_corrections(spark, args.corrections)
    ).orderBy("pickup_month")


@_command("recover", *_WAREHOUSE_ARGS)
def _recover(spark: SparkSession, args: Namespace) -> list[str]:
    """Complete partial commits left by an interrupted job, and list the recovered tables."""
    warehouse = _open_warehouse(spark, args)
    return [
        table.name for table in (warehouse.trips, warehouse.zones) if table.recover()
    ]


@_command("publish", *_WAREHOUSE_ARGS, *_PERIOD_ARGS)
def _publish(spark: SparkSession, args: Namespace) -> PublishResult:
    """Publish the ten datasets and sixteen charts, scanning only the months that have changed."""
    return publish_all(_open_warehouse(spark, args), Period(args.start, args.end))


@_command("chart", *_WAREHOUSE_ARGS, "chart", *_PERIOD_ARGS, *_OUTPUT_ARGS)
def _chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one chart's data for any period, including the latest loads."""
    chart = _CHARTS[args.chart]
    summary = current_summary(
        _open_warehouse(spark, args), Period(args.start, args.end)
    )
    return chart.build(
        datasets_from_summary(summary.rows, [chart.dataset])[chart.dataset]
    )


@_command(
    "sql", *_WAREHOUSE_ARGS, "query", "--parameters", *_PERIOD_ARGS, *_OUTPUT_ARGS
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad-hoc SQL query."""
    warehouse = _open_warehouse(spark, args)
    period = Period(args.start, args.end)
    summary = current_summary(warehouse, period).rows
    register_views(
        warehouse.trips.read(),
        warehouse.scan_trips(period),
        warehouse.zones.read(),
        summary,
    )
    return run_sql(spark, args.query, args.parameters)


@_command("save-dashboard", *_WAREHOUSE_ARGS, "dashboard", "definition")
def _save_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Save custom SQL datasets and charts as a named dashboard."""
    save_dashboard(
        _open_warehouse(spark, args),
        args.dashboard,
        json.loads(StoragePath(spark, args.definition).read_text()),
    )


@_command("dashboard", *_WAREHOUSE_ARGS, "dashboard", "--show")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish and show the charts of a saved dashboard using the current trip data."""
    for name, chart in evaluate_dashboard(
        _open_warehouse(spark, args), args.dashboard
    ).items():
        print(name)
        chart.show(args.show, truncate=False)


@_command("analyze", *_WAREHOUSE_ARGS, "analysis", *_PERIOD_ARGS, *_OUTPUT_ARGS)
def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis on the stored trips."""
    return ANALYSES[args.analysis](_build_analysis_context(spark, args))


@_command("train", *_WAREHOUSE_ARGS, "model", "model_path", *_PERIOD_ARGS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the stored trips and save it to a new directory."""
    MODELS[args.model].train(_build_analysis_context(spark, args), args.model_path)


@_command(
    "score", *_WAREHOUSE_ARGS, "model", "model_path", *_PERIOD_ARGS, *_OUTPUT_ARGS
)
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the stored trips with a saved model."""
    return MODELS[args.model].score(
        _build_analysis_context(spark, args), args.model_path
    )


@_command("drift", "source", *_OUTPUT_ARGS)
def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """List how monthly files depart from the declared schema."""
    return detect_schema_drift(spark, list_latest_files(spark, args.source))


@_command("verify", *_WAREHOUSE_ARGS, "source", *_OUTPUT_ARGS)
def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that the stored trips match each month's latest file."""
    return verify_files(
        read_files(spark, list_latest_files(spark, args.source)),
        _open_warehouse(spark, args).trips.read(),
    )


@_command("job", "name", "data_dir", *_OUTPUT_ARGS)
def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a directory of input tables."""
    return all_jobs()[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or write its result."""
    parser = ArgumentParser(
        prog="cabstand",
        description="Load, audit and report on monthly taxi trip files.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)
