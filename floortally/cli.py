"""Command-line interface: run a report or job, then display or write its result."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from floortally.catalogue import discover_queries
from floortally.functions.dates import today
from floortally.ingest.extracts import ingest_extract
from floortally.ingest.quarantine import load_feeds, read_loaded_feeds
from floortally.ingest.sessions import current_sessions_table, merge_messages
from floortally.ingest.zone_history import ZoneHistory
from floortally.metrics.blocks import BLOCKS
from floortally.metrics.totals import metric_block, register_views
from floortally.plans import periods, publishing
from floortally.plans.reports import pooled_report, property_report
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.session import build_session
from floortally.sources.footers import schema_errors
from floortally.sources.loading import (
    Location,
    Tables,
    resolve_table_location,
    load_report_tables,
    load_table,
    load_tables,
)
from floortally.sources.schemas import DIMENSIONS, FACTS, SCHEMAS
from floortally.storage.tables import replace_table
from floortally.streaming.alerts import LargeCashAlerts, OverdueSessions
from floortally.streaming.first_play import SignupFirstPlay
from floortally.streaming.job import read_feed_streams
from floortally.streaming.meters import MeterLanding
from floortally.streaming.play import CorrectedPlay, HourlyPlay
from floortally.streaming.report import LiveReport
from floortally.streaming.visits import PatronVisits

STREAMING_JOBS = {
    "daily-report": LiveReport,
    "corrected-play": CorrectedPlay,
    "hourly-play": HourlyPlay,
    "meters": MeterLanding,
    "open-sessions": OverdueSessions,
    "large-cash": LargeCashAlerts,
    "visits": PatronVisits,
    "first-play": SignupFirstPlay,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        with schema_errors():
            _write_result(args.action(build_session(), args), args)
    except (ValueError, AnalysisException) as error:
        print(f"floortally: {error}", file=sys.stderr)
        return 1
    return 0


def _write_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.table:
        replace_table(result_df, args.table, args.output, args.format)
    elif args.output:
        result_df.write.format(args.format).option("header", "true").save(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the per-property daily report."""
    if args.day:
        period = periods.on_day(args.day)
    elif args.month:
        period = periods.in_month(args.month.year, args.month.month)
    else:
        period = _resolve_run_period(spark, args)
    return property_report(
        _load_tables_from_args(spark, args, period), period, args.rules
    )


def _pooled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the daily report with all non-slot measures pooled across properties."""
    period = periods.since_year(args.first_year)
    return pooled_report(
        _load_tables_from_args(spark, args, period, pooled=True), period, args.rules
    )


def _block(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute one metric block."""
    tables = load_report_tables(
        spark, _resolve_location(args), *BLOCKS[args.name].tables, pooled=args.pooled
    )
    return metric_block(tables, args.name, pooled=args.pooled, rules=args.rules)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement against the source tables and metric blocks."""
    register_views(load_tables(spark, _resolve_location(args)), rules=args.rules)
    return spark.sql(args.statement)


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a report run into the history table."""
    history = publishing.history_table(spark, args.folder)
    tables = load_report_tables(spark, _resolve_location(args))
    publishing.update_history(
        history,
        tables,
        args.as_of or today(spark),
        _resolve_run_period(spark, args),
        args.rules,
    )
    return history.read()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the report for all pending months."""
    backfill = publishing.Backfill(spark, args.folder)
    backfill.run(
        load_report_tables(spark, _resolve_location(args)),
        stop_after=args.stop_after,
        rules=args.rules,
    )
    return backfill.read()


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the history table with late-arriving rows and list the values that changed."""
    history = publishing.history_table(spark, args.folder)
    tables = load_tables(spark, _resolve_location(args))
    return publishing.restate(
        history, tables, args.published_at, args.changes, rules=args.rules
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the fact feeds by gaming day and quarantine invalid rows."""
    return load_feeds(load_tables(spark, _resolve_location(args), *FACTS), args.folder)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the CSV files at SOURCE as one table and quarantine malformed records."""
    return ingest_extract(
        spark, args.source, SCHEMAS[args.name], args.folder, args.records_sent
    ).accepted


def _merge_sessions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of session messages into the current sessions table."""
    table = current_sessions_table(spark, args.folder)
    merge_messages(
        table, load_table(spark, _resolve_location(args), "ratings"), args.rules
    )
    return table.read()


def _merge_moves(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of machine moves into the zone history."""
    history = ZoneHistory(spark, args.folder)
    history.merge(load_table(spark, _resolve_location(args), "device_moves"))
    return history.periods.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the files that land in SOURCE/<feed>."""
    job_class = STREAMING_JOBS[args.name]
    options = {"rules": args.rules}
    if job_class is LiveReport:
        options["dimensions"] = load_report_tables(
            spark, args.dimensions or _resolve_location(args), *DIMENSIONS
        )
    job = job_class(spark, args.folder, **options)
    job.compact()
    if args.every:
        job.start(
            read_feed_streams(spark, args.source, *job.feeds), processingTime=args.every
        )
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.source)
    return job.result.read()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query shown by 'list' with its default settings."""
    return discover_queries()[args.name](spark, _resolve_location(args))


def _resolve_location(args: argparse.Namespace) -> Location:
    return {name: resolve_table_location(args.source, name) for name in SCHEMAS} | dict(
        args.map
    )


def _load_tables_from_args(
    spark: SparkSession,
    args: argparse.Namespace,
    period: periods.Period,
    pooled: bool = False,
) -> Tables:
    if args.loaded:
        return {
            **read_loaded_feeds(spark, args.loaded, period),
            **load_report_tables(spark, _resolve_location(args), *DIMENSIONS),
        }
    return load_report_tables(
        spark, _resolve_location(args), pooled=pooled, period=period
    )


def _resolve_run_period(
    spark: SparkSession, args: argparse.Namespace
) -> periods.Period:
    return (
        periods.all_days()
        if args.all_days
        else periods.trailing_days(args.look_back, args.as_of, spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floortally", description="Casino operating reports and analyses on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the ready-to-run queries.")

    def add_command(
        name: str, action: Callable, rules: bool = True, folder: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of <table>.parquet, or catalog:<database>",
        )
        subparser.add_argument(
            "--map",
            type=source_mapping,
            action="append",
            default=[],
            metavar="TABLE=ADDRESS",
            help="read this table from another path or from catalog:<view>; may be repeated",
        )
        if folder:
            subparser.add_argument(
                "--folder", required=True, help="where the job keeps its tables"
            )
        if rules:
            subparser.add_argument(
                "--rules",
                type=rules_file,
                default=DEFAULT_RULES,
                help="JSON file of house rules",
            )
        subparser.add_argument(
            "--table", help="create or wholly replace this catalog table"
        )
        subparser.add_argument(
            "--output",
            help="write into this new folder, or keep the table's files under it",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="with neither of those, show this many rows",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
        )
        return subparser

    _add_query_commands(add_command)
    _add_job_commands(partial(add_command, folder=True))
    return parser


def _add_query_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    """Register the read-only subcommands."""
    report_parser = add_command("report", _report)
    pooled_parser = add_command("pooled", _pooled)
    _add_period_options(report_parser, calendar=True)
    pooled_parser.add_argument("--first-year", type=int, default=periods.FIRST_YEAR)
    for subparser in (report_parser, pooled_parser):
        subparser.add_argument(
            "--loaded",
            metavar="FOLDER",
            help="take the facts from the folder of a 'load'",
        )
    block_parser = add_command("block", _block)
    block_parser.add_argument("name", choices=sorted(BLOCKS))
    block_parser.add_argument(
        "--pooled", action="store_true", help="over all properties together"
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("run", _run, rules=False).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )


def _add_job_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    """Register the subcommands that maintain tables in a folder."""
    _add_period_options(add_command("history", _history))
    add_command("backfill", _backfill).add_argument(
        "--stop-after", type=int, metavar="MONTHS"
    )
    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument(
        "--published-at", type=datetime.fromisoformat, required=True, metavar="TIME"
    )
    restate_parser.add_argument(
        "--changes", required=True, help="new folder for the list of changed figures"
    )
    add_command("load", _load, rules=False)
    extract_parser = add_command("extract", _extract, rules=False)
    extract_parser.add_argument("name", choices=SCHEMAS)
    extract_parser.add_argument(
        "--records-sent", type=int, help="stop unless this many records are read"
    )
    add_command("merge-sessions", _merge_sessions)
    add_command("merge-moves", _merge_moves, rules=False)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--dimensions", help="location of devices, zones and patrons, if not SOURCE"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )


def _add_period_options(
    parser: argparse.ArgumentParser, calendar: bool = False
) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="default: today in the session's time zone",
    )
    period_group = parser.add_mutually_exclusive_group()
    period_group.add_argument(
        "--look-back", type=int, default=periods.LOOK_BACK_DAYS, metavar="DAYS"
    )
    period_group.add_argument("--all-days", action="store_true")
    if calendar:
        period_group.add_argument(
            "--day", type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        period_group.add_argument("--month", type=month, metavar="YYYY-MM")


def month(text: str) -> date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def source_mapping(text: str) -> tuple[str, str]:
    """Parse ``TABLE=ADDRESS`` into a table name and its address."""
    name, _, address = text.partition("=")
    if name not in SCHEMAS or not address:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=ADDRESS, where TABLE is one of {', '.join(SCHEMAS)}"
        )
    return name, address


def rules_file(path: str) -> HouseRules:
    """Load the house rules from a local JSON file."""
    try:
        return HouseRules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
