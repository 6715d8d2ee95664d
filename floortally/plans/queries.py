"""Report entry points that read from a source location.

``run_daily_report`` defaults to the current date. The other entry points default to fixed dates
around the end of June 2021 for reproducibility; those that persist a table write it to a new
directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floortally.ingest.quarantine import load_feeds, read_loaded_feeds
from floortally.ingest.repeats import deduplicate_tables
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.operators.joins import union_all
from floortally.plans import periods, publishing
from floortally.plans.periods import FIRST_YEAR, LOOK_BACK_DAYS, Period
from floortally.plans.reports import pooled_report, property_report, build_report_rows
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import (
    Location,
    load_report_tables,
    load_tables,
    filter_loaded_before,
)
from floortally.sources.schemas import DIMENSIONS, FACTS
from floortally.storage.tables import replace_table
from floortally.storage.workspace import make_run_path

DAILY_RUN_TIME = time(12)


def run_daily_report(
    spark: SparkSession,
    location: Location,
    lookback_days: int = LOOK_BACK_DAYS,
    as_of: date | None = None,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main job: 29 measures per property and day, from ``lookback_days`` before ``as_of`` or today."""
    return _build_report(
        spark, location, periods.trailing_days(lookback_days, as_of, spark), rules
    )


def property_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the per-property report for the default lookback window, as of 3 July 2021."""
    return run_daily_report(spark, location, as_of=date(2021, 7, 3))


def pooled_daily_report(
    spark: SparkSession, location: Location, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Report slots per property code and day since ``first_year``, with other measures pooled across properties."""
    period = periods.since_year(first_year)
    return pooled_report(
        load_report_tables(spark, location, pooled=True, period=period), period
    )


def run_both_reports(
    spark: SparkSession,
    property_sources: Location,
    pooled_sources: Location,
    as_of: date | None = None,
) -> DataFrame:
    """Union both reports, labeled by ``report``. Each report's sources need only the columns it uses."""
    reports = {
        "property": run_daily_report(spark, property_sources, as_of=as_of),
        "pooled": pooled_daily_report(spark, pooled_sources),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS report", f"{df.columns[0]} AS property_key", *df.columns[1:]
        )
        for name, df in reports.items()
    )


def load_then_report(
    spark: SparkSession,
    location: Location,
    table_name: str = "nightly_report",
    as_of: date | None = date(2021, 7, 3),
    folder: str | None = None,
) -> DataFrame:
    """Run the nightly job: validate and persist the feeds, then publish the trailing-days report from them."""
    folder = folder or make_run_path(spark, table_name)
    period = periods.trailing_days(as_of=as_of, spark=spark)
    dimensions = load_report_tables(spark, location, *DIMENSIONS)
    load_feeds(load_tables(spark, location, *FACTS), folder)
    report_df = build_report_rows(
        {**read_loaded_feeds(spark, folder, period), **dimensions}, period
    )
    return replace_table(report_df, table_name, f"{folder}/report")


def single_day_report(
    spark: SparkSession, location: str, day: date = date(2021, 6, 18)
) -> DataFrame:
    """Build the per-property report for one gaming day."""
    return _build_report(spark, location, periods.on_day(day))


def month_report(
    spark: SparkSession, location: str, year: int = 2021, month: int = 6
) -> DataFrame:
    """Build the per-property report for one calendar month."""
    return _build_report(spark, location, periods.in_month(year, month))


def deduplicated_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the report for all days after deduplicating rows and applying session corrections and voids."""
    return property_report(
        deduplicate_tables(load_tables(spark, location)), periods.all_days()
    )


def full_report_table(
    spark: SparkSession, location: str, table_name: str = "full_daily_report"
) -> DataFrame:
    """Save the per-property report for all days as a named table and read it back."""
    report_df = build_report_rows(
        load_report_tables(spark, location), periods.all_days()
    )
    return replace_table(report_df, table_name, make_run_path(spark, table_name))


def report_table_replace(
    spark: SparkSession,
    location: str,
    table_name: str = "recent_daily_report",
    run_dates: Sequence[date] = (date(2021, 6, 1), date(2021, 6, 21)),
) -> DataFrame:
    """Overwrite the table with the trailing-days report for each run date and return the final contents."""
    tables = load_report_tables(spark, location)
    output_path = make_run_path(spark, table_name)
    for run_date in run_dates:
        replace_table(
            build_report_rows(tables, periods.trailing_days(as_of=run_date)),
            table_name,
            output_path,
        )
    return spark.table(table_name)


def report_history_upsert(
    spark: SparkSession,
    location: str,
    run_dates: Sequence[date] = (
        date(2021, 6, 28),
        date(2021, 6, 30),
        date(2021, 7, 2),
    ),
) -> DataFrame:
    """Build the history from a full load and incremental upserts, each using data loaded before noon that day."""
    tables = load_tables(spark, location)
    history = publishing.history_table(spark, make_run_path(spark, "report_history"))
    for run_date in run_dates:
        snapshot = filter_loaded_before(
            tables, datetime.combine(run_date, DAILY_RUN_TIME)
        )
        period = (
            periods.all_days()
            if run_date == run_dates[0]
            else periods.trailing_days(as_of=run_date)
        )
        publishing.update_history(history, snapshot, run_date, period)
    return history.read()


def report_backfill_resume(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the report for all days, stopping after the first month and then resuming."""
    tables = load_report_tables(spark, location)
    path = make_run_path(spark, "report_backfill")
    publishing.Backfill(spark, path).run(tables, stop_after=1)
    resumed_backfill = publishing.Backfill(spark, path)
    resumed_backfill.run(tables)
    return resumed_backfill.read()


def report_late_restatement(
    spark: SparkSession,
    location: str,
    published_at: datetime = datetime(2021, 6, 28, 12),
) -> DataFrame:
    """Publish the report as of ``published_at``, restate it with late-arriving rows and return the changes."""
    tables = load_tables(spark, location)
    output_path = make_run_path(spark, "report_restatement")
    published_table = publishing.report_table(spark, f"{output_path}/report")
    initial_df = build_report_rows(
        filter_loaded_before(tables, published_at), periods.all_days()
    )
    published_table.upsert(
        initial_df.filter(col("gamingday") < published_at.date()), PROPERTY_DAY_KEYS
    )
    return publishing.restate(
        published_table, tables, published_at, f"{output_path}/changes"
    )


def _build_report(
    spark: SparkSession,
    location: Location,
    period: Period,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    return property_report(
        load_report_tables(spark, location, period=period), period, rules
    )
