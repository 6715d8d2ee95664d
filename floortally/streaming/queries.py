"""Entry points that replay the stored feeds at a source location through the streaming jobs.

Each writes its tables to a new directory under ``spark.checkpoint.dir`` and returns its result table.
"""

from pyspark.sql import DataFrame, SparkSession

from floortally.sources.loading import load_report_tables, load_tables
from floortally.sources.schemas import DIMENSIONS
from floortally.storage.tables import by_month, by_year
from floortally.storage.workspace import make_run_path
from floortally.streaming.alerts import LargeCashAlerts, OverdueSessions
from floortally.streaming.first_play import SignupFirstPlay
from floortally.streaming.job import LiveJob, replay
from floortally.streaming.meters import MeterLanding
from floortally.streaming.report import LiveReport
from floortally.streaming.visits import PatronVisits


def _run_replay(
    spark: SparkSession, location: str, job_cls: type[LiveJob], **options
) -> DataFrame:
    # Default to monthly partitions because each replay batch spans weeks.
    job = job_cls(
        spark, make_run_path(spark, job_cls.__name__), **{"by_time": by_month} | options
    )
    return replay(job, load_tables(spark, location, *job_cls.feeds))


def stream_daily_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the per-property report for all days, built incrementally from the five fact feeds."""
    return _run_replay(
        spark,
        location,
        LiveReport,
        dimensions=load_report_tables(spark, location, *DIMENSIONS),
    )


def stream_meter_dedupe(spark: SparkSession, location: str) -> DataFrame:
    """Return the deduplicated meter readings."""
    return _run_replay(spark, location, MeterLanding)


def stream_open_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return sessions that have been open for more than 24 hours."""
    return _run_replay(spark, location, OverdueSessions)


def stream_large_cash_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return alerts for patrons whose daily cash buy-ins at a property exceeded 10,000."""
    return _run_replay(spark, location, LargeCashAlerts)


def stream_patron_visits(spark: SparkSession, location: str) -> DataFrame:
    """Return each card's sessions grouped into visits."""
    return _run_replay(spark, location, PatronVisits)


def stream_signup_first_play(spark: SparkSession, location: str) -> DataFrame:
    """Return new members' play within 24 hours of signup. Partitions are yearly because a batch spans years of signups."""
    return _run_replay(spark, location, SignupFirstPlay, by_time=by_year)
