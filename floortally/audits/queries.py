"""Query entry points that run the audits against a source location."""

from pyspark.sql import DataFrame, SparkSession

from floortally.audits import feeds, reconciliation
from floortally.sources.loading import load_report_tables, load_table, load_tables
from floortally.sources.schemas import DIMENSIONS, FACTS


def unmatched_keys_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find machine, patron and zone ids without a dimension row."""
    return feeds.find_unmatched_keys(
        load_report_tables(spark, location, "ratings", "device_days", *DIMENSIONS)
    )


def repeated_rows_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the duplicated records in each feed."""
    return feeds.audit_duplicates(load_tables(spark, location, *FACTS))


def feed_lateness(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each feed's arrival lag and count the rows that miss the report's look-back window."""
    return feeds.audit_late_arrivals(load_tables(spark, location, *FACTS))


def meter_gap_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find runs of days on which a machine sent no meter readings."""
    return feeds.find_meter_gaps(load_table(spark, location, "device_days"))


def source_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute null and approximate distinct counts for every column of the report's source tables."""
    return feeds.profile_columns(load_tables(spark, location))


def session_block_trace(spark: SparkSession, location: str) -> DataFrame:
    """Trace how many times each carded block counts each session message."""
    return reconciliation.trace_sessions(
        load_tables(spark, location, "ratings", *DIMENSIONS)
    )


def carded_total_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile total carded time with the sum of slot, hybrid and table time."""
    return reconciliation.reconcile_carded_time(
        load_report_tables(spark, location, "ratings", *DIMENSIONS)
    )


def pooled_vs_property_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find discrepancies between the pooled report and the sum of the per-property values."""
    return reconciliation.find_pooling_discrepancies(
        load_report_tables(spark, location)
    )


def unreported_property_days(spark: SparkSession, location: str) -> DataFrame:
    """Find activity and win omitted from the per-property report."""
    return reconciliation.find_unreported_days(load_report_tables(spark, location))


def masked_table_win(spark: SparkSession, location: str) -> DataFrame:
    """Find table and poker wins reported as 0 because an input amount is null."""
    return reconciliation.find_masked_table_wins(
        load_table(spark, location, "table_shifts")
    )


def slot_overstatement(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much duplicate dimension rows and resent readings inflate slot coin-in."""
    return reconciliation.slot_overstatement(
        load_tables(spark, location, "device_days", "devices", "zones")
    )


def free_play_exclusions(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the points and credit excluded from total free play."""
    return reconciliation.summarize_excluded_free_play(
        load_table(spark, location, "patron_days")
    )
