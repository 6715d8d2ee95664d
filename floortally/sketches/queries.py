"""Entry points that run the approximate aggregations on a source location."""

from pyspark.sql import DataFrame, SparkSession

from floortally.sketches import estimates
from floortally.sources.loading import load_table
from floortally.storage.workspace import make_run_path


def approx_rolling_active_patrons(spark: SparkSession, location: str) -> DataFrame:
    """Persist a sketch per property and day, then estimate 30-day active patrons from the stored sketches."""
    sketch_table = estimates.summary_table(
        spark, make_run_path(spark, "patron_summaries")
    )
    sketch_table.replace(
        estimates.daily_patron_summaries(load_table(spark, location, "ratings"))
    )
    return estimates.rolling_active_patrons(sketch_table.read())


def approx_session_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of session length and buy-in."""
    return estimates.session_quantiles(load_table(spark, location, "ratings"))


def approx_heavy_cards(spark: SparkSession, location: str) -> DataFrame:
    """Find card numbers with an implausibly high share of all sessions, such as shared house cards."""
    return estimates.find_heavy_hitter_cards(load_table(spark, location, "ratings"))
