"""Entry points that run each model against a source location.

The default cutoffs hold out the weeks ending on 4 July 2021. Predictive jobs write their holdout
metrics as JSON to ``quality_path``, or to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from floortally.models import forecast, outlook, recommendations, segments, uplift
from floortally.sources.loading import load_table, load_tables
from floortally.storage.workspace import make_run_path

PATRON_CUTOFF = date(2021, 6, 6)
MACHINE_CUTOFF = date(2021, 6, 27)


def patron_lapse_risk(
    spark: SparkSession,
    location: str,
    cutoff: date = PATRON_CUTOFF,
    quality_path: str | None = None,
) -> DataFrame:
    """Predict each recently active patron's risk of not returning in the next four weeks."""
    backtest = outlook.lapse_risk(load_table(spark, location, "ratings"), cutoff)
    return backtest.record(quality_path or make_run_path(spark, "lapse_risk_quality"))


def patron_future_worth(
    spark: SparkSession,
    location: str,
    cutoff: date = PATRON_CUTOFF,
    quality_path: str | None = None,
) -> DataFrame:
    """Predict each recently active patron's buy-in for the next four weeks."""
    backtest = outlook.future_worth(load_table(spark, location, "ratings"), cutoff)
    return backtest.record(quality_path or make_run_path(spark, "future_worth_quality"))


def machine_coin_in_forecast(
    spark: SparkSession,
    location: str,
    cutoff: date = MACHINE_CUTOFF,
    quality_path: str | None = None,
) -> DataFrame:
    """Forecast each machine's daily coin-in for the next week."""
    backtest = forecast.coin_in_forecast(
        load_table(spark, location, "device_days"), cutoff
    )
    return backtest.record(
        quality_path or make_run_path(spark, "coin_in_forecast_quality")
    )


def game_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: date = PATRON_CUTOFF,
    quality_path: str | None = None,
) -> DataFrame:
    """Recommend five machine games that each patron has not played."""
    backtest = recommendations.game_recommendations(
        load_table(spark, location, "ratings"), cutoff
    )
    return backtest.record(
        quality_path or make_run_path(spark, "game_recommendations_quality")
    )


def patron_segments(spark: SparkSession, location: str) -> DataFrame:
    """Group patrons into five marketing segments."""
    return segments.patron_segments(load_table(spark, location, "ratings"))


def free_play_uplift(
    spark: SparkSession, location: str, cutoff: date = PATRON_CUTOFF
) -> DataFrame:
    """Estimate the incremental buy-in caused by each patron's free play, and whether to offer more or less."""
    return uplift.estimate_free_play_uplift(
        **load_tables(spark, location, "patron_days", "ratings", "signups"),
        cutoff=cutoff
    )
