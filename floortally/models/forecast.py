"""Forecast each machine's daily coin-in for the next week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    coalesce,
    col,
    explode,
    get,
    lit,
    median,
    try_divide,
)

from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_in_service
from floortally.models.backtest import BacktestResult
from floortally.models.features import filter_around_cutoff
from floortally.storage.workspace import materialize

RECENT_DAYS = 28
FORECAST_DAYS = 7


def coin_in_forecast(device_days: DataFrame, cutoff: date) -> BacktestResult:
    """Forecast daily coin-in as a per-machine level times a weekday seasonality factor shared by all machines.

    Both are medians, which are robust to meter spikes and idle days and minimize absolute error.
    """
    meters = device_days.filter(is_in_service()).filter(
        "devid IS NOT NULL AND coininamt >= 0"
    )
    readings = materialize(
        filter_around_cutoff(meters, "device_days", cutoff, RECENT_DAYS, FORECAST_DAYS)
        .groupBy("devid", "gamingday")
        .agg(*named_exprs(actual_ci="max(coininamt)"))
    )
    history = readings.filter(col("gamingday") <= cutoff).selectExpr(
        "devid", "weekday(gamingday) AS weekday", "CAST(actual_ci AS double) AS coin_in"
    )
    factors = lit(compute_weekday_factors(history))
    forecast_dates = [
        cutoff + timedelta(days=offset + 1) for offset in range(FORECAST_DAYS)
    ]
    forecasts = materialize(
        history.groupBy("devid")
        .agg(
            avg("coin_in").alias("recent_mean"),
            median(try_divide("coin_in", get(factors, "weekday"))).alias("level"),
        )
        .withColumn("gamingday", explode(lit(forecast_dates)))
        .withColumn(
            "forecast_ci",
            coalesce("level", "recent_mean") * get(factors, F.weekday("gamingday")),
        )
        .join(
            readings.filter(col("gamingday") > cutoff), ["devid", "gamingday"], "left"
        )
        .select("devid", "gamingday", "recent_mean", "actual_ci", "forecast_ci")
    )
    metric_exprs = named_exprs(
        readings="count(actual_ci)",
        absolute_error="avg(abs(forecast_ci - actual_ci))",
        recent_mean_error="avg(abs(recent_mean - actual_ci))",
    )
    return BacktestResult(
        cutoff, forecasts, forecasts.select(*metric_exprs).first().asDict()
    )


def compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return the median ratio of coin-in to its machine's median per weekday, Monday first (1 if there is no data)."""
    ratios = history.selectExpr(
        "weekday",
        "try_divide(coin_in, median(coin_in) OVER (PARTITION BY devid)) AS ratio",
    )
    median_ratio = approx_percentile("ratio", 0.5)
    factors = dict(
        ratios.filter("ratio IS NOT NULL")
        .groupBy("weekday")
        .agg(median_ratio)
        .collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]
