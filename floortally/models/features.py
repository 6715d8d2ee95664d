"""Point-in-time features and post-cutoff outcomes for each loyalty card."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit

from floortally.functions.dates import gaming_day
from floortally.functions.formulas import money_sum, named_exprs
from floortally.plans import periods

RECENT_DAYS = 56
HORIZON_DAYS = 28


def filter_around_cutoff(
    feed_df: DataFrame, feed: str, cutoff: date, lookback_days: int, horizon_days: int
) -> DataFrame:
    """Filter a feed to the lookback window (including the cutoff) and the horizon after it, adding ``gamingday``."""
    days = (
        cutoff + timedelta(days=offset)
        for offset in range(1 - lookback_days, horizon_days + 1)
    )
    return periods.on_days(days).of_feed(feed_df, feed).select("*", gaming_day(feed))


def aggregate_daily_buy_ins(sessions: DataFrame) -> DataFrame:
    """Sum session buy-ins per card and gaming day."""
    return sessions.groupBy("ptnid", "gamingday").agg(
        *named_exprs(buy_in="sum(totbuyin)")
    )


def build_feature_snapshot(trips: DataFrame, cutoff: date) -> DataFrame:
    """Build one feature row per card with a trip in the lookback window, from ``aggregate_daily_buy_ins`` output.

    Only ``later_trips`` and ``later_buy_in`` depend on days after the cutoff.
    """

    def lookback_sql(days: int) -> str:
        return f"age BETWEEN 0 AND {days - 1}"

    def sum_buy_in_sql(condition: str) -> str:
        return f"coalesce({money_sum(f'IF({condition}, buy_in, NULL)')}, 0)"

    return (
        trips.withColumn("age", datediff(lit(cutoff), "gamingday"))
        .filter(f"age BETWEEN -{HORIZON_DAYS} AND {RECENT_DAYS - 1}")
        .groupBy("ptnid")
        .agg(
            *named_exprs(
                recent_trips=f"count_if({lookback_sql(RECENT_DAYS)})",
                trips_28d=f"count_if({lookback_sql(28)})",
                trips_14d=f"count_if({lookback_sql(14)})",
                days_since_last="min(IF(age >= 0, age, NULL))",
                days_since_first="max(age)",
                recent_buy_in=sum_buy_in_sql(lookback_sql(RECENT_DAYS)),
                buy_in_28d=sum_buy_in_sql(lookback_sql(28)),
                later_trips="count_if(age < 0)",
                later_buy_in=sum_buy_in_sql("age < 0"),
            )
        )
        .filter("recent_trips > 0")
    )
