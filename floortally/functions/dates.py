"""Gaming day expressions and timestamp arithmetic.

Feed timestamps are wall-clock times without a time zone. ``date_trunc``, ``timestampdiff`` and
``unix_timestamp`` would convert them using the session time zone and shift those that fall in a
daylight saving transition, so this module uses interval arithmetic instead.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc

# The year, month and day columns of each feed. Sign-ups use a timestamp column instead.
DATE_PART_COLUMNS = {
    "ratings": ("yyyyinserted", "mminserted", "ddinserted"),
    "device_days": ("year", "month", "day"),
    "table_shifts": ("year", "month", "day"),
    "patron_days": ("year", "month", "day"),
    "offers": ("year", "month", "day"),
}
SIGNUP_TIME_COLUMN = "anndate"

# SQL aggregate that encodes a group's gaming days as a bitmask. The group must fall within one month.
# Counting the set bits gives the distinct day count without the second shuffle of count(DISTINCT).
DAY_OF_MONTH_BITMASK = "bit_or(shiftleft(1L, dayofmonth(gamingday)))"


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone, which may differ from the submitting machine's."""
    return spark.sql("SELECT current_date()").first()[0]


def date_from_parts(year: str, month: str, day: str) -> str:
    """Return SQL that builds a date from integer parts, yielding null if any part is missing or invalid."""
    return f"""CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} >= 1 THEN
                 CASE WHEN {day} <= 28 OR {day} <= dayofmonth(last_day(make_date({year}, {month}, 1)))
                   THEN make_date({year}, {month}, {day}) END
               END"""


def gaming_day_sql(feed: str) -> str:
    """Return SQL that derives the gaming day for the given fact feed."""
    return (
        f"CAST({SIGNUP_TIME_COLUMN} AS date)"
        if feed == "signups"
        else date_from_parts(*DATE_PART_COLUMNS[feed])
    )


def gaming_day(feed: str) -> Column:
    """Return the ``gamingday`` column for the given fact feed."""
    return expr(f"{gaming_day_sql(feed)} AS gamingday")


def with_valid_gaming_day(df: DataFrame, feed: str) -> DataFrame:
    """Add the ``gamingday`` column for the given feed and drop rows where it is null."""
    return df.select("*", gaming_day(feed)).filter("gamingday IS NOT NULL")


def month_start(date_column: str = "gamingday") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date_column, "month").alias("month_start")


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Return SQL that adds a whole number of seconds to a wall-clock timestamp."""
    return f"({timestamp} + ({seconds}) * INTERVAL 1 SECOND)"


def second_of_day(timestamp: str) -> str:
    """Return SQL for the whole seconds between midnight and a wall-clock timestamp."""
    return f"CAST({timestamp} - {start_of_day(timestamp)} AS bigint)"


def start_of_day(date_expr: str) -> str:
    """Return SQL that truncates a date or timestamp to midnight, as ``timestamp_ntz``."""
    return f"CAST(CAST({date_expr} AS date) AS timestamp_ntz)"


def timestamp_ntz_literal(value: date | datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal. A date is treated as midnight on that day."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"
