"""Reporting periods.

A period filters each feed on its own date columns instead of filtering the final report. Simple
comparisons on stored columns are pushed down to the scan, pruning partitions and row groups.
"""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from floortally.functions.dates import (
    DATE_PART_COLUMNS,
    SIGNUP_TIME_COLUMN,
    gaming_day_sql,
    today,
    timestamp_ntz_literal,
)
from floortally.sources.loading import Tables
from floortally.sources.schemas import FACTS

LOOK_BACK_DAYS = 3
FIRST_YEAR = 2019


@dataclass(frozen=True)
class Period:
    """A date filter with two SQL templates: one on ``{year}``, ``{month}`` and ``{day}``, and one on ``{time}``.

    Unless ``dated_only`` is set, rows that match the predicate are included even if their date
    parts do not form a valid date. ``first`` and ``last`` are inclusive bounds on the valid dates.
    """

    on_fields: str
    on_time: str
    dated_only: bool = True
    first: date = date.min
    last: date = date.max

    def condition(self, feed: str) -> str:
        """Return the period as a SQL predicate on the fact feed's date columns."""
        if feed not in DATE_PART_COLUMNS:
            return self.on_time.format(time=SIGNUP_TIME_COLUMN)
        year, month, day = DATE_PART_COLUMNS[feed]
        return self.on_fields.format(year=year, month=month, day=day)

    def of_feed(self, df: DataFrame, feed: str) -> DataFrame:
        """Filter one fact feed to the period."""
        condition = self.condition(feed)
        return df.filter(
            f"({condition}) AND {gaming_day_sql(feed)} IS NOT NULL"
            if self.dated_only
            else condition
        )

    def of(self, tables: Tables) -> Tables:
        """Filter every fact feed to the period, leaving other tables unchanged."""
        return {
            name: self.of_feed(df, name) if name in FACTS else df
            for name, df in tables.items()
        }


def all_days() -> Period:
    """Return a period covering every valid date."""
    return Period("true", "true")


def trailing_days(
    lookback_days: int = LOOK_BACK_DAYS,
    as_of: date | None = None,
    spark: SparkSession | None = None,
) -> Period:
    """From ``look_back`` days before ``as_of`` onward, future days included.

    The default is today in the time zone of the given session, or else of the active one.
    """
    if lookback_days < 0:
        raise ValueError(f"the look-back must be 0 days or more, not {lookback_days}")
    start_date = (as_of or today(spark or SparkSession.active())) - timedelta(
        days=lookback_days
    )
    # Enumerate later months: with a ">" predicate, one invalid month 13 would prevent pruning its row group.
    later_months = [f"{{month}} = {month}" for month in range(start_date.month + 1, 13)]
    rest_of_year = " OR ".join(
        [
            f"{{month}} = {start_date.month} AND {{day}} >= {start_date.day}",
            *later_months,
        ]
    )
    return Period(
        f"{{year}} > {start_date.year} OR {{year}} = {start_date.year} AND ({rest_of_year})",
        f"{{time}} >= {timestamp_ntz_literal(start_date)}",
        first=start_date,
    )


def since_year(year: int = FIRST_YEAR) -> Period:
    """Return a period from ``year`` onward, including rows with an invalid month or day."""
    start_date = date(year, 1, 1)
    return Period(
        f"{{year}} >= {year:d}",
        f"{{time}} >= {timestamp_ntz_literal(start_date)}",
        dated_only=False,
        first=start_date,
    )


def in_month(year: int, month: int) -> Period:
    """Return a period covering one calendar month, including rows with an invalid day."""
    start = timestamp_ntz_literal(date(year, month, 1))
    return Period(
        f"{{year}} = {year:d} AND {{month}} = {month:d}",
        f"{{time}} >= {start} AND {{time}} < {start} + INTERVAL 1 MONTH",
        dated_only=False,
        first=date(year, month, 1),
        last=date(year, month, monthrange(year, month)[1]),
    )


def on_day(day: date) -> Period:
    """Return a period covering a single gaming day."""
    return on_days([day])


def on_days(days: Iterable[date]) -> Period:
    """Return a period covering only the given gaming days."""
    days = sorted(set(days))
    if not days:
        return Period("false", "false")
    month_conditions = [
        f"{{year}} = {year} AND {{month}} = {month} AND {{day}} IN ({', '.join(str(d.day) for d in group)})"
        for (year, month), group in groupby(days, lambda day: (day.year, day.month))
    ]
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return Period(
        " OR ".join(month_conditions),
        f"{{time}} >= {timestamp_ntz_literal(days[0])} AND {{time}} < {timestamp_ntz_literal(days[-1])} + INTERVAL 1 DAY"
        f" AND CAST({{time}} AS date) IN ({date_literals})",
        first=days[0],
        last=days[-1],
    )
