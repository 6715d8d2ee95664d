"""Tests for gaming days and period filters, using Python's datetime as the reference."""

from contextlib import suppress
from datetime import date, datetime, time, timedelta
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from floortally import periods
from floortally.functions.dates import gaming_day
from tests.support.tables import make_dataframe

DATE_FIELD_COMBINATIONS = list(
    product((None, 2019, 2020, 2021), (None, *range(14)), (None, *range(33)))
)
date_strategy = st.dates(date(2019, 12, 1), date(2021, 1, 31))
fast_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def try_make_date(year: int | None, month: int | None, day: int | None) -> date | None:
    with suppress(TypeError, ValueError):
        return date(year, month, day)
    return None


DAYS = {try_make_date(*fields) for fields in DATE_FIELD_COMBINATIONS} - {None}


@pytest.fixture(scope="module")
def meters(spark):
    return make_dataframe(
        spark,
        "device_days",
        [
            {"year": year, "month": month, "day": day}
            for year, month, day in DATE_FIELD_COMBINATIONS
        ],
    )


@pytest.fixture(scope="module")
def signups(spark):
    day_boundaries = [
        datetime.combine(day, boundary)
        for day in DAYS
        for boundary in (time.min, time.max)
    ]
    return make_dataframe(
        spark,
        "signups",
        [{"anndate": timestamp} for timestamp in (None, *day_boundaries)],
    )


def assert_period_selects(period, expected_days, meters, signups):
    for feed, df, rows_per_day in (("device_days", meters, 1), ("signups", signups, 2)):
        selected_rows = period.of_feed(df, feed).select(gaming_day(feed)).collect()
        assert sorted(day for (day,) in selected_rows) == sorted(
            list(expected_days) * rows_per_day
        )


def test_gaming_day_is_null_only_for_incomplete_or_invalid_dates(meters):
    for year, month, day, actual in meters.select(
        "year", "month", "day", gaming_day("device_days")
    ).collect():
        assert actual == try_make_date(year, month, day)


@fast_settings
@given(as_of=date_strategy, look_back=st.integers(0, 40))
@example(as_of=date(2021, 1, 3), look_back=3)
@example(as_of=date(2020, 3, 1), look_back=1)
def test_trailing_days_has_inclusive_start_and_no_upper_bound(
    meters, signups, as_of, look_back
):
    expected = {day for day in DAYS if day >= as_of - timedelta(days=look_back)}
    assert_period_selects(
        periods.trailing_days(look_back, as_of), expected, meters, signups
    )


@fast_settings
@given(days=st.sets(date_strategy, max_size=8))
def test_on_days_selects_only_given_days(meters, signups, days):
    assert_period_selects(periods.on_days(days), days, meters, signups)


def test_month_and_year_filters_include_rows_without_valid_day(meters, signups):
    assert periods.in_month(2020, 2).of_feed(meters, "device_days").count() == 34
    assert periods.in_month(2020, 2).of_feed(signups, "signups").count() == 2 * 29
    assert periods.since_year(2021).of_feed(meters, "device_days").count() == 15 * 34
    assert periods.since_year(2021).of_feed(signups, "signups").count() == 2 * 365
