"""Tests that compare the reports with manually calculated results."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from floortally import (
    HouseRules,
    load_report_tables,
    metric_block,
    periods,
    pooled_report,
    property_report,
)
from floortally.drilldowns.queries import slots_in_day_order
from floortally.metrics.queries import compute_block_by_name, metric_block_export
from floortally.plans.queries import month_report, pooled_daily_report, run_daily_report
from tests.support.compare import assert_results_equal
from tests.support.golden import (
    EVE,
    MEASURE_NAMES,
    NEXT_DAY,
    POOLED_ROWS,
    PROPERTY_ROWS,
    make_golden_rows,
)
from tests.support.tables import DAY, make_date_fields, write_tables


def listed(report_df) -> list[tuple]:
    return [tuple(row) for row in report_df.collect()]


@pytest.fixture(scope="module")
def tables(spark, golden):
    return load_report_tables(spark, golden)


@pytest.fixture
def report_of(spark, tmp_path):
    """Return a function that builds the golden day's report rows, keyed by property, from custom source rows."""

    def build_report(rows):
        report_df = property_report(
            load_report_tables(spark, write_tables(tmp_path, **rows)),
            periods.on_day(DAY),
        )
        return {row.provider_abbr: row for row in report_df.collect()}

    return build_report


def test_property_report_matches_golden_results(tables):
    report_df = property_report(tables, periods.all_days())
    assert report_df.columns == ["provider_abbr", "gamingday", *MEASURE_NAMES]
    assert listed(report_df) == PROPERTY_ROWS


def test_pooled_report_matches_golden_results(spark, golden):
    report_df = pooled_report(load_report_tables(spark, golden, pooled=True))
    assert report_df.columns == ["_property_code", "gamingday", *MEASURE_NAMES]
    assert listed(report_df) == POOLED_ROWS


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        pytest.param(
            periods.trailing_days(3, date(2021, 6, 21)),
            PROPERTY_ROWS[1:],
            id="first day included",
        ),
        pytest.param(
            periods.trailing_days(3, date(2021, 6, 22)), [], id="day before excluded"
        ),
        pytest.param(
            periods.trailing_days(3, date(2019, 1, 3)),
            PROPERTY_ROWS,
            id="future days included",
        ),
        pytest.param(periods.on_day(EVE), PROPERTY_ROWS[:1], id="one day"),
        pytest.param(periods.in_month(2018, 12), PROPERTY_ROWS[:1], id="one month"),
    ],
)
def test_period_filters_rows_without_changing_values(tables, period, expected):
    assert listed(property_report(tables, period)) == expected


@pytest.mark.parametrize("hours", [-12, 14])
def test_lookback_defaults_to_current_date_in_session_time_zone(spark, tmp_path, hours):
    """The two time zones are 26 hours apart, so their current dates always differ."""
    tz_spark = spark.newSession()
    tz_spark.conf.set("spark.sql.session.timeZone", f"{hours:+}:00")
    rows = make_golden_rows()
    today = datetime.now(timezone(timedelta(hours=hours))).date()
    rows["device_days"] = [
        rows["device_days"][0] | make_date_fields(today - timedelta(days=age))
        for age in (0, 3, 4)
    ]
    report_df = run_daily_report(tz_spark, write_tables(tmp_path, **rows))
    assert [row.gamingday for row in report_df.collect()] == [
        today - timedelta(days=3),
        today,
    ]


def test_free_play_supports_coprime_point_rates(spark, tmp_path):
    rates = {str(rate): rate for rate in (797, 809, 811, 821, 823, 827, 829, 839)}
    redemptions = [
        make_date_fields(DAY) | {"gstid": site, "eprused": 1000, "noncashableused": 1}
        for site in rates
    ]
    tables = load_report_tables(spark, write_tables(tmp_path, patron_days=redemptions))
    row = metric_block(tables, "free_play", rules=HouseRules(point_rates=rates)).first()
    points_value = round(sum(Decimal(1000) / rate for rate in rates.values()), 6)
    assert (row.eprused, row.allfspused) == (points_value, points_value + 8)


@pytest.mark.parametrize(
    "query", [pooled_daily_report, month_report, slots_in_day_order]
)
def test_rows_are_sorted_by_day_with_nulls_last(spread_out, awkward, query):
    days = [row.gamingday for row in query(spread_out, awkward).collect()]
    assert days[-1] is None
    assert days == sorted(days, key=lambda day: day or date.max)


def test_duplicate_dimension_rows_multiply_amounts_but_not_trips(report_of):
    rows = make_golden_rows()
    rows["devices"].append({"devid": 10, "zoneid": 1})
    rows["patrons"].append({"ptnid": 2, "lastname": "Bell"})
    row_a = report_of(rows)["A"]
    assert (
        row_a.slotunits,
        row_a.propslotci,
        row_a.cardedslotsec,
        row_a.cardedslottrips,
    ) == (3, 2000, 1700, 2)
    assert (row_a.cardedtotalsec, row_a.cardedtotaltrips) == (3400, 3)


@pytest.mark.parametrize("games", [-1, None])
def test_slot_units_exclude_reset_or_null_play_counts(report_of, games):
    rows = make_golden_rows()
    rows["device_days"][1]["playcnt"] = games
    assert report_of(rows)["A"].slotunits == 1


def test_null_property_keeps_slot_metrics_and_has_no_join_matches(report_of):
    rows = {
        name: [
            row | {"provider_abbr": None} if row.get("provider_abbr") == "B" else row
            for row in table_rows
        ]
        for name, table_rows in make_golden_rows().items()
    }
    assert tuple(report_of(rows)[None]) == (None, DAY, 0, 200, -60, 80, *[0] * 25)


def test_report_is_empty_without_slot_rows(report_of):
    assert report_of(make_golden_rows() | {"device_days": []}) == {}


def test_free_play_is_rounded_once_after_aggregation(report_of):
    one_third_rows = [
        {"provider_abbr": "A", "gstid": "197", "eprused": -100, **make_date_fields(DAY)}
    ] * 3
    tie_row = {
        "provider_abbr": "A",
        "gstid": "43",
        "eprused": "-0.01",
        **make_date_fields(DAY),
    }
    assert report_of(make_golden_rows() | {"patron_days": [*one_third_rows, tie_row]})[
        "A"
    ].eprused == Decimal("-1.000013")


def test_house_rules_reclassify_play(tables):
    rules = HouseRules(
        hybrid_zones=("WT",),
        poker_game="1001",
        placeholder_prefixes=(),
        point_rates={"999": 7},
    )
    row_a, _ = property_report(tables, periods.on_day(DAY), rules).collect()
    assert (row_a.slotunits, row_a.hybridunits) == (3, 0)
    assert (row_a.proppokerwin, row_a.proptablegrosswin) == (821, 240)
    assert (row_a.newsignups, row_a.cardedtotaltrips) == (4, 4)
    assert (row_a.eprused, row_a.allfspused) == (
        Decimal("71.428571"),
        Decimal("121.428571"),
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="point rate of site '43'"):
        HouseRules(point_rates={"43": 0})
    with pytest.raises(ValueError, match="look-back"):
        periods.trailing_days(-1)


def test_block_includes_days_excluded_from_report(tables):
    est_drop_by_day = {
        row.gamingday: row.hybridestdrop
        for row in metric_block(tables, "hybrid_machines").collect()
    }
    assert est_drop_by_day == {DAY: 150, NEXT_DAY: 30}


def test_unknown_block_error_lists_valid_names(spark, golden):
    with pytest.raises(ValueError, match="'keno'.*carded_hybrids"):
        compute_block_by_name(spark, golden, "keno")


def test_export_registers_sources_and_blocks_as_sql_views(spark, golden):
    session = spark.newSession()
    metric_block_export(session, golden)
    assert session.sql("SELECT count(*) FROM ratings").first()[0] == 11
    assert_results_equal(
        session.sql("SELECT * FROM carded_slots"),
        compute_block_by_name(session, golden, "carded_slots"),
    )
