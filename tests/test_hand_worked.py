"""Boundary tests for the audit, floor and patron queries, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from floortally.catalogue import discover_queries
from tests.support.cases import (
    DIMENSIONS,
    JULY,
    JUNE,
    MAY,
    QueryCase,
    at,
    day,
    make_meter_reading,
    move,
    redemption,
    shift,
)
from tests.support.compare import to_sorted_rows
from tests.support.parallel import precompute_test_results
from tests.support.tables import DAY, NOON, make_date_fields, session, write_tables

QUERIES = discover_queries()
HOUR = 3600

AUDIT_CASES = [
    QueryCase(
        "unmatched_keys_audit",
        "null never matches and repeats count",
        {
            "ratings": [
                session(1, devid=None),
                session(2, devid=50, devtypid=3),
                *[session(3, ptnid=77)] * 2,
            ]
        },
        "link missing_id row_count",
        [("ratings_device", None, 1), ("ratings_patron", 77, 2)],
    ),
    QueryCase(
        "repeated_rows_audit",
        "null equals null and only a later load is a resend",
        {
            "device_days": [make_meter_reading(metjp=None)] * 2
            + [
                make_meter_reading(),
                make_meter_reading(loadtime=at(1)),
                make_meter_reading(playcnt=2),
            ]
        },
        "row_count record_count repeated_records resent_records",
        [(5, 3, 2, 1)],
    ),
    QueryCase(
        "feed_lateness",
        "three days are in time and 99 of 100 rows make the percentile",
        {
            "device_days": [make_meter_reading()] * 98
            + [
                make_meter_reading(day(-3)),
                make_meter_reading(day(-4)),
                make_meter_reading(month=13),
            ]
        },
        "row_count missed_rows p99_lag max_lag",
        [(100, 1, 3, 4)],
    ),
    QueryCase(
        "meter_gap_runs",
        "a day on which no machine reports neither counts nor ends a run",
        {
            "device_days": [
                make_meter_reading(),
                make_meter_reading(day(4), playcnt=None),
                *(make_meter_reading(day(n), devid=11) for n in (1, 3, 4, 5)),
            ]
        },
        "devid first_missed last_missed missed_days",
        [(10, day(1), day(3), 2)],
    ),
    QueryCase(
        "session_block_trace",
        "repeated listings multiply and only tables count card 0",
        {
            "ratings": [
                session(1, devid=12),
                session(2, ptnid=0, devtypid=3),
                session(3, ptnid=99, devid=11),
            ]
        },
        "ratingid slot_times hybrid_times table_times total_times",
        [(1, 2, 0, 0, 1), (2, 0, 0, 1, 0), (3, 0, 1, 0, 0)],
    ),
    QueryCase(
        "carded_total_bridge",
        "each cause has its sign and null seconds are none",
        {
            "ratings": [
                session(1),
                session(2, ptnid=0, devtypid=3),
                session(3, ptnid=99),
                *[session(4, ptnid=2)] * 2,
                session(5, devtypid=3, gameid=None),
                session(6, devid=77, timeondevsec=None),
            ]
        },
        "reason row_count seconds_gap",
        [
            ("machine_not_placed", 1, 0),
            ("no_card", 1, -600),
            ("patron_not_named", 1, -600),
            ("poker_or_no_game", 1, 600),
            ("repeated_key", 2, 1200),
        ],
    ),
    QueryCase(
        "pooled_vs_property_gaps",
        "two properties in a day are one pooled trip",
        {"ratings": [session(1), session(2, provider_abbr=None)]},
        "measure pooled_value summed_value",
        [("cardedslottrips", 1, 2), ("cardedtotaltrips", 1, 2)],
    ),
    QueryCase(
        "unreported_property_days",
        "an idle slot saves a day and a hybrid does not",
        {
            "device_days": [
                make_meter_reading(playcnt=0),
                make_meter_reading(day(1), devid=11),
            ],
            "table_shifts": [
                shift(),
                shift(day(1), closer=7),
                shift(provider_abbr=None, closer=3),
            ],
        },
        "gamingday reason blocks lost_win",
        [
            (DAY, "null_key", ["table_games"], 3),
            (day(1), "no_slot_rows", ["hybrid_machines", "table_games"], 107),
        ],
    ),
    QueryCase(
        "masked_table_win",
        "only an amount that every shift lacks masks the win",
        {
            "table_shifts": [
                shift(fill=None, closer=9),
                shift(fill=None, opener=2, marker=None),
                shift(day(1)),
            ]
        },
        "gamingday missing_columns shift_rows known_win",
        [(DAY, ["fill"], 2, 7)],
    ),
    QueryCase(
        "slot_overstatement",
        "a resent reading of a machine that is listed twice counts four times",
        {
            "device_days": [
                make_meter_reading(devid=12),
                make_meter_reading(devid=12, loadtime=at(1)),
                make_meter_reading(devid=11),
                make_meter_reading(playcnt=-1),
            ]
        },
        "reported_ci single_match_ci distinct_ci surplus_matches",
        [(400, 200, 100, 3)],
    ),
    QueryCase(
        "free_play_exclusions",
        "a missing rate outranks missing points",
        {
            "patron_days": [
                redemption(),
                redemption(gstid="043", eprused=None),
                redemption(noncashableused=None),
            ]
        },
        "gstid reason points noncashable",
        [("043", "no_rate", None, 5), ("43", "no_credit", 800, None)],
    ),
]

FLOOR_CASES = [
    QueryCase(
        "machine_win_zone_as_of",
        "a move counts for its whole day and a tie goes to the greater zone",
        {
            "device_days": [make_meter_reading(day(-1)), make_meter_reading()],
            "device_moves": [
                move(10, zone, at(12 * HOUR - 1)) for zone in (1, 2, None)
            ],
        },
        "gamingday class_then class_now",
        [(day(-1), "none", "slot"), (DAY, "hybrid", "slot")],
    ),
    QueryCase(
        "daily_operating_ratios",
        "a ratio over 0 is null",
        {
            "device_days": [make_meter_reading(coinoutamt=80)],
            "table_shifts": [shift(closer=10)],
            "patron_days": [redemption()],
        },
        "total_win net_win slot_hold win_per_unit table_hold carded_share win_per_trip",
        [(30, 24, 0.2, 20.0, None, 0.0, None)],
    ),
    QueryCase(
        "win_trend_to_date",
        "the day a week ago is outside the last seven days",
        {
            "device_days": [
                make_meter_reading(day(offset), coininamt=win)
                for offset, win in ((6, 1), (7, 10), (13, 100))
            ]
        },
        "gamingday month_to_date year_to_date last_7_days week_change",
        [
            (day(6), 1, 1, 1, None),
            (day(7), 11, 11, 11, None),
            (JULY, 100, 111, 110, 99),
        ],
    ),
    QueryCase(
        "zone_performance",
        "an idle slot is a unit and an idle hybrid is not",
        {
            "device_days": [
                make_meter_reading(devid=devid, playcnt=n, coininamt=60 * n)
                for devid in (10, 11)
                for n in (0, 1)
            ]
        },
        "zonename unit_days win_per_unit floor_index",
        [("MAIN", 2, 30.0, 0.75), ("WT", 1, 60.0, 1.5)],
    ),
    QueryCase(
        "machine_win_ranking",
        "half a cent rounds up into a tie and an unknown win has no rank",
        {
            "device_days": [
                make_meter_reading(MAY),
                make_meter_reading(),
                make_meter_reading(devid=11),
                make_meter_reading(day(1), devid=11, coininamt=99.99),
                make_meter_reading(devid=12, coininamt=5),
                make_meter_reading(devid=13, metjp=None),
            ]
        },
        "month_start devid win_rank previous_rank",
        [
            (MAY, 10, 1, None),
            (JUNE, 10, 1, 1),
            (JUNE, 11, 1, None),
            (JUNE, 12, 3, None),
            (JUNE, 13, None, None),
        ],
    ),
    QueryCase(
        "meter_outliers",
        "exactly ten spreads away is no outlier",
        {
            "device_days": [
                make_meter_reading(coininamt=amount)
                for amount in (90, 99, 99, 100, 101, 101, 110.01)
            ]
        },
        "coininamt usual_ci spread",
        [(Decimal("110.01"), 100, 1)],
    ),
    QueryCase(
        "table_hold_by_game",
        "amounts are totalled apart and no drop gives no hold",
        {
            "table_shifts": [
                shift(posteddrop=40, fill=None),
                shift(fill=30, devid=None),
                shift(shiftnum=None, closer=5),
            ]
        },
        "shiftnum table_count total_drop win hold_ratio",
        [(1, 1, 40, 10, 0.25), (None, 1, 0, 5, None)],
    ),
    QueryCase(
        "chip_count_breaks",
        "corrections count and an unknown close is not skipped",
        {
            "table_shifts": [
                shift(closer=10),
                shift(shiftnum=2, opener=8, opener_adj=2, closer=None),
                shift(shiftnum=3, opener=99, closer=5),
                shift(day(9), opener=4),
            ]
        },
        "gamingday previous_shiftnum difference",
        [(day(9), 3, -1)],
    ),
    QueryCase(
        "rated_vs_posted_drop",
        "equal amounts are in order and a cent more is not",
        {
            "ratings": [
                session(table_id, devid=table_id, devtypid=3)
                for table_id in (1, 2, 3, 4)
            ],
            "table_shifts": [
                shift(devid=n, posteddrop=drop)
                for n, drop in ((1, 100), (2, 99.99), (3, None), (5, 0))
            ],
        },
        "devid verdict",
        [(1, "ok"), (2, "over"), (3, "unknown"), (4, "no_shift"), (5, "no_rating")],
    ),
    QueryCase(
        "hourly_floor_occupancy",
        "overlaps count once and an end on the hour stays out of it",
        {
            "ratings": [
                session(1, at(-300)),
                session(2, at(100)),
                session(3, at(3000.9), devid=11),
            ]
        },
        "hour_start busy_devices busy_seconds",
        [(at(-HOUR), 1, 300), (NOON, 2, 1300)],
    ),
    QueryCase(
        "peak_concurrent_sessions",
        "touching sessions are not simultaneous but last night's are",
        {
            "ratings": [
                session(n, at(start))
                for n, start in enumerate((0, 600, 12 * HOUR - 1, 12 * HOUR))
            ]
            * 2
        },
        "start_date sessions_started peak_sessions peak_time",
        [(DAY, 3, 1, NOON), (day(1), 1, 2, at(12 * HOUR))],
    ),
    QueryCase(
        "device_flow_rank",
        "equal starts go by device and a night ends the walk",
        {
            "ratings": [
                session(1, devid=11),
                session(2),
                session(3, at(60)),
                session(4, at(days=1), devid=12),
            ]
        },
        "devid moves_in score",
        [(10, 1, 0.5), (11, 1, 0.5)],
    ),
    QueryCase(
        "machine_zone_effects",
        "a machine that triples after a move credits the zone",
        {
            "device_days": [
                make_meter_reading(day(-1)),
                make_meter_reading(),
                make_meter_reading(day(1), coininamt=300),
            ],
            "device_moves": [move(10, 1, NOON), move(10, 2, at(days=1))],
        },
        "zoneid row_count machine_level zone_factor",
        [(1, 1, 200.0, 0.5), (2, 1, 200.0, 1.5)],
    ),
]

PATRON_CASES = [
    QueryCase(
        "carded_total_cutoff_hour",
        "the day turns at six sharp",
        {
            "ratings": [
                session(1),
                session(2, at(18 * HOUR - 0.5)),
                session(3, at(18 * HOUR), ptnid=2),
            ]
        },
        "gamingday cardedtotaltrips cardedtotalsec",
        [(DAY, 1, 1200), (day(1), 1, 1200)],
    ),
    QueryCase(
        "carded_monthly_totals",
        "a null property is a group and not a subtotal",
        {"ratings": [session(1), session(2, provider_abbr=None)]},
        "grain provider_abbr trips win",
        [("all", None, 1, 120), ("month", None, 1, 120)]
        + [
            (grain, provider, 1, 60)
            for grain in ("property", "property_month")
            for provider in ("A", None)
        ],
    ),
    QueryCase(
        "patron_trip_table",
        "another property on the same day is no earlier trip",
        {
            "ratings": [
                session(1, at(days=-4)),
                session(2, provider_abbr="B"),
                session(3),
                session(3, devtypid=3),
            ]
        },
        "gamingday provider_abbr session_count played days_since_last",
        [
            (day(-4), "A", 1, "machines", None),
            (DAY, "A", 1, "both", 4),
            (DAY, "B", 1, "machines", 4),
        ],
    ),
    QueryCase(
        "top_patrons_monthly",
        "a tie for the last place goes to the smaller card",
        {
            "ratings": [
                session(ptnid, ptnid=ptnid, totwalkwith=500 if ptnid > 1 else None)
                for ptnid in range(1, 23)
            ]
        },
        "place ptnid win",
        [(rank, rank + 1, -400) for rank in range(1, 21)],
    ),
    QueryCase(
        "patron_worth_deciles",
        "tied patrons take separate places",
        {
            "ratings": [
                session(1),
                session(2, ptnid=2),
                session(3, ptnid=3, totbuyin=0),
                session(4, ptnid=99),
            ]
        },
        "ptnid place decile running_win",
        [(1, 1, 1, 60), (2, 2, 4, 120), (3, 3, 7, 80)],
    ),
    QueryCase(
        "signup_cohort_retention",
        "the first enrolment counts and earlier play does not",
        {
            "signups": [
                {"ptnid": n, "lastname": "Ames", "anndate": at(days=d)}
                for n, d in ((1, 12), (1, 13), (2, 0))
            ],
            "ratings": [session(1, at(days=-30)), session(2), session(3, at(days=13))],
        },
        "cohort_month months_since cohort_size retention",
        [(JUNE, 0, 2, 0.5), (JUNE, 1, 2, 0.5)],
    ),
    QueryCase(
        "cross_property_overlap",
        "spelling separates properties and null is none",
        {
            "ratings": [session(ptnid, ptnid=ptnid) for ptnid in (1, 2, 3)]
            + [
                session(ptnid, at(days=ptnid - 1), ptnid=ptnid, provider_abbr="a")
                for ptnid in (1, 2, 4)
            ]
            + [session(9, provider_abbr=None)]
        },
        "provider_a provider_b shared_patrons same_day_patrons overlap_ratio",
        [("A", "a", 2, 1, 0.5)],
    ),
    QueryCase(
        "free_play_reinvestment",
        "half a millionth rounds up and no win gives no ratio",
        {
            "patron_days": [
                redemption(),
                redemption(JULY, eprused=0.01, noncashableused=0),
            ],
            "ratings": [session(1)],
        },
        "month_start free_play win reinvestment",
        [(JUNE, 6, 60, 0.1), (JULY, Decimal("0.000013"), 0, None)],
    ),
    QueryCase(
        "overlapping_card_sessions",
        "touching is no overlap but a microsecond is",
        {
            "ratings": [
                session(1),
                session(1),
                session(2, at(600)),
                session(3, at(1199.999999)),
            ]
        },
        "ratingid overlap_count",
        [(2, 1), (3, 1)],
    ),
    QueryCase(
        "frequent_game_sets",
        "two trips make a set and single games dilute it",
        {
            "ratings": [
                session(0, at(days=n), gameid=g)
                for n, games in enumerate(["ab", "abc", *"dd"])
                for g in games
            ]
        },
        "games trips lift",
        [(["a", "b"], 2, 2.0)],
    ),
    QueryCase(
        "merged_account_survivors",
        "the smallest target wins and a loop has no survivor",
        {
            "patrons": [
                {"ptnid": ptnid, "mergedto": target}
                for ptnid, target in ((1, 2), (1, 4), (2, 9), (3, 3), (4, 5), (5, 4))
            ]
        },
        "ptnid survivor hops",
        [(1, 9, 2), (2, 9, 1), (3, 3, 0), (4, None, None), (5, None, None)],
    ),
    QueryCase(
        "trips_by_person",
        "two cards of one person make one trip",
        {
            "patrons": [
                {"ptnid": 1, "lastname": "Ames", "mergedto": 2},
                {"ptnid": 2, "lastname": "Ames"},
            ],
            "ratings": [session(1), session(2, ptnid=2)],
        },
        "account_trips person_trips retired_trips",
        [(2, 1, 1)],
    ),
    QueryCase(
        "companion_groups",
        "300 seconds meet and a microsecond more does not, nor do two dates link",
        {
            "ratings": [
                session(0, at(offset, days), ptnid=ptnid, devid=table_id, devtypid=3)
                for ptnid, table_id, offset, num_days in [
                    (1, 50, 0, 3),
                    (2, 50, 0, 3),
                    (3, 50, 300, 3),
                ]
                + [(4, 50, 600.000001, 3), (9, 50, -300, 3)]
                + [(5, 51, 0, 2), (6, 51, 0, 2), (7, 52, 0, 3), (8, 52, 0, 3)]
                for days in range(num_days)
            ]
        },
        "ptnid group_id group_size companions",
        [
            (1, 1, 4, 3),
            (2, 1, 4, 3),
            (3, 1, 4, 2),
            (7, 7, 2, 1),
            (8, 7, 2, 1),
            (9, 1, 4, 2),
        ],
    ),
    QueryCase(
        "split_cash_watchlist",
        "the span is three days and its total must pass the threshold",
        {
            "ratings": [
                session(n, at(days=n), cashbuyin=cash)
                for n, cash in ((0, 10_000), (2, 0.01), (3, 9999.99))
            ]
        },
        "gamingday cash_total parts",
        [(day(2), Decimal("10000.01"), 2)],
    ),
    QueryCase(
        "free_play_without_play",
        "credit counts at an unrated site and beside null points",
        {
            "patron_days": [
                redemption(),
                redemption(day(1), gstid="7"),
                redemption(day(2), eprused=None),
                redemption(day(3), noncashableused=None),
                redemption(day(4), eprused=0, noncashableused=None),
            ],
            "ratings": [session(1), session(2, at(days=1), provider_abbr="B")],
        },
        "day_count points_value unrated_points credit",
        [(3, 1, 800, 10)],
    ),
    QueryCase(
        "monthly_patron_flow",
        "nobody is lost to a month that the feed does not have",
        {
            "ratings": [
                session(0, datetime(2021, month, day_of_month), ptnid=ptnid)
                for ptnid, month, day_of_month in (
                    (1, 4, 1),
                    (1, 6, 1),
                    (2, 6, 1),
                    (2, 7, 1),
                    (3, 7, 4),
                )
            ]
        },
        "month_start first_seen kept won_back lost_next_month next_month_days",
        [
            (date(2021, 4, 1), 1, 0, 0, None, 0),
            (JUNE, 1, 0, 1, 1, 2),
            (JULY, 1, 1, 0, None, 0),
        ],
    ),
    QueryCase(
        "patron_theoretical_win",
        "luck does not matter, uncarded play sets the hold and a void is gone",
        {
            "ratings": [
                session(ptnid, ptnid=ptnid, gameid=None, totwalkwith=90 * ptnid)
                for ptnid in (0, 1, 2)
            ]
            + [session(3), session(3, status="VOID", loadtime=at(1))]
        },
        "ptnid actual_win theoretical_win",
        [(1, 10, 10.0), (2, -80, 10.0)],
    ),
    QueryCase(
        "offer_holdout_results",
        "an offer lasts 28 days and a listing in both arms is offered",
        {
            "offers": [
                {"offerid": ptnid, "ptnid": ptnid, "amount": 5, "arm": arm}
                | make_date_fields(DAY)
                for arm, ptnids in (
                    ("OFFERED", (1, 2)),
                    ("HELD_OUT", (2, 3, 4)),
                    ("offered", (5,)),
                )
                for ptnid in ptnids
            ],
            "ratings": [session(days, at(days=days)) for days in (-1, 0, 27, 28)],
        },
        "measure offered_count held_out_count effect standard_error",
        [("buy_in", 2, 2, 100.0, 100.0), ("trips", 2, 2, 1.0, 1.0)],
    ),
]
CASES = AUDIT_CASES + FLOOR_CASES + PATRON_CASES


@pytest.fixture(scope="module")
def case_results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(case: QueryCase) -> list[tuple]:
        location = write_tables(base_dir / case.query, **DIMENSIONS | case.tables)
        return to_sorted_rows(
            QUERIES[case.query](spark.newSession(), location).select(
                *case.columns.split()
            )
        )

    yield from precompute_test_results(request, run_case)


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case.query}: {case.point}")
def test_query_returns_expected_rows(request, case_results, case):
    expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in case.expected
    ]
    assert case_results[request.node.name].result() == expected


def test_cases_cover_all_exact_audit_floor_and_patron_queries():
    packages = ("audits", "floor", "patrons")
    query_names = {
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in packages
    }
    assert query_names - {case.query for case in CASES} == {"source_column_profile"}
