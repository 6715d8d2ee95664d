"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from floortally.audits.queries import source_column_profile
from floortally.functions.sql import IS_CARDED_PLAY, IS_PLAY, SESSIONS
from floortally.sketches import queries
from floortally.sources.schemas import DIMENSIONS, FACTS, SCHEMAS
from tests.support.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_rolling_active_patrons_are_within_five_percent(spark, location):
    statement = f"""
        WITH trips AS (SELECT DISTINCT provider_abbr, gamingday, ptnid FROM {SESSIONS} WHERE {IS_CARDED_PLAY})
        SELECT d.provider_abbr, d.gamingday, count(*) FILTER (t.gamingday = d.gamingday), count(DISTINCT ptnid)
        FROM (SELECT DISTINCT provider_abbr, gamingday FROM trips) d
        JOIN trips t ON d.provider_abbr IS NOT DISTINCT FROM t.provider_abbr
          AND t.gamingday BETWEEN d.gamingday - 29 AND d.gamingday
        GROUP BY 1, 2"""
    estimates = to_sorted_rows(queries.approx_rolling_active_patrons(spark, location))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(location, statement)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert all(map(is_close, estimate[2:], exact[2:]))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, location):
    statement = " UNION ALL ".join(
        f"""SELECT provider_abbr, devtypid, '{measure}', list({measure}::DOUBLE ORDER BY {measure})
            FROM ratings WHERE {IS_PLAY} AND {measure} IS NOT NULL GROUP BY 1, 2"""
        for measure in ("timeondevsec", "totbuyin")
    )
    estimates = to_sorted_rows(queries.approx_session_quantiles(spark, location))
    for estimate, (*group_key, values) in zip(
        estimates, to_sorted_rows(run_sql(location, statement)), strict=True
    ):
        assert estimate[:4] == (*group_key, len(values))
        for probability, value in zip((0.5, 0.9, 0.99), estimate[4:], strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.002) * len(values) + 1
            assert (
                bisect_right(values, value) >= (probability - 0.002) * len(values) - 1
            )


def test_heavy_hitters_include_all_frequent_cards_and_no_rare_cards(spark, location):
    exact = dict(
        to_sorted_rows(
            run_sql(
                location,
                "SELECT ptnid, count(*) FROM ratings WHERE ptnid NOT NULL GROUP BY 1",
            )
        )
    )
    total = sum(exact.values())
    heavy_hitters = queries.approx_heavy_cards(spark, location).collect()
    assert {card for card, count in exact.items() if count >= 0.002 * total} <= {
        row.ptnid for row in heavy_hitters
    }
    for card, estimate, total_rows in heavy_hitters:
        assert exact[card] >= 0.001 * total
        assert abs(estimate - exact[card]) <= max(1, 0.0005 * total)
        assert total_rows == total


def test_profile_covers_every_column(spark, location):
    statement = " UNION ALL ".join(
        f"SELECT '{name}', '{column}', count(*), count(*) - count(t.{column}), count(DISTINCT t.{column}) FROM {name} t"
        for name in FACTS + DIMENSIONS
        for column in SCHEMAS[name].names
    )
    profile = to_sorted_rows(source_column_profile(spark, location))
    for estimate, exact in zip(
        profile, to_sorted_rows(run_sql(location, statement)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert is_close(estimate[4], exact[4])
