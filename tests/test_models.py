"""Tests for models on holdout periods, synthetic data with known effects, and insufficient training data."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from floortally import load_table
from floortally.functions.dates import gaming_day
from floortally.functions.formulas import TABLE_WIN
from floortally.models import (
    forecast,
    outlook,
    queries,
    recommendations,
    segments,
    sql,
    uplift,
)
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.tables import DAY, NOON, make_dataframe, make_date_fields, session


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("model", "learned", "statement"),
    [
        pytest.param(queries.patron_lapse_risk, "risk", sql.LAPSE_OUTCOMES, id="lapse"),
        pytest.param(
            queries.patron_future_worth,
            "predicted_buy_in",
            sql.BUY_IN_OUTCOMES,
            id="worth",
        ),
        pytest.param(
            queries.machine_coin_in_forecast,
            "forecast_ci",
            sql.COIN_IN_OUTCOMES,
            id="forecast",
        ),
        pytest.param(
            queries.patron_segments, "segment", sql.PATRON_PROFILES, id="segments"
        ),
    ],
)
def test_rows_and_observed_columns_match_reference_sql(
    request, spark, dataset, model, learned, statement
):
    location = request.getfixturevalue(dataset)
    assert_results_equal(
        model(spark, location).drop(learned), run_sql(location, statement)
    )


def test_lapse_risk_beats_trip_count_baseline(spark, sample, tmp_path):
    result = queries.patron_lapse_risk(spark, sample, quality_path=str(tmp_path))
    patrons = result.toPandas()
    auc = roc_area(patrons.risk, patrons.lapsed)
    assert patrons.risk.between(0, 1).all()
    assert auc > roc_area(-patrons.recent_trips, patrons.lapsed)
    assert ((patrons.risk - patrons.lapsed) ** 2).mean() < patrons.lapsed.var(ddof=0)
    assert spark.read.json(str(tmp_path)).first().roc_area == pytest.approx(
        auc, abs=0.005
    )


def test_future_worth_beats_run_rate_baseline(spark, sample, tmp_path):
    result = queries.patron_future_worth(spark, sample, quality_path=str(tmp_path))
    patrons = result.toPandas().astype(float)
    log_actual = np.log1p(patrons.actual_buy_in)
    msle = ((np.log1p(patrons.predicted_buy_in) - log_actual) ** 2).mean()
    assert (patrons.predicted_buy_in >= 0).all()
    assert msle < min(
        log_actual.var(ddof=0),
        ((np.log1p(patrons.recent_buy_in / 2) - log_actual) ** 2).mean(),
    )
    assert spark.read.json(str(tmp_path)).first().squared_log_error == pytest.approx(
        msle
    )


def test_forecast_beats_recent_mean_baseline(spark, sample, tmp_path):
    result = queries.machine_coin_in_forecast(spark, sample, quality_path=str(tmp_path))
    predictions = result.drop("gamingday").toPandas().astype(float)
    mae = (predictions.forecast_ci - predictions.actual_ci).abs().mean()
    assert (predictions.forecast_ci >= 0).all()
    assert mae < (predictions.recent_mean - predictions.actual_ci).abs().mean()
    assert spark.read.json(str(tmp_path)).first().absolute_error == pytest.approx(mae)


def get_machine_games_by_patron(location: str, condition: str) -> dict[int, set[str]]:
    statement = f"""SELECT ptnid, list(DISTINCT gameid) FROM {sql.PLAY_BY_AGE}
                    WHERE devtypid < 3 AND gameid IS NOT NULL AND {condition} GROUP BY 1"""
    return {
        ptnid: set(games)
        for ptnid, games in to_sorted_rows(run_sql(location, statement))
    }


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_recommends_unplayed_games_to_each_patron_in_score_order(
    request, spark, dataset
):
    location = request.getfixturevalue(dataset)
    history = get_machine_games_by_patron(location, "days_ago >= 0")
    all_games = set().union(*history.values())
    rows_by_patron = {ptnid: [] for ptnid in history}
    for row in queries.game_recommendations(spark, location).orderBy("place").collect():
        rows_by_patron[row.ptnid].append(row)
    for ptnid, rows in rows_by_patron.items():
        unplayed_games = all_games - history[ptnid]
        assert [row.place for row in rows] == list(
            range(1, min(5, len(unplayed_games)) + 1)
        )
        assert len({row.gameid for row in rows} & unplayed_games) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, sample, tmp_path):
    history = get_machine_games_by_patron(sample, "days_ago >= 0")
    holdout = get_machine_games_by_patron(sample, "days_ago < 0")
    player_counts = pd.Series(
        [game for games in history.values() for game in games]
    ).value_counts()
    games_by_popularity = sorted(
        player_counts.index, key=lambda game: (-player_counts[game], game)
    )
    baseline_hits = sum(
        len(
            holdout.get(ptnid, set()).intersection(
                [game for game in games_by_popularity if game not in games][:5]
            )
        )
        for ptnid, games in history.items()
    )
    predictions = queries.game_recommendations(
        spark, sample, quality_path=str(tmp_path)
    ).collect()
    hits = sum(row.gameid in holdout.get(row.ptnid, ()) for row in predictions)
    metrics = spark.read.json(str(tmp_path)).first()
    assert (metrics.hits, metrics.most_popular_hits) == (hits, baseline_hits)
    assert hits > baseline_hits


def test_segments_have_lower_inertia_than_single_feature_quintiles(spark, sample):
    result = queries.patron_segments(spark, sample)
    patrons = result.orderBy("ptnid").toPandas()
    features = np.column_stack(
        [np.log(patrons.trips), np.log(patrons.buy_in_per_trip), patrons.table_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                ((features - features[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in range(5)
            ]
        )

    def compute_inertia(labels: np.ndarray) -> float:
        return compute_squared_distances(labels)[np.arange(len(features)), labels].sum()

    segment_labels = patrons.segment.to_numpy()
    quintile_labels = [
        feature.argsort(kind="stable").argsort() * 5 // len(features)
        for feature in features.T
    ]
    assert set(segment_labels) == set(range(5))
    assert (
        compute_squared_distances(segment_labels).argmin(axis=1) == segment_labels
    ).mean() >= 0.95
    assert compute_inertia(segment_labels) < min(map(compute_inertia, quintile_labels))
    assert (
        np.log(patrons.trips * patrons.buy_in_per_trip)
        .groupby(segment_labels)
        .mean()
        .is_monotonic_increasing
    )


@pytest.mark.parametrize(
    ("model", "feed", "cutoff", "columns"),
    [
        (outlook.lapse_risk, "ratings", queries.PATRON_CUTOFF, "ptnid risk"),
        (
            outlook.future_worth,
            "ratings",
            queries.PATRON_CUTOFF,
            "ptnid predicted_buy_in",
        ),
        (
            recommendations.game_recommendations,
            "ratings",
            queries.PATRON_CUTOFF,
            "ptnid place gameid score",
        ),
        (
            forecast.coin_in_forecast,
            "device_days",
            queries.MACHINE_CUTOFF,
            "devid gamingday forecast_ci",
        ),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, sample, model, feed, cutoff, columns
):
    df = load_table(spark, sample, feed)
    full_predictions, pre_cutoff_predictions = (
        model(input_df, cutoff).predictions
        for input_df in (df, df.where(gaming_day(feed) <= cutoff))
    )
    assert_results_equal(
        full_predictions.select(*columns.split()),
        pre_cutoff_predictions.select(*columns.split()),
    )


@pytest.mark.parametrize("week", [[1, 1, 1, 1, 2, 3, 2], [1, 1, 1, 1, 1, 50, 1]])
def test_forecast_learns_weekly_seasonality_and_ignores_meter_outlier(spark, week):
    days = [queries.MACHINE_CUTOFF + timedelta(days=offset) for offset in range(-27, 8)]
    meters = [
        make_date_fields(day)
        | {"devid": devid, "playcnt": 1, "coininamt": 100 * devid * week[day.weekday()]}
        for devid in range(1, 6)
        for day in days
    ]
    meters += [
        meters[0] | {"coininamt": 10**9},
        meters[1] | {"devid": None},
        meters[2] | {"month": 13},
    ]
    backtest = forecast.coin_in_forecast(
        make_dataframe(spark, "device_days", meters), queries.MACHINE_CUTOFF
    )
    assert backtest.quality["readings"] == 35
    assert backtest.quality["absolute_error"] == pytest.approx(0, abs=1e-6)


def test_top_recommendation_is_unplayed_game_in_preference_group(spark):
    """Each patron has played three of the four games in their preference group. One group has more patrons."""
    unplayed_by_patron = {
        ptnid: f"{'a' if ptnid <= 60 else 'b'}{ptnid % 4}" for ptnid in range(1, 101)
    }
    patron_games = [
        (ptnid, f"{unplayed[0]}{number}")
        for ptnid, unplayed in unplayed_by_patron.items()
        for number in range(4)
    ]
    sessions = [
        session(0, ptnid=ptnid, gameid=game)
        for ptnid, game in patron_games
        if game != unplayed_by_patron[ptnid]
    ]
    sessions += [session(0, gameid=None), session(0, ptnid=0, gameid="uncarded")]
    predictions = recommendations.game_recommendations(
        make_dataframe(spark, "ratings", sessions), DAY
    ).predictions
    assert (
        dict(predictions.where("place = 1").select("ptnid", "gameid").collect())
        == unplayed_by_patron
    )


def test_patron_similarity_uses_non_favourite_games(spark):
    """All patrons share the same top three games, so only their other games separate the two preference groups."""
    unplayed_by_patron = {
        ptnid: f"{'a' if ptnid <= 60 else 'b'}{ptnid % 6}" for ptnid in range(1, 101)
    }
    patron_games = [
        (ptnid, f"{unplayed[0]}{number}")
        for ptnid, unplayed in unplayed_by_patron.items()
        for number in range(6)
    ]
    patron_games += [
        (ptnid, favourite) for ptnid in unplayed_by_patron for favourite in "xyz" * 2
    ]
    sessions = [
        session(0, ptnid=ptnid, gameid=game)
        for ptnid, game in patron_games
        if game != unplayed_by_patron[ptnid]
    ]
    predictions = recommendations.game_recommendations(
        make_dataframe(spark, "ratings", sessions), DAY
    ).predictions
    assert (
        dict(predictions.where("place = 1").select("ptnid", "gameid").collect())
        == unplayed_by_patron
    )


def test_known_segments_are_recovered_and_numbered_by_buy_in(spark):
    profiles = [(1, 10, 1), (1, 200, 3), (20, 50, 1), (1, 9000, 1), (20, 5000, 3)]
    sessions = [
        session(
            0,
            NOON - timedelta(days=trip),
            ptnid=1 + 10 * segment + member,
            totbuyin=buy_in + member,
            devtypid=device_type,
        )
        for segment, (trips, buy_in, device_type) in enumerate(profiles)
        for member in range(10)
        for trip in range(trips)
    ]
    assignments = (
        segments.patron_segments(make_dataframe(spark, "ratings", sessions))
        .select("ptnid", "segment")
        .collect()
    )
    assert dict(assignments) == {ptnid: (ptnid - 1) // 10 for ptnid in range(1, 51)}


def test_lapsed_patrons_have_higher_risk_and_lower_future_worth(spark):
    """Patrons with odd IDs visit every week. Patrons with even IDs visit only once."""
    weeks = [
        datetime(2021, 7, 4) - timedelta(weeks=weeks_ago) for weeks_ago in range(16)
    ]
    sessions = [
        session(0, week, ptnid=ptnid) for ptnid in range(1, 97, 2) for week in weeks
    ]
    sessions += [
        session(0, weeks[ptnid // 2 % 16], ptnid=ptnid) for ptnid in range(2, 97, 2)
    ]
    ratings = make_dataframe(spark, "ratings", sessions)
    for patron in outlook.lapse_risk(
        ratings, queries.PATRON_CUTOFF
    ).predictions.collect():
        assert patron.risk == pytest.approx(1 - patron.ptnid % 2, abs=0.1)
    for patron in outlook.future_worth(
        ratings, queries.PATRON_CUTOFF
    ).predictions.collect():
        assert patron.predicted_buy_in == pytest.approx(
            400 * (patron.ptnid % 2), abs=10
        )


@pytest.mark.parametrize(
    "after",
    [datetime(2021, 6, 1), datetime(2021, 6, 20)],
    ids=["same trip", "weeks later"],
)
def test_uplift_recovers_known_effect_despite_confounding(spark, after):
    """High spenders get more free play, but it only raises buy-in for new members, by 8 per unit of free play."""
    rng = Random(6)
    sessions = []
    redemptions = []
    signups = []
    before = datetime(2021, 5, 1)
    redeemed_at = datetime(2021, 6, 1)
    for ptnid in range(1, 2001):
        pre_spend = rng.randrange(200, 3000)
        is_new = ptnid % 2 == 0
        free_play = pre_spend // 20 + rng.randrange(40)
        post_spend = pre_spend + (8 * free_play if is_new else 0) + rng.randrange(100)
        sessions.append(session(ptnid, before, ptnid=ptnid, totbuyin=pre_spend))
        sessions.append(session(-ptnid, after, ptnid=ptnid, totbuyin=post_spend))
        redemptions.append(
            {"ptnid": ptnid, "gstid": "43", "eprused": 0, "noncashableused": free_play}
            | make_date_fields(redeemed_at)
        )
        signups.append(
            {"ptnid": ptnid, "anndate": NOON - timedelta(days=60 if is_new else 900)}
        )

    tables = {"patron_days": redemptions, "ratings": sessions, "signups": signups}
    dataframes = {
        name: make_dataframe(spark, name, rows) for name, rows in tables.items()
    }
    patrons = uplift.estimate_free_play_uplift(
        **dataframes, cutoff=date(2021, 6, 6)
    ).toPandas()

    new_members = patrons[patrons.ptnid % 2 == 0]
    existing_members = patrons[patrons.ptnid % 2 == 1]
    assert len(patrons) == 2000
    assert new_members.uplift.mean() == pytest.approx(8, abs=0.5)
    assert existing_members.uplift.mean() == pytest.approx(0, abs=0.5)
    assert (new_members.advice == "more").all()
    assert (existing_members.advice == "less").all()
