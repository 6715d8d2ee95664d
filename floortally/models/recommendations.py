"""Recommend machine games to each patron based on the play of patrons with a similar history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from floortally.functions.dates import with_valid_gaming_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded_machine_play
from floortally.models.backtest import BacktestResult
from floortally.operators.joins import join_null_safe, union_all
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import (
    materialize,
    materialize_as_files,
    make_run_path,
)

# Model size: the maximum number of preference groups and the number of hashed features used to cluster them.
MAX_PREFERENCE_GROUPS = 256
PREFERENCE_DIMENSIONS = 1 << 12
# Weight of global popularity, relative to a weight of 1 for the patron's preference group.
GLOBAL_POPULARITY_WEIGHT = 0.5
# Pseudo-count added to each audience's size so that very small audiences do not dominate.
SHRINKAGE = 10


def game_recommendations(
    ratings: DataFrame, cutoff: date, places: int = 5, rules: HouseRules = DEFAULT_RULES
) -> BacktestResult:
    """Rank the top unplayed games for each patron with play up to the cutoff.

    Patrons are clustered by their full game history. Each belongs to two *audiences*: their preference
    group and all patrons. A game's score is the larger weighted share of either audience that played it.
    Cost scales with the games played, not with patron pairs or the patron-game cross product.
    """
    sessions = with_valid_gaming_day(
        ratings.filter(is_carded_machine_play(rules)).filter("gameid IS NOT NULL"),
        "ratings",
    )
    in_training_period = col("gamingday") <= cutoff
    session_counts = materialize(
        sessions.groupBy("ptnid", "gameid").agg(
            count_if(in_training_period).alias("sessions")
        )
    )
    history = session_counts.filter("sessions > 0")
    holdout = session_counts.filter("sessions = 0")

    members = materialize(_assign_audiences(history))
    rankings = materialize_as_files(
        _rank_games_by_audience(members, history),
        make_run_path(ratings.sparkSession, "game_charts"),
    )
    recommendations = materialize(
        _top_unplayed_games(members, rankings, history, places)
    )
    baseline = _top_unplayed_games(
        members.filter("audience IS NULL"), rankings, history, places
    )

    predictions = union_all(
        [
            recommendations.withColumn("learned", lit(True)),
            baseline.withColumn("learned", lit(False)),
        ]
    )
    hits = predictions.join(holdout, ["ptnid", "gameid"], "left_semi")
    metrics = hits.select(
        *named_exprs(
            hits="count_if(learned)", most_popular_hits="count_if(NOT learned)"
        )
    ).first()
    return BacktestResult(cutoff, recommendations, metrics.asDict())


def _assign_audiences(history: DataFrame) -> DataFrame:
    """Return each patron's audiences and number of games played. A null audience means all patrons."""
    # Log-scaled term frequency: repeat a game once more for every doubling of its session count.
    game_terms_sql = "flatten(sort_array(collect_list(array_repeat(gameid, 1 + int(log2(sessions))))))"
    # Fix the partitioning so that the seeded clustering depends only on the history.
    num_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patron_games = (
        history.repartition(num_partitions, "ptnid")
        .groupBy("ptnid")
        .agg(*named_exprs(games=game_terms_sql, games_played="count(*)"))
    )
    hashing_tf = HashingTF(
        inputCol="games", outputCol="features", numFeatures=PREFERENCE_DIMENSIONS
    )
    patrons = materialize(
        hashing_tf.transform(patron_games.sortWithinPartitions("ptnid"))
    )

    num_distinct_histories = patrons.selectExpr(
        "count(DISTINCT xxhash64(games))"
    ).first()[0]
    if num_distinct_histories:
        num_clusters = min(
            max(round(num_distinct_histories**0.5 / 2), 2), MAX_PREFERENCE_GROUPS
        )
        patrons = (
            KMeans(k=num_clusters, distanceMeasure="cosine", maxIter=12, seed=1)
            .fit(patrons)
            .transform(patrons)
        )
    else:
        patrons = patrons.withColumn("prediction", lit(0))
    audiences_sql = f"stack(2, prediction, 1D, NULL, {GLOBAL_POPULARITY_WEIGHT}D) AS (audience, weight)"
    return patrons.selectExpr("ptnid", "games_played", audiences_sql)


def _rank_games_by_audience(members: DataFrame, history: DataFrame) -> DataFrame:
    """Rank the games played in each audience by the share of its members who played them."""
    audience_sizes = members.groupBy("audience").agg(*named_exprs(members="count(*)"))
    player_counts = (
        members.join(history, "ptnid")
        .groupBy("audience", "gameid")
        .agg(*named_exprs(players="count(*)"))
    )
    return join_null_safe(player_counts, audience_sizes, ["audience"]).selectExpr(
        "audience",
        "gameid",
        f"players / (members + {SHRINKAGE}) AS share",
        "CAST(row_number() OVER (PARTITION BY audience ORDER BY players DESC, gameid) AS bigint) AS position",
    )


def _top_unplayed_games(
    members: DataFrame, rankings: DataFrame, history: DataFrame, places: int
) -> DataFrame:
    """Return each patron's exact top unplayed games. Only the first ``games_played + places`` per ranking can qualify."""
    candidate_positions = members.selectExpr(
        "*", f"explode(sequence(1, games_played + {places:d})) AS position"
    )
    candidates = join_null_safe(candidate_positions, rankings, ["audience", "position"])
    rank_sql = "row_number() OVER (PARTITION BY ptnid ORDER BY score DESC, gameid)"
    return (
        union_all([candidates, history])
        .groupBy("ptnid", "gameid")
        .agg(*named_exprs(score="max(weight * share)", sessions="max(sessions)"))
        .filter("sessions IS NULL")
        .selectExpr("ptnid", f"{rank_sql} AS place", "gameid", "score")
        .filter(f"place <= {places:d}")
    )
