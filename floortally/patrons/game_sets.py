"""Frequent itemset mining for games played on the same trip."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from floortally.functions.formulas import named_exprs, sum_columns
from floortally.metrics.dimensions import filter_identified_patrons
from floortally.operators.joins import broadcast_if_small, join_lookup
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize


def frequent_game_sets(
    ratings: DataFrame,
    patrons: DataFrame,
    inverse_min_support: int = 1000,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Find frequent pairs and triples of games in the trips of identified patrons.

    An itemset must occur on at least two trips and have support of at least ``1 / inverse_min_support``.
    ``lift`` is its support divided by the support expected if its games were independent. Itemsets
    grow level by level, as in Apriori: only frequent games are paired, and only frequent pairs are
    extended. Trips with the same games are deduplicated into one weighted basket.
    """
    trips = (
        dated_carded_play(ratings.filter("gameid IS NOT NULL"), rules)
        .groupBy("ptnid", "provider_abbr", "gamingday")
        .agg(*named_exprs(games="sort_array(collect_set(gameid))"))
    )
    baskets = (
        filter_identified_patrons(trips, patrons, rules)
        .groupBy("games")
        .agg(*named_exprs(trips="count(*)"))
    )
    baskets = materialize(baskets.withColumn("basket", monotonically_increasing_id()))
    (trip_count,) = baskets.selectExpr("coalesce(sum(trips), 1)").first()
    is_frequent = col("trips") >= max(2, ceil(trip_count / inverse_min_support))

    basket_items = baskets.selectExpr("basket", "trips", "explode(games) AS gameid")
    game_support = (
        basket_items.groupBy("gameid")
        .agg(*sum_columns("trips"))
        .filter(is_frequent)
        .selectExpr("gameid", f"trips / {trip_count} AS share")
    )
    # Each candidate holds an itemset, its expected support, and the later games in the sorted basket that can extend it.
    empty_itemsets = (
        join_lookup(basket_items, game_support, "gameid", "inner")
        .groupBy("basket", "trips")
        .agg(*named_exprs(later="sort_array(collect_list(struct(gameid, share)))"))
        .selectExpr(
            "CAST(array() AS array<string>) AS games",
            "1D AS expected",
            "later",
            "trips",
        )
    )

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        lift_expr = f"sum(trips) / {trip_count} / max(expected)"
        return (
            candidates.groupBy("games")
            .agg(*named_exprs(lift=lift_expr), *sum_columns("trips"))
            .filter(is_frequent)
        )

    pair_candidates = _extend_itemsets(_extend_itemsets(empty_itemsets))
    frequent_pairs = materialize(find_frequent_itemsets(pair_candidates))
    pruned_candidates = join_lookup(
        pair_candidates,
        broadcast_if_small(frequent_pairs, frequent_pairs.count()),
        "games",
        "left_semi",
    )
    return frequent_pairs.unionByName(
        find_frequent_itemsets(_extend_itemsets(pruned_candidates))
    ).select("games", "trips", "lift")


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "*", "posexplode(later) AS (position, added)"
    ).selectExpr(
        "array_append(games, added.gameid) AS games",
        "expected * added.share AS expected",
        "slice(later, position + 2, size(later)) AS later",
        "trips",
    )
