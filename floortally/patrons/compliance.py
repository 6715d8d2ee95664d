"""Flag card activity for compliance and audit review."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floortally.functions.dates import with_valid_gaming_day, month_start
from floortally.functions.formulas import (
    MONEY,
    money_sum,
    named_exprs,
    point_shares,
    shares_as_money,
)
from floortally.functions.predicates import is_carded
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules


def detect_cash_structuring(
    ratings: DataFrame,
    threshold: Decimal | int = 10_000,
    window_days: int = 3,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Find cards whose rolling cash total exceeds the threshold while no single property-day in the window does.

    Cash split this way triggers no daily alert. Returns one row per card and day of play that ends such a
    window of ``window_days`` days. As in the alerts, each session counts once, at its maximum cash buy-in.
    """
    property_days = (
        dated_carded_play(ratings.filter("cashbuyin > 0"), rules)
        .groupBy("ptnid", *PROPERTY_DAY_KEYS, "ratingid")
        .agg(*named_exprs(cash="max(cashbuyin)"))
        .groupBy("ptnid", *PROPERTY_DAY_KEYS)
        .agg(*named_exprs(cash=f"CAST(sum(cash) AS {MONEY})"))
    )
    window = f"OVER (PARTITION BY ptnid ORDER BY unix_date(gamingday) RANGE {window_days - 1:d} PRECEDING)"
    rolling_exprs = named_exprs(
        cash_total=f"sum(cash) {window}",
        largest_part=f"max(cash) {window}",
        parts=f"count(*) {window}",
    )
    return (
        property_days.select("ptnid", "gamingday", *rolling_exprs)
        .filter((col("cash_total") > threshold) & (col("largest_part") <= threshold))
        .distinct()
    )


def find_free_play_without_sessions(
    patron_days: DataFrame, ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Sum free play per card, property and month over days when the card had no completed session at that property.

    Either the play was not tracked, so the report understates it, or someone else spent the reward.
    A day counts if it has any positive redemption. Unlike in the report, points and credit are summed
    independently: ``points_value`` in money, ``unrated_points`` at sites without a rate, and ``credit``.
    """
    trip_keys = ["ptnid", *PROPERTY_DAY_KEYS]
    redemptions = (
        with_valid_gaming_day(
            patron_days.filter(is_carded(rules)).filter("provider_abbr IS NOT NULL"),
            "patron_days",
        )
        .withColumn("shares", point_shares(rules))
        .groupBy(*trip_keys)
        .agg(
            *named_exprs(
                shares="sum(shares)",
                unrated="sum(IF(shares IS NULL, eprused, NULL))",
                credit="sum(noncashableused)",
                redeemed="bool_or(eprused > 0 OR noncashableused > 0)",
            )
        )
        .filter("redeemed")
    )
    return (
        redemptions.join(
            dated_carded_play(ratings, rules).select(*trip_keys).distinct(),
            trip_keys,
            "left_anti",
        )
        .groupBy("ptnid", "provider_abbr", month_start())
        .agg(
            *named_exprs(
                day_count="count(*)",
                points_value=shares_as_money("coalesce(sum(shares), 0)", rules),
                unrated_points=money_sum("coalesce(unrated, 0)"),
                credit=money_sum("coalesce(credit, 0)"),
            )
        )
    )
