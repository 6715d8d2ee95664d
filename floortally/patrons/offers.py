"""Measure the causal effect of free-play mailings against a randomized holdout group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from floortally.functions.dates import with_valid_gaming_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded
from floortally.ingest.sessions import latest_messages
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules

OFFERED, HELD_OUT = "OFFERED", "HELD_OUT"
OFFER_DAYS = 28


def holdout_results(
    offers: DataFrame,
    ratings: DataFrame,
    offer_days: int = OFFER_DAYS,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each arm's mean, the difference in means and its standard error, per mailing and measure (trips or buy-in).

    Each patron counts once per mailing, in the offered arm if any of their rows says so. Sessions are
    deduplicated to their latest message and limited to the offer window. Patrons with no play count as 0.
    """
    assignments = (
        with_valid_gaming_day(
            offers.filter(is_carded(rules) & col("arm").isin(OFFERED, HELD_OUT)).filter(
                "amount > 0"
            ),
            "offers",
        )
        .groupBy("ptnid", col("gamingday").alias("offer_date"))
        .agg(bool_or(col("arm") == OFFERED).alias("offered"))
    )
    # Pre-aggregate to one row per card and day so that a shared house card does not skew the join.
    trips = (
        dated_carded_play(latest_messages(ratings, rules), rules)
        .groupBy(col("ptnid").alias("card"), "gamingday")
        .agg(*named_exprs(buy_in="sum(greatest(totbuyin, 0))"))
    )
    in_offer_window = expr(
        f"card = ptnid AND datediff(gamingday, offer_date) BETWEEN 0 AND {offer_days - 1:d}"
    )
    outcomes = (
        assignments.join(trips, in_offer_window, "left")
        .groupBy("ptnid", "offer_date", "offered")
        .agg(
            *named_exprs(
                trips="double(count(gamingday))",
                buy_in="double(coalesce(sum(buy_in), 0))",
            )
        )
        .unpivot(["offer_date", "offered"], ["trips", "buy_in"], "measure", "value")
        .selectExpr(
            "*",
            "IF(offered, value, NULL) AS with_offer",
            "IF(offered, NULL, value) AS without",
        )
    )
    return outcomes.groupBy("offer_date", "measure").agg(
        *named_exprs(
            offered_count="count(with_offer)",
            held_out_count="count(without)",
            offered_mean="avg(with_offer)",
            held_out_mean="avg(without)",
            effect="avg(with_offer) - avg(without)",
            standard_error="""sqrt(try_divide(var_samp(with_offer), count(with_offer))
                                 + try_divide(var_samp(without), count(without)))""",
        )
    )
