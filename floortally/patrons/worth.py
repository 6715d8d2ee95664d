"""Trip, play time and win metrics for loyalty members.

Each job pre-aggregates sessions to a few rows per patron before joining to the patrons table, so a
shared house card does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from floortally.functions.dates import (
    DATE_PART_COLUMNS,
    DAY_OF_MONTH_BITMASK,
    with_valid_gaming_day,
    month_start,
    add_seconds,
)
from floortally.functions.formulas import (
    HIGH_PRECISION_MONEY,
    MONEY,
    SESSION_WIN,
    free_play_shares,
    money_sum,
    named_exprs,
    ratio,
    shares_as_money,
    sum_columns,
)
from floortally.functions.predicates import (
    is_at_table,
    is_carded,
    is_carded_play,
    is_play,
)
from floortally.ingest.sessions import latest_messages
from floortally.metrics.dimensions import DimensionMatches, filter_identified_patrons
from floortally.metrics.totals import metric_block
from floortally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_lookup,
    union_all,
)
from floortally.operators.ordered import with_preceding_aggregates
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize


def dated_carded_play(ratings: DataFrame, rules: HouseRules) -> DataFrame:
    """Return completed carded sessions that have a valid ``gamingday``."""
    return with_valid_gaming_day(ratings.filter(is_carded_play(rules)), "ratings")


def carded_total_by_cutoff_hour(
    ratings: DataFrame,
    patrons: DataFrame,
    cutoff_hour: int = 6,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the report's carded totals, assigning sessions by start time to gaming days that begin at ``cutoff_hour``."""
    if not 0 <= cutoff_hour <= 23:
        raise ValueError(f"the cut-off hour must be from 0 to 23, not {cutoff_hour}")
    shifted_start = add_seconds("starttime", -3600 * cutoff_hour)
    date_parts = [expr(f"{part}({shifted_start})") for part in ("year", "month", "day")]
    shifted_ratings = ratings.withColumns(
        dict(zip(DATE_PART_COLUMNS["ratings"], date_parts, strict=True))
    )
    return metric_block(
        {"ratings": shifted_ratings, "patrons": patrons}, "carded_total", rules=rules
    )


def monthly_totals(
    ratings: DataFrame, patrons: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate identified patrons, trips, play time and win by property and month, with subtotals and a grand total.

    Patrons and trips are distinct counts at every ``grain``, so their subtotals are not sums of the finer rows.
    As in the report, play time and win count once per matching row in ``patrons``.
    """
    measures = ("timeondevsec", *SESSION_WIN.columns)
    patron_months = (
        dated_carded_play(ratings, rules)
        .groupBy("ptnid", "provider_abbr", month_start())
        .agg(*named_exprs(days=DAY_OF_MONTH_BITMASK), *sum_columns(*measures))
    )
    patron_month_keys = ["ptnid", "month_start"]
    patron_month_rollup = (
        join_lookup(
            patron_months,
            DimensionMatches({"patrons": patrons}, rules).names,
            "ptnid",
            "inner",
        )
        .groupingSets(
            [[*patron_month_keys, "provider_abbr"], patron_month_keys],
            *patron_month_keys,
            "provider_abbr",
        )
        .agg(
            *named_exprs(
                pooled="grouping(provider_abbr) = 1", trips="bit_count(bit_or(days))"
            ),
            *named_exprs(
                **{measure: f"sum({measure} * name_matches)" for measure in measures}
            ),
        )
    )
    property_keys = ["pooled", "provider_abbr"]
    grain_expr = """CASE WHEN grouping(month_start) = 0 THEN IF(pooled, 'month', 'property_month')
                    ELSE IF(pooled, 'all', 'property') END"""
    return (
        patron_month_rollup.groupingSets(
            [[*property_keys, "month_start"], property_keys],
            *property_keys,
            "month_start",
        )
        .agg(
            *named_exprs(
                grain=grain_expr,
                patron_count="count(DISTINCT ptnid)",
                trips="sum(trips)",
                play_seconds="sum(timeondevsec)",
                win=SESSION_WIN.of_sums,
            )
        )
        .select(
            "grain",
            "provider_abbr",
            "month_start",
            "patron_count",
            "trips",
            "play_seconds",
            "win",
        )
    )


def trips(
    ratings: DataFrame, patrons: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per identified patron, property and day, with play type, win and days since the previous trip."""
    play_type_expr = "CASE WHEN bool_and(at_table) THEN 'tables' WHEN bool_or(at_table) THEN 'both' ELSE 'machines' END"
    all_trips = (
        dated_carded_play(ratings, rules)
        .withColumn("at_table", is_at_table(rules))
        .groupBy("ptnid", "provider_abbr", "gamingday")
        .agg(
            *named_exprs(
                session_count="count(DISTINCT ratingid)",
                played=play_type_expr,
                play_seconds="sum(timeondevsec)",
                win=SESSION_WIN.of_sums,
            )
        )
    )
    previous_trip_day = """max(gamingday) OVER (PARTITION BY ptnid ORDER BY unix_date(gamingday)
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return filter_identified_patrons(all_trips, patrons, rules).withColumn(
        "days_since_last", expr(f"datediff(gamingday, {previous_trip_day})")
    )


def top_patrons(
    ratings: DataFrame,
    patrons: DataFrame,
    top_n: int = 20,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` identified patrons by house win per property and month, breaking ties by smaller id.

    Spark pushes the row number filter down as a per-task limit before the shuffle.
    """
    patron_months = (
        dated_carded_play(ratings, rules)
        .groupBy("provider_abbr", month_start(), "ptnid")
        .agg(
            *named_exprs(
                win=SESSION_WIN.of_sums,
                trips=f"CAST(bit_count({DAY_OF_MONTH_BITMASK}) AS bigint)",
            )
        )
        .filter("win IS NOT NULL")
    )
    rank_expr = "row_number() OVER (PARTITION BY provider_abbr, month_start ORDER BY win DESC, ptnid)"
    return (
        filter_identified_patrons(patron_months, patrons, rules)
        .selectExpr(
            "provider_abbr",
            "month_start",
            f"{rank_expr} AS place",
            "ptnid",
            "win",
            "trips",
        )
        .filter(f"place <= {top_n:d}")
    )


def worth_deciles(
    ratings: DataFrame, patrons: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all identified patrons by lifetime win, with their decile and the running total of win."""
    lifetime_wins = (
        ratings.filter(is_carded_play(rules))
        .groupBy("ptnid")
        .agg(*named_exprs(win=SESSION_WIN.of_sums))
    )
    ranked = with_preceding_aggregates(
        filter_identified_patrons(
            lifetime_wins.filter("win IS NOT NULL"), patrons, rules
        ),
        keys=[],
        order=[desc("win"), "ptnid"],
        aggregates={"ahead": ("sum", "1L"), "win_ahead": ("sum", "win")},
    )
    return ranked.select(
        "ptnid",
        "win",
        *named_exprs(
            place="ahead + 1",
            decile=f"CAST(1 + 10 * ahead DIV {max(ranked.count(), 1)} AS int)",
            running_win=f"CAST(win_ahead + win AS {MONEY})",
        ),
    )


def free_play_reinvestment(
    patron_days: DataFrame, ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return redeemed free play, house win and the reinvestment rate (free play / win) per card and month."""
    redemptions = with_valid_gaming_day(
        patron_days.filter(is_carded(rules)), "patron_days"
    ).select("ptnid", month_start(), free_play_shares(rules).alias("shares"))
    sessions = dated_carded_play(ratings, rules).select(
        "ptnid", month_start(), *SESSION_WIN.columns
    )
    return (
        union_all([redemptions, sessions])
        .groupBy("ptnid", "month_start")
        .agg(
            *named_exprs(
                free_play=shares_as_money("coalesce(sum(shares), 0)", rules),
                win=f"coalesce({SESSION_WIN.of_sums}, 0)",
            )
        )
        .select(
            "*",
            *named_exprs(
                net_win=f"CAST(win - free_play AS {HIGH_PRECISION_MONEY})",
                reinvestment=f"IF(win > 0, {ratio('free_play', 'win')}, NULL)",
            ),
        )
    )


def theoretical_win(ratings: DataFrame, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Compute expected house win per card and month as the sum of each buy-in times its game's hold.

    A game's hold is its win divided by its buy-in across all sessions, carded or not, so a patron's own
    results barely affect their figure. Sessions are deduplicated to their latest message and must have
    a positive buy-in and a non-negative cash-out.
    """
    sessions = (
        latest_messages(ratings, rules)
        .filter(is_play(rules))
        .filter("totbuyin > 0 AND totwalkwith >= 0")
    )
    patron_game_months = materialize(
        with_valid_gaming_day(sessions, "ratings")
        .groupBy("ptnid", month_start(), "gameid")
        .agg(
            *named_exprs(
                days=DAY_OF_MONTH_BITMASK,
                buy_in="sum(totbuyin)",
                win=SESSION_WIN.of_sums,
            )
        )
    )
    game_holds = materialize(
        patron_game_months.groupBy("gameid").agg(
            *named_exprs(hold=ratio("sum(win)", "sum(buy_in)"))
        )
    )
    return (
        join_null_safe(
            patron_game_months.filter(is_carded(rules)),
            broadcast_if_small(game_holds, game_holds.count()),
            ["gameid"],
        )
        .groupBy("ptnid", "month_start")
        .agg(
            *named_exprs(
                trips="bigint(bit_count(bit_or(days)))",
                buy_in=money_sum("buy_in"),
                actual_win=money_sum("win"),
                theoretical_win="sum(buy_in * hold)",
            )
        )
        .withColumn("theoretical_per_trip", expr("theoretical_win / trips"))
    )
