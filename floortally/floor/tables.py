"""Table game performance metrics and reconciliation checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floortally.functions.dates import with_valid_gaming_day, month_start
from floortally.functions.formulas import (
    MONEY,
    TABLE_DROP,
    TABLE_WIN,
    money_sum,
    named_exprs,
    ratio,
)
from floortally.functions.predicates import is_table_play
from floortally.rules import DEFAULT_RULES, HouseRules


def hold_by_game(table_shifts: DataFrame) -> DataFrame:
    """Compute monthly drop, win and hold per property, game and shift, including poker."""
    return (
        with_valid_gaming_day(table_shifts.filter("gameid IS NOT NULL"), "table_shifts")
        .groupBy("provider_abbr", month_start(), "gameid", "shiftnum")
        .agg(
            *named_exprs(
                table_count="count(DISTINCT devid)",
                total_drop=TABLE_DROP.of_sums,
                win=TABLE_WIN.of_sums,
            )
        )
        .withColumn("hold_ratio", expr(ratio("win", "total_drop")))
    )


def chip_count_breaks(table_shifts: DataFrame) -> DataFrame:
    """Return shifts whose opening chip balance differs from the same table's previous closing balance.

    Rows are aggregated per shift first, so each table's window partition has only a few rows per calendar day.
    """
    shifts = (
        with_valid_gaming_day(
            table_shifts.filter("devid IS NOT NULL AND shiftnum IS NOT NULL"),
            "table_shifts",
        )
        .groupBy("devid", "gamingday", "shiftnum")
        .agg(
            *named_exprs(
                opening="max(opener + opener_adj)", closing="max(closer + closer_adj)"
            )
        )
    )
    lag_sql = "lag({}) OVER (PARTITION BY devid ORDER BY gamingday, shiftnum)".format
    shifts_with_previous = shifts.select(
        "devid",
        "gamingday",
        "shiftnum",
        *named_exprs(
            previous_day=lag_sql("gamingday"),
            previous_shiftnum=lag_sql("shiftnum"),
            opening=f"CAST(opening AS {MONEY})",
            previous_closing=f"CAST({lag_sql('closing')} AS {MONEY})",
        ),
    )
    return shifts_with_previous.withColumn(
        "difference", expr("opening - previous_closing")
    ).filter("difference <> 0")


def rated_vs_posted(
    ratings: DataFrame, table_shifts: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile rated cash buy-ins against the posted drop, with a ``verdict`` per table and day.

    Not every player is rated, so rated cash may fall short of the drop but should never exceed it.
    """

    def aggregate_by_table_day(
        df: DataFrame, feed: str, **aggregates: str
    ) -> DataFrame:
        return (
            with_valid_gaming_day(df.filter("devid IS NOT NULL"), feed)
            .groupBy("devid", "gamingday")
            .agg(*named_exprs(**aggregates))
        )

    table_sessions = ratings.filter(is_table_play(rules))
    rated_df = aggregate_by_table_day(
        table_sessions,
        "ratings",
        sessions="count(*)",
        rated_cash=money_sum("cashbuyin"),
    )
    posted_df = aggregate_by_table_day(
        table_shifts,
        "table_shifts",
        shifts="count(*)",
        posted_drop=money_sum("posteddrop"),
    )
    verdict_sql = """CASE WHEN shifts IS NULL THEN 'no_shift'
                      WHEN sessions IS NULL THEN 'no_rating'
                      WHEN rated_cash IS NULL OR posted_drop IS NULL THEN 'unknown'
                      WHEN rated_cash > posted_drop THEN 'over' ELSE 'ok' END"""
    return rated_df.join(posted_df, ["devid", "gamingday"], "full").select(
        "devid",
        "gamingday",
        "rated_cash",
        "posted_drop",
        *named_exprs(verdict=verdict_sql),
    )
