"""Operating KPIs and win trends derived from the daily report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floortally.functions.formulas import (
    HIGH_PRECISION_MONEY,
    MONEY,
    named_exprs,
    ratio,
)
from floortally.metrics.blocks import PROPERTY_DAY_KEYS, BASE_BLOCK
from floortally.metrics.totals import compute_block_totals
from floortally.plans import periods
from floortally.plans.reports import attach_blocks_to_slots
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables

WIN_BLOCKS = (BASE_BLOCK, "hybrid_machines", "table_games", "poker")
TOTAL_WIN = f"CAST(coalesce(propslotgrosswin, 0) + prophybridwin + proptablegrosswin + proppokerwin AS {MONEY})"


def operating_ratios(report: DataFrame) -> DataFrame:
    """Compute total and net win, hold, win per unit and per trip, and carded share for each report row."""
    return report.withColumn("total_win", expr(TOTAL_WIN)).select(
        *PROPERTY_DAY_KEYS,
        "total_win",
        *named_exprs(
            net_win=f"CAST(total_win - allfspused AS {HIGH_PRECISION_MONEY})",
            slot_hold=ratio("propslotgrosswin", "propslotci"),
            win_per_unit=ratio("propslotgrosswin", "slotunits"),
            table_hold=ratio("proptablegrosswin", "proptabledrop"),
            carded_share=ratio("cardedtotalgrosswin", "total_win"),
            win_per_trip=ratio("cardedtotalgrosswin", "cardedtotaltrips"),
        ),
    )


def win_trend(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Compute each reported day's win with month-to-date, year-to-date, rolling 7-day and week-over-week figures.

    The windows run over daily totals, so even the largest property has one row per calendar day.
    """
    totals = compute_block_totals(
        periods.all_days().of(tables), WIN_BLOCKS, rules=rules
    )
    daily_win = attach_blocks_to_slots(totals, PROPERTY_DAY_KEYS).select(
        *PROPERTY_DAY_KEYS, *named_exprs(total_win=TOTAL_WIN)
    )

    def sum_win_over(window_frame: str, *extra_keys: str) -> str:
        partition_by = ", ".join(("provider_abbr", *extra_keys))
        return f"sum(total_win) OVER (PARTITION BY {partition_by} ORDER BY unix_date(gamingday) RANGE {window_frame})"

    return daily_win.select(
        "*",
        *named_exprs(
            month_to_date=sum_win_over(
                "UNBOUNDED PRECEDING", "year(gamingday)", "month(gamingday)"
            ),
            year_to_date=sum_win_over("UNBOUNDED PRECEDING", "year(gamingday)"),
            last_7_days=sum_win_over("6 PRECEDING"),
            week_ago=sum_win_over("BETWEEN 7 PRECEDING AND 7 PRECEDING"),
        ),
    ).withColumn("week_change", expr("total_win - week_ago"))
