"""The daily operating report, per property and pooled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from floortally.metrics.blocks import BLOCKS, PROPERTY_DAY_KEYS, BASE_BLOCK
from floortally.metrics.entries import BLOCK_KEYS
from floortally.metrics.totals import compute_block_totals
from floortally.plans import periods
from floortally.plans.periods import Period
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables

# The report's 29 measures, in output column order.
MEASURES = tuple("""
    slotunits propslotci propslotgrosswin propslotestcashdrop
    cardedslottrips cardedslotsec cardedslotci cardedslotgrosswin
    allfspused eprused
    proptabledrop proptablegrosswin tablempl
    cardedtabletrips cardedtablesec cardedtabledrop cardedtablegrosswin
    hybridunits prophybridestcashdrop prophybridwin
    cardedhybridtrips cardedhybridsec cardedhybridcashdrop cardedhybridwin
    cardedtotaltrips cardedtotalsec cardedtotalgrosswin
    proppokerwin
    newsignups
    """.split())
SLOT_MEASURES = tuple(BLOCKS[BASE_BLOCK].measures)

_MEASURE_TYPES = {
    name: formula.dtype
    for block in BLOCKS.values()
    for name, formula in block.measures.items()
}
REPORT_SCHEMA = "provider_abbr string, gamingday date, " + ", ".join(
    f"{m} {_MEASURE_TYPES[m]}" for m in MEASURES
)


def property_report(
    tables: Tables, period: Period | None = None, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return all measures per property and gaming day, sorted by day, by default for the lookback window.

    Slot rows drive the output: a property-day without them is omitted even if it has other revenue.
    Slot amounts may be null. Every other measure is set to 0 when it is null or when the row's
    property or day is null.
    """
    period = period or periods.trailing_days(spark=tables["device_days"].sparkSession)
    totals_df = compute_block_totals(period.of(tables), BLOCKS, rules=rules)
    return _build_sorted_report(totals_df, PROPERTY_DAY_KEYS)


def pooled_report(
    tables: Tables, period: Period | None = None, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return slot measures per property code and day, with the other measures aggregated across properties.

    The 25 pooled measures repeat on every row of a day, so they must not be summed across rows.
    They are computed from the feeds, not from the per-property report: a patron who visits two
    properties counts as one trip. Rows are sorted by day and by default start at the first reporting year.
    """
    totals_df = compute_block_totals(
        (period or periods.since_year()).of(tables), BLOCKS, pooled=True, rules=rules
    )
    return _build_sorted_report(totals_df, ["gamingday"]).withColumnRenamed(
        "provider_abbr", "_property_code"
    )


def build_report_rows(
    tables: Tables, period: Period, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``property_report`` unsorted, for jobs that persist or further transform them."""
    totals_df = compute_block_totals(period.of(tables), BLOCKS, rules=rules)
    return attach_blocks_to_slots(totals_df, PROPERTY_DAY_KEYS).selectExpr(
        *PROPERTY_DAY_KEYS, *MEASURES
    )


def attach_blocks_to_slots(totals_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the slot rows of the block totals, enriched with other blocks' measures on ``join_keys``.

    Each block has one row per key, so a single small window replaces a left join per block.
    """
    other_measures = [
        name for name in totals_df.columns if name not in BLOCK_KEYS + SLOT_MEASURES
    ]
    window_exprs = [
        f"max({name}) OVER (PARTITION BY {', '.join(join_keys)}) AS {name}"
        for name in other_measures
    ]
    slots_df = totals_df.selectExpr(*BLOCK_KEYS, *SLOT_MEASURES, *window_exprs).filter(
        f"block = '{BASE_BLOCK}'"
    )
    return zero_fill(slots_df.drop("block"), other_measures, join_keys)


def zero_fill(
    df: DataFrame, measures: Sequence[str], join_keys: Sequence[str]
) -> DataFrame:
    """Set measures to 0 where they are null or where a join key is null, since null keys never match."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    fill_exprs = {
        name: f"IF({keys_not_null}, coalesce({name}, 0), 0) AS {name}"
        for name in measures
    }
    return df.selectExpr(*(fill_exprs.get(name, name) for name in df.columns))


def sort_by_day(df: DataFrame) -> DataFrame:
    """Sort by gaming day and then by property, with nulls last."""
    return df.orderBy(asc_nulls_last("gamingday"), asc_nulls_last("provider_abbr"))


def _build_sorted_report(totals_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    # Range-partition by day so that the window and the sort share one shuffle.
    partitioned_df = totals_df.repartitionByRange(asc_nulls_last("gamingday"))
    return sort_by_day(
        attach_blocks_to_slots(partitioned_df, join_keys).selectExpr(
            *PROPERTY_DAY_KEYS, *MEASURES
        )
    )
