"""Machine and zone performance metrics from daily meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from floortally.functions.dates import (
    DAY_OF_MONTH_BITMASK,
    with_valid_gaming_day,
    gaming_day,
    month_start,
)
from floortally.functions.formulas import (
    MACHINE_WIN,
    MONEY,
    named_exprs,
    ratio,
    sum_columns,
)
from floortally.functions.predicates import (
    is_hybrid_zone,
    is_in_service,
    is_played,
    is_slot_zone,
)
from floortally.metrics.dimensions import count_zone_listings
from floortally.operators.joins import join_null_safe
from floortally.operators.medians import with_median_and_spread
from floortally.operators.ordered import with_preceding_aggregates
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize

PROPERTY_MONTH = ("provider_abbr", "month_start")


def zone_performance(
    device_days: DataFrame,
    devices: DataFrame,
    zones: DataFrame,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each zone's monthly win per machine-day and its ratio to the property average (``floor_index``).

    As in the report, machines count once per matching dimension row, and hybrids only on days with play.
    """
    measure_cols = ("unit_days", *MACHINE_WIN.columns)
    machine_months = (
        with_valid_gaming_day(device_days.filter(is_in_service()), "device_days")
        .groupBy("provider_abbr", month_start(), "devid", is_played().alias("played"))
        .agg(
            *named_exprs(unit_days="count(assetnum)"),
            *sum_columns(*MACHINE_WIN.columns),
        )
    )
    zone_months = (
        machine_months.join(count_zone_listings(devices, zones), "devid")
        .filter(is_slot_zone(rules) | is_hybrid_zone(rules) & col("played"))
        .groupBy(*PROPERTY_MONTH, "zoneid", "zonename")
        .agg(
            *named_exprs(
                **{column: f"sum({column} * listings)" for column in measure_cols}
            )
        )
    )
    floor_sum_template = "sum({}) OVER (PARTITION BY provider_abbr, month_start)"
    zone_rate = ratio(MACHINE_WIN.of_row, "unit_days")
    floor_rate = ratio(
        MACHINE_WIN.over(floor_sum_template), floor_sum_template.format("unit_days")
    )
    return zone_months.select(
        *PROPERTY_MONTH,
        "zoneid",
        "zonename",
        "unit_days",
        *named_exprs(
            coin_in=f"CAST(coininamt AS {MONEY})",
            win=MACHINE_WIN.of_row,
            win_per_unit=zone_rate,
            floor_index=ratio(zone_rate, floor_rate),
        ),
    )


def rank_machines_by_win(device_days: DataFrame) -> DataFrame:
    """Rank machines by win per day within each property and month, and add the previous month's rank.

    Ties share a rank, and a null win gives a null rank. Ranks come from a running count of machines
    per distinct win value, which distributes each property's ranking across tasks.
    """
    machine_months = materialize(
        with_valid_gaming_day(
            device_days.filter(is_in_service()).filter("devid IS NOT NULL"),
            "device_days",
        )
        .groupBy("provider_abbr", month_start(), "devid")
        .agg(
            *named_exprs(
                day_count=f"CAST(bit_count({DAY_OF_MONTH_BITMASK}) AS bigint)",
                win=MACHINE_WIN.of_sums,
            )
        )
        .withColumn("win_per_day", expr(f"CAST(win / day_count AS {MONEY})"))
    )
    rank_keys = [*PROPERTY_MONTH, "win_per_day"]
    value_counts = (
        machine_months.filter("win IS NOT NULL")
        .groupBy(*rank_keys)
        .agg(*named_exprs(machines="count(*)"))
    )
    ranks = with_preceding_aggregates(
        value_counts,
        PROPERTY_MONTH,
        [desc("win_per_day")],
        {"better": ("sum", "machines")},
    )
    previous_rank = """max(win_rank) OVER (
        PARTITION BY provider_abbr, devid ORDER BY year(month_start) * 12 + month(month_start)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    ranked = join_null_safe(
        machine_months,
        ranks.selectExpr(*rank_keys, "better + 1 AS win_rank"),
        rank_keys,
        "left",
    )
    return ranked.withColumn("previous_rank", expr(previous_rank))


def meter_outliers(device_days: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Return coin-in readings more than ``mad_threshold`` MADs from their machine's median.

    The median absolute deviation (MAD), returned as ``spread``, is used because it is robust to outliers.
    """
    readings = (
        device_days.filter(is_played())
        .filter("devid IS NOT NULL AND coininamt IS NOT NULL")
        .select("devid", "provider_abbr", gaming_day("device_days"), "coininamt")
    )
    return (
        with_median_and_spread(readings, "devid", "coininamt")
        .filter(f"spread > 0 AND abs(coininamt - median) > {mad_threshold:d} * spread")
        .select(
            *readings.columns,
            *named_exprs(
                usual_ci="CAST(median AS double)", spread="CAST(spread AS double)"
            ),
        )
    )
