"""Machine results attributed to the machine's point-in-time zone rather than its current zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from floortally.functions.dates import with_valid_gaming_day
from floortally.functions.formulas import (
    MACHINE_WIN,
    money_sum,
    named_exprs,
    sum_columns,
)
from floortally.functions.predicates import is_played
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.metrics.dimensions import zone_count_aggregates
from floortally.operators.joins import broadcast_if_small, join_lookup, union_all
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.workspace import materialize


def with_zone_of_day(machine_days: DataFrame, device_moves: DataFrame) -> DataFrame:
    """Add the ``zoneid`` of the machine's last move on or before each row's ``gamingday``.

    This as-of join unions both inputs and sorts once per machine. Moves are deduplicated to one per machine
    and day, and ``machine_days`` should have the same grain, so the number of days bounds each window partition.
    """
    moves = device_moves.groupBy("devid", to_date("movetime").alias("gamingday")).agg(
        *named_exprs(move="max(struct(movetime, zoneid))")
    )
    latest_move = "max(move) OVER (PARTITION BY devid ORDER BY gamingday)"
    return (
        union_all([machine_days, moves])
        .withColumn("zoneid", expr(f"({latest_move}).zoneid"))
        .filter("move IS NULL")
        .drop("move")
    )


def win_by_zone_class(
    device_days: DataFrame,
    device_moves: DataFrame,
    devices: DataFrame,
    zones: DataFrame,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate daily results of played machines by historical and current zone class (hybrid, slot or none).

    The report classifies all history by current zone; rows where the classes differ show the reclassified amounts.
    """
    sum_exprs = sum_columns("row_count", *MACHINE_WIN.columns)
    machine_days = (
        with_valid_gaming_day(device_days.filter(is_played()), "device_days")
        .withColumn("row_count", lit(1))
        .groupBy("devid", *PROPERTY_DAY_KEYS)
        .agg(*sum_exprs)
    )
    zone_class = "CASE WHEN hybrid_matches > 0 THEN 'hybrid' WHEN slot_matches > 0 THEN 'slot' END"
    zone_classes = (
        zones.groupBy("zoneid")
        .agg(*zone_count_aggregates(rules))
        .select("zoneid", *named_exprs(zone_class=zone_class))
    )
    current_zones = join_lookup(
        devices.groupBy("devid").agg(*named_exprs(zoneid="max(zoneid)")),
        zone_classes,
        "zoneid",
    )
    days_with_zones = with_zone_of_day(machine_days, device_moves).join(
        current_zones.selectExpr("devid", "zone_class AS class_now"), "devid", "left"
    )
    return (
        join_lookup(days_with_zones, zone_classes, "zoneid")
        .groupBy(
            *PROPERTY_DAY_KEYS,
            *named_exprs(
                class_then="nvl(zone_class, 'none')", class_now="nvl(class_now, 'none')"
            ),
        )
        .agg(
            *named_exprs(
                row_count="sum(row_count)",
                coin_in=money_sum("coininamt"),
                win=MACHINE_WIN.of_sums,
            )
        )
    )


def fit_zone_effects(
    device_days: DataFrame, device_moves: DataFrame, iterations: int = 10
) -> DataFrame:
    """Model daily coin-in as a machine baseline (``machine_level``) multiplied by a zone factor.

    Baselines and factors are updated alternately (iterative proportional fitting), starting from factors of 1.
    The effects are only identifiable from machines that moved. Returns one row per machine and zone with play.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    machine_days = (
        with_valid_gaming_day(
            device_days.filter(is_played()).filter("coininamt > 0"), "device_days"
        )
        .groupBy("devid", "gamingday")
        .agg(*named_exprs(row_count="count(*)", coin_in="sum(coininamt)"))
    )
    machine_zone_totals = materialize(
        with_zone_of_day(machine_days, device_moves)
        .filter("zoneid IS NOT NULL")
        .groupBy("devid", "zoneid")
        .agg(
            *named_exprs(
                row_count="sum(row_count)", coin_in="CAST(sum(coin_in) AS double)"
            )
        )
    )
    factors = (
        machine_zone_totals.select("zoneid")
        .distinct()
        .withColumn("zone_factor", lit(1.0))
    )
    zone_count = factors.count()

    # A machine is in one zone per day, so the number of days bounds each window partition.
    baseline_expr = "sum(coin_in) OVER (PARTITION BY devid) / sum(row_count * zone_factor) OVER (PARTITION BY devid)"
    for _ in range(iterations):
        fitted = join_lookup(
            machine_zone_totals, broadcast_if_small(factors, zone_count), "zoneid"
        ).selectExpr(*machine_zone_totals.columns, f"{baseline_expr} AS machine_level")
        factors = materialize(
            fitted.groupBy("zoneid").agg(
                *named_exprs(
                    zone_factor="sum(coin_in) / sum(row_count * machine_level)"
                )
            )
        )
    effects = join_lookup(fitted, broadcast_if_small(factors, zone_count), "zoneid")
    return effects.select(
        "devid", "zoneid", "row_count", "machine_level", "zone_factor"
    )
