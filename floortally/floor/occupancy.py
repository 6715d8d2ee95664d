"""Floor occupancy, session concurrency and patron movement between devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from floortally.functions.dates import start_of_day, add_seconds, second_of_day
from floortally.functions.formulas import named_exprs, sum_columns
from floortally.functions.predicates import is_carded_play, is_play, is_timed
from floortally.metrics.dimensions import filter_identified_patrons
from floortally.operators.graphs import page_rank
from floortally.operators.ordered import with_preceding_aggregates
from floortally.rules import DEFAULT_RULES, HouseRules


def hourly_occupancy(
    ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the number of devices in use and their busy seconds per property, device type and clock hour.

    Overlapping time on a device counts once. Sessions are split at hour boundaries, and intervals that
    start in the same second are merged, so each device-hour window partition sorts at most 3,600 rows.
    """
    hour_keys = ["provider_abbr", "devtypid", "hour_start"]
    intervals = (
        ratings.filter(is_play(rules) & is_timed(rules))
        .filter("devid IS NOT NULL")
        .selectExpr("*", f"{second_of_day('starttime')} AS began")
        .selectExpr(
            "*",
            "explode(sequence(began - began % 3600, began + timeondevsec - 1, 3600)) AS cut",
        )
        .groupBy(
            "provider_abbr",
            "devtypid",
            "devid",
            *named_exprs(
                hour_start=add_seconds(start_of_day("starttime"), "cut"),
                busy_from="greatest(began - cut, 0)",
            ),
        )
        .agg(*named_exprs(busy_until="max(least(began + timeondevsec - cut, 3600))"))
    )
    max_previous_end = f"""max(busy_until) OVER (PARTITION BY {", ".join(hour_keys)}, devid ORDER BY busy_from
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        intervals.withColumn("covered", expr(max_previous_end))
        .groupBy(*hour_keys)
        .agg(
            *named_exprs(
                busy_devices="count_if(covered IS NULL)",
                busy_seconds="sum(greatest(busy_until - greatest(busy_from, covered), 0))",
            )
        )
    )


def peak_sessions(ratings: DataFrame, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Compute peak concurrency per property and date, measured at session starts, and when it first occurred."""
    sessions = (
        ratings.filter(is_play(rules) & is_timed(rules))
        .select("provider_abbr", "ratingid", "starttime", "timeondevsec")
        .distinct()
    )
    end_time = add_seconds("starttime", "timeondevsec")
    concurrency_deltas = (
        sessions.selectExpr(
            "provider_abbr",
            f"stack(2, starttime, 1, 1, {end_time}, 0, -1) AS (instant, started, change)",
        )
        .groupBy("provider_abbr", "instant")
        .agg(*sum_columns("started", "change"))
    )
    return (
        with_preceding_aggregates(
            concurrency_deltas,
            ["provider_abbr"],
            ["instant"],
            {"before": ("sum", "change")},
        )
        .filter("started > 0")
        .groupBy("provider_abbr", to_date("instant").alias("start_date"))
        .agg(
            *named_exprs(
                sessions_started="sum(started)",
                peak_sessions="max(before + change)",
                peak_time="min_by(instant, struct(-(before + change), instant))",
            )
        )
    )


def device_flow_rank(
    ratings: DataFrame,
    patrons: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Score devices by PageRank over identified patrons' same-day transitions between devices."""
    visits = (
        ratings.filter(is_carded_play(rules))
        .filter("starttime IS NOT NULL AND devid IS NOT NULL")
        .selectExpr(
            "ptnid", "CAST(starttime AS date) AS start_date", "starttime", "devid"
        )
        .distinct()
    )
    visits = filter_identified_patrons(visits, patrons, rules)
    previous_visit_agg = {"previous": ("max", "struct(starttime, devid)")}
    edges = (
        with_preceding_aggregates(
            visits, ["ptnid", "start_date"], ["starttime", "devid"], previous_visit_agg
        )
        .filter("previous.devid <> devid")
        .groupBy(*named_exprs(source="previous.devid", target="devid"))
        .agg(*named_exprs(weight="count(*)"))
    )
    return page_rank(edges, iterations, damping).selectExpr(
        "node AS devid", "weight_in AS moves_in", "score"
    )
