"""Loyalty card usage: retention, churn, cross-property visits and overlapping sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floortally.functions.dates import DAY_OF_MONTH_BITMASK, month_start, add_seconds
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import (
    is_carded,
    is_carded_play,
    is_named,
    is_timed,
)
from floortally.metrics.dimensions import filter_identified_patrons
from floortally.operators.ordered import with_preceding_aggregates
from floortally.patrons.worth import dated_carded_play
from floortally.rules import DEFAULT_RULES, HouseRules


def cohort_retention(
    signups: DataFrame, ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Group members by first enrolment month and compute the share who played in that and each later month."""
    members = (
        signups.filter(is_carded(rules) & is_named(rules))
        .filter("anndate IS NOT NULL")
        .groupBy("ptnid")
        .agg(*named_exprs(cohort_month="trunc(CAST(min(anndate) AS date), 'month')"))
    )
    cohort_sizes = members.groupBy("cohort_month").agg(
        *named_exprs(cohort_size="count(*)")
    )
    active_months = (
        dated_carded_play(ratings, rules).select("ptnid", month_start()).distinct()
    )
    return (
        active_months.join(members, "ptnid")
        .filter("month_start >= cohort_month")
        .groupBy(
            "cohort_month",
            *named_exprs(
                months_since="CAST(months_between(month_start, cohort_month) AS int)"
            ),
        )
        .agg(*named_exprs(active_patrons="count(*)"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_patrons",
            "active_patrons / cohort_size AS retention",
        )
    )


def monthly_retention_and_churn(
    ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Count active cards per property and month, split into new, retained and reactivated.

    ``lost_next_month`` counts cards with no play at the property in the following month. It is null if the
    property has no carded play in that month, and overstated if ``next_month_days`` covers only a few days.
    """
    card_window = "PARTITION BY provider_abbr, ptnid ORDER BY month_start"
    month_offset_template = (
        f"months_between({{}}(month_start) OVER ({card_window}), month_start)"
    )
    lead_sql = "lead({}) OVER (PARTITION BY provider_abbr ORDER BY month_start)".format
    next_month_days_sql = f"IF({lead_sql('month_start')} = add_months(month_start, 1), {lead_sql('days')}, 0L)"
    return (
        dated_carded_play(ratings, rules)
        .groupBy("provider_abbr", "ptnid", month_start())
        .agg(*named_exprs(days=DAY_OF_MONTH_BITMASK))
        .select(
            "*",
            *named_exprs(
                to_previous=month_offset_template.format("lag"),
                to_next=month_offset_template.format("lead"),
            ),
        )
        .groupBy("provider_abbr", "month_start")
        .agg(
            *named_exprs(
                active="count(*)",
                first_seen="count_if(to_previous IS NULL)",
                kept="count_if(to_previous = -1)",
                won_back="count_if(to_previous < -1)",
                lost_next_month="count_if(to_next IS DISTINCT FROM 1)",
                days="bit_count(bit_or(days))",
            )
        )
        .withColumn("next_month_days", expr(next_month_days_sql))
        .withColumn(
            "lost_next_month", expr("IF(next_month_days > 0, lost_next_month, NULL)")
        )
        .drop("days")
    )


def property_overlap(
    ratings: DataFrame, patrons: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Count the identified patrons shared by each pair of properties, overall and on the same day.

    Patrons are first aggregated by visit pattern, so property pairs are generated once per
    pattern rather than per patron or session.
    """
    patron_visits = (
        dated_carded_play(ratings.filter("provider_abbr IS NOT NULL"), rules)
        .groupBy("ptnid", "gamingday")
        .agg(*named_exprs(route="sort_array(collect_set(provider_abbr))"))
        .groupBy("ptnid")
        .agg(*named_exprs(routes="sort_array(collect_set(route))"))
    )
    pattern_counts = (
        filter_identified_patrons(patron_visits, patrons, rules)
        .groupBy("routes")
        .agg(*named_exprs(patrons="count(*)"))
    )
    visited_properties_sql = "array_distinct(flatten(routes))"
    is_same_day = "exists(routes, route -> array_contains(route, provider_a) AND array_contains(route, provider_b))"
    # Each property is also paired with itself, which gives its total patron count.
    patron_count_sql = "max(IF(provider_a = provider_b, shared_patrons, NULL)) OVER (PARTITION BY {})".format
    return (
        pattern_counts.selectExpr(
            "*", f"explode({visited_properties_sql}) AS provider_a"
        )
        .selectExpr(
            "*",
            f"explode(filter({visited_properties_sql}, other -> other >= provider_a)) AS provider_b",
        )
        .groupBy("provider_a", "provider_b")
        .agg(
            *named_exprs(
                shared_patrons="sum(patrons)",
                same_day_patrons=f"sum(IF({is_same_day}, patrons, 0))",
            )
        )
        .select(
            "provider_a",
            "provider_b",
            *named_exprs(
                patrons_a=patron_count_sql("provider_a"),
                patrons_b=patron_count_sql("provider_b"),
            ),
            "shared_patrons",
            "same_day_patrons",
        )
        .filter("provider_a < provider_b")
        .withColumn(
            "overlap_ratio",
            expr("shared_patrons / (patrons_a + patrons_b - shared_patrons)"),
        )
    )


def overlapping_sessions(
    ratings: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return sessions that overlap other sessions on the same card, with the number of overlaps.

    A session's overlap count is the number of others that start before it ends, minus those that end at or
    before its start. Both are running counts over the card's timeline (a sweep line), which avoids a self-join.
    """
    sessions = (
        ratings.filter(is_carded_play(rules) & is_timed(rules))
        .groupBy("ptnid", "ratingid")
        .agg(
            *named_exprs(
                began="min(starttime)",
                ended=f"max({add_seconds('starttime', 'timeondevsec')})",
            )
        )
    )
    # End events sort before start events at the same timestamp, so back-to-back sessions do not overlap.
    timeline = with_preceding_aggregates(
        sessions.selectExpr(
            "ptnid", "ratingid", "stack(2, began, 1, ended, 0) AS (instant, is_start)"
        ),
        keys=["ptnid"],
        order=["instant", "is_start", "ratingid"],
        aggregates={"starts": ("sum", "is_start"), "ends": ("sum", "1 - is_start")},
    )
    return (
        timeline.groupBy("ptnid", "ratingid")
        .agg(
            *named_exprs(
                session_start="min(instant)",
                session_end="max(instant)",
                overlap_count="sum(IF(is_start = 1, -ends, starts)) - 1",
            )
        )
        .filter("overlap_count > 0")
    )
