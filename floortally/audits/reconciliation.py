"""Reconcile the report's measures with each other and with the source feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when, zeroifnull

from floortally.functions.dates import gaming_day
from floortally.functions.formulas import (
    HIGH_PRECISION_MONEY,
    MONEY,
    TABLE_WIN,
    lookup_by_site,
    money_sum,
    named_exprs,
    sum_columns,
)
from floortally.functions.predicates import (
    is_at_table,
    is_carded,
    is_in_service,
    is_play,
    is_poker,
)
from floortally.metrics.blocks import (
    ATTACHED_BLOCKS,
    BLOCKS,
    PROPERTY_DAY_KEYS,
    BASE_BLOCK,
    get_additive_amounts,
    group_blocks_by_feed,
)
from floortally.metrics.dimensions import DimensionMatches
from floortally.metrics.entries import (
    BLOCK_KEYS,
    build_block_entries,
    aggregate_to_trips,
)
from floortally.metrics.totals import (
    compute_measures,
    compute_block_totals,
    unpivot_totals,
)
from floortally.operators.grouping import spread
from floortally.operators.joins import join_lookup, union_all
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables
from floortally.sources.schemas import record_columns

TRACED_BLOCKS = {
    "slot_times": BLOCKS["carded_slots"],
    "hybrid_times": BLOCKS["carded_hybrids"],
    "table_times": BLOCKS["carded_tables"],
    "total_times": BLOCKS["carded_total"],
}


def trace_sessions(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Return how many times each of the four carded blocks counts each session message."""
    matches = DimensionMatches(tables, rules)
    traced_df = _with_patron_weights(
        _with_zone_weights(tables["ratings"], matches), matches
    )
    return traced_df.select("ratingid", *PROPERTY_DAY_KEYS, *TRACED_BLOCKS)


def reconcile_carded_time(
    tables: Tables, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Return total carded time minus the sum of slot, hybrid and table time, in seconds, grouped by reason."""
    reason = (
        when(~is_carded(rules), "no_card")
        .when(expr("total_times = 0"), "patron_not_named")
        .when(expr("parts > 0"), "repeated_key")
        .when(is_at_table(rules), "poker_or_no_game")
        .otherwise("machine_not_placed")
    )
    matches = DimensionMatches(tables, rules)
    # Pre-aggregate sessions with identical weights so that hot patron ids do not skew the patron join.
    preaggregated_df = (
        _with_zone_weights(tables["ratings"].filter(is_play(rules)), matches)
        .groupBy(*PROPERTY_DAY_KEYS, "ptnid", "devtypid", *TRACED_BLOCKS)
        .agg(
            *named_exprs(sessions="count(*)", seconds="coalesce(sum(timeondevsec), 0)")
        )
    )
    return (
        _with_patron_weights(preaggregated_df, matches)
        .withColumn("parts", expr("slot_times + hybrid_times + table_times"))
        .filter("total_times <> parts")
        .groupBy(*PROPERTY_DAY_KEYS, reason.alias("reason"))
        .agg(
            *named_exprs(
                row_count="sum(sessions)",
                seconds_gap="sum((total_times - parts) * seconds)",
            )
        )
    )


def _with_zone_weights(sessions: DataFrame, matches: DimensionMatches) -> DataFrame:
    """Add the gaming day and the number of times each block counts the session, assuming one matching patron row."""
    weights = {
        name: zeroifnull(when(block.condition(matches.rules), expr(block.zone_weight)))
        for name, block in TRACED_BLOCKS.items()
    }
    return join_lookup(sessions, matches.zones, "devid").withColumns(
        {"gamingday": gaming_day("ratings"), **weights}
    )


def _with_patron_weights(sessions: DataFrame, matches: DimensionMatches) -> DataFrame:
    match_count = zeroifnull("name_matches")
    weights = {
        name: col(name) * match_count
        for name, block in TRACED_BLOCKS.items()
        if block.named_only
    }
    return join_lookup(sessions, matches.names, "ptnid").withColumns(weights)


def find_pooling_discrepancies(
    tables: Tables, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Find days and measures whose pooled value differs from the sum across properties by at least 0.01.

    Discrepancies come from patrons who visit multiple properties, and from amounts that are null all day at a property.
    """
    matches = DimensionMatches(tables, rules, hashed=True)
    keys = ["pooled", *BLOCK_KEYS]
    feed_totals = []
    for feed, blocks in group_blocks_by_feed(ATTACHED_BLOCKS).items():
        entries_df = build_block_entries(tables[feed], blocks, matches).filter(
            "gamingday IS NOT NULL"
        )
        amounts = sum_columns(*get_additive_amounts(blocks))
        is_pooled = "grouping(provider_abbr) = 1"
        aggregates = amounts + named_exprs(pooled=is_pooled)
        if feed == "ratings":
            # Count one trip per patron and day as the pooled trip, which makes both trip counts additive.
            rank = named_exprs(
                place="row_number() OVER (PARTITION BY ptnid, gamingday, block ORDER BY provider_abbr)"
            )
            partitioned_df = spread(
                entries_df, ["ptnid", "gamingday"], tables[feed].count()
            )
            counts = named_exprs(
                own_trips="count(ptnid)",
                pooled_trips="count(ptnid) FILTER (WHERE place = 1)",
            )
            trips_df = aggregate_to_trips(partitioned_df, blocks, matches, *rank)
            entries_df = trips_df.groupBy(*BLOCK_KEYS).agg(*amounts, *counts)
            aggregates += named_exprs(
                trips=f"IF({is_pooled}, sum(pooled_trips), sum(own_trips))"
            )
        totals_df = entries_df.groupingSets(
            [BLOCK_KEYS, ["block", "gamingday"]], *BLOCK_KEYS
        ).agg(*aggregates)
        feed_totals.append(
            unpivot_totals(
                compute_measures(totals_df, blocks, rules, keys).drop("hybridestdrop"),
                keys,
            )
        )
    sum_template = (
        f"CAST(coalesce(sum(value) FILTER (WHERE {{}}), 0) AS {HIGH_PRECISION_MONEY})"
    )
    return (
        union_all(feed_totals)
        .groupBy("gamingday", "measure")
        .agg(
            *named_exprs(
                pooled_value=sum_template.format("pooled"),
                summed_value=sum_template.format("NOT pooled"),
            )
        )
        .filter("abs(pooled_value - summed_value) >= 0.01")
    )


def find_unreported_days(
    tables: Tables, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Find property-days with activity that the report omits because of a null key or missing slot rows."""
    reason = f"""CASE WHEN provider_abbr IS NULL OR gamingday IS NULL THEN 'null_key'
                      WHEN NOT bool_or(block = '{BASE_BLOCK}') THEN 'no_slot_rows' END"""
    return (
        compute_block_totals(tables, BLOCKS, rules=rules)
        .groupBy(*PROPERTY_DAY_KEYS)
        .agg(
            *named_exprs(
                reason=reason,
                blocks=f"sort_array(collect_list(nullif(block, '{BASE_BLOCK}')))",
                lost_win=money_sum(
                    "coalesce(prophybridwin, proptablegrosswin, proppokerwin, 0)"
                ),
            )
        )
        .filter("reason IS NOT NULL AND size(blocks) > 0")
    )


def find_masked_table_wins(
    table_shifts: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Find table and poker days reported with a win of 0 because an amount is null on all their shifts."""
    block = when(is_poker(rules), "poker").otherwise("table_games").alias("block")
    null_checks = ", ".join(
        f"IF(sum({column}) IS NULL, '{column}', NULL)"
        for column in sorted(TABLE_WIN.columns)
    )
    return (
        table_shifts.filter("gameid IS NOT NULL")
        .groupBy("provider_abbr", gaming_day("table_shifts"), block)
        .agg(
            *named_exprs(
                missing_columns=f"array_compact(array({null_checks}))",
                shift_rows="count(*)",
                known_win=f"CAST({TABLE_WIN.over('coalesce(sum({}), 0)')} AS {MONEY})",
            )
        )
        .filter("size(missing_columns) > 0")
    )


def slot_overstatement(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Return slot coin-in as reported, without machine or zone join fan-out, and with readings also deduplicated."""
    meters_df = (
        tables["device_days"]
        .filter(is_in_service())
        .groupBy(*record_columns("device_days"))
        .agg(*named_exprs(copies="count(*)"))
    )
    slots_df = join_lookup(
        meters_df, DimensionMatches(tables, rules).zones, "devid", "inner"
    ).filter("slot_matches > 0")
    return slots_df.groupBy("provider_abbr", gaming_day("device_days")).agg(
        *named_exprs(
            reported_ci=money_sum("coininamt * (copies * slot_matches)"),
            single_match_ci=money_sum("coininamt * copies"),
            distinct_ci=money_sum("coininamt"),
            surplus_matches="sum(copies * slot_matches - 1)",
        )
    )


def summarize_excluded_free_play(
    patron_days: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the points and credit excluded from total free play, per property, site and reason."""
    reason = (
        when(lookup_by_site(rules.point_rates).isNull(), "no_rate")
        .when(isnull("eprused"), "no_points")
        .when(isnull("noncashableused"), "no_credit")
    )
    return (
        patron_days.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy("provider_abbr", "gstid", "reason")
        .agg(
            *named_exprs(
                row_count="count(*)",
                points=money_sum("eprused"),
                noncashable=money_sum("noncashableused"),
            )
        )
    )
