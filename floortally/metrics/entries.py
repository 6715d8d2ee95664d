"""Convert feed rows to *entries*: additive amounts tagged with their metric block.

Entries can be summed in any grouping and order, which both the batch and streaming reports rely on.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from floortally.functions.dates import gaming_day
from floortally.functions.formulas import free_play_shares, point_shares, sum_columns
from floortally.metrics.blocks import (
    PROPERTY_DAY_KEYS,
    MetricBlock,
    get_additive_amounts,
)
from floortally.metrics.dimensions import DimensionMatches
from floortally.operators.joins import join_lookup
from floortally.rules import HouseRules

BLOCK_KEYS = ("block", *PROPERTY_DAY_KEYS)


def build_block_entries(
    feed_df: DataFrame, blocks: Sequence[MetricBlock], matches: DimensionMatches
) -> DataFrame:
    """Build one entry per feed row and matching block, in a single pass over the feed.

    Each entry keeps the source columns and adds ``gamingday`` and ``block``. Amounts are already
    weighted by the machine's zone match count; session entries still require ``aggregate_to_trips``.
    """
    feed, rules = blocks[0].feed, matches.rules
    uses_zones = any(block.zone_class for block in blocks)
    conditions = {block.name: block.condition(rules) for block in blocks}
    weights = {
        block.name: when(conditions[block.name], expr(block.zone_weight))
        for block in blocks
    }
    derived_columns = {"gamingday": gaming_day(feed), **_derived_amounts(feed, rules)}

    filtered_df = feed_df.filter(reduce(or_, conditions.values()))
    if uses_zones:
        needs_zone = reduce(
            or_, (conditions[block.name] for block in blocks if block.zone_class)
        )
        filtered_df = matches.with_zones(
            filtered_df,
            None if all(block.zone_class for block in blocks) else needs_zone,
        )
    entries = (
        filtered_df.withColumns(derived_columns | weights)
        .unpivot(
            list(dict.fromkeys([*feed_df.columns, *derived_columns])),
            list(weights),
            "block",
            "times",
        )
        .filter("times > 0")
    )
    return _apply_weights(entries, blocks) if uses_zones else entries


def aggregate_to_trips(
    entries: DataFrame,
    blocks: Sequence[MetricBlock],
    matches: DimensionMatches,
    *extra_columns: Column,
) -> DataFrame:
    """Aggregate session entries per block, property, day and patron, then weight them by patron match count.

    This makes trips a simple row count and reduces skew from house cards before the patron join.
    ``extra_columns`` are additional per-trip expressions, such as window functions, evaluated before that join.
    """
    trips = entries.groupBy(*BLOCK_KEYS, "ptnid").agg(
        *sum_columns(*get_additive_amounts(blocks)), *extra_columns
    )
    return weight_by_listings(trips, blocks, matches)


def weight_by_listings(
    trips: DataFrame, blocks: Sequence[MetricBlock], matches: DimensionMatches
) -> DataFrame:
    """For ``named_only`` blocks, weight trip amounts by identified patron match count and drop unmatched trips."""
    named_only_sql = ", ".join(
        f"'{block.name}'" for block in blocks if block.named_only
    )
    if not named_only_sql:
        return trips
    weight = expr(f"IF(block IN ({named_only_sql}), name_matches, 1)")
    return _apply_weights(
        join_lookup(trips, matches.names, "ptnid")
        .withColumn("times", weight)
        .filter("times > 0"),
        blocks,
    )


def _apply_weights(entries: DataFrame, blocks: Sequence[MetricBlock]) -> DataFrame:
    # Nearly every row has a weight of 1, so skip the decimal multiplication in that case.
    weighted_exprs = {
        name: f"IF(times = 1, {name}, {name} * times) AS {name}"
        for name in get_additive_amounts(blocks)
    }
    return entries.selectExpr(
        *(weighted_exprs.get(name, f"`{name}`") for name in entries.columns)
    )


def _derived_amounts(feed: str, rules: HouseRules) -> dict[str, Column]:
    """Return the feed's row-level derived amounts. A null operand nulls the row's contribution to that amount."""
    match feed:
        case "device_days":
            return {"units": expr("IF(assetnum IS NULL, 0L, 1L)")}
        case "table_shifts":
            return {"other_drop": expr("posteddrop_other + posteddrop_other_adj")}
        case "patron_days":
            return {
                "point_shares": point_shares(rules),
                "free_play_shares": free_play_shares(rules),
            }
        case "signups":
            return {"members": expr("IF(ptnid IS NULL, 0L, 1L)")}
        case _:
            return {}
