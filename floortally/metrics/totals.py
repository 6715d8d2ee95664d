"""Compute daily totals for any set of metric blocks, scanning each source feed once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floortally.functions.formulas import HIGH_PRECISION_MONEY, named_exprs, sum_columns
from floortally.metrics.blocks import (
    ATTACHED_BLOCKS,
    BLOCKS,
    BASE_BLOCK,
    MetricBlock,
    get_additive_amounts,
    group_blocks_by_feed,
)
from floortally.metrics.dimensions import DimensionMatches
from floortally.metrics.entries import (
    BLOCK_KEYS,
    build_block_entries,
    aggregate_to_trips,
)
from floortally.operators.joins import union_all
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables


def compute_block_totals(
    tables: Tables,
    block_names: Iterable[str],
    *,
    pooled: bool = False,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per block, property and day, with other blocks' measures set to null.

    Null keys form their own groups. With ``pooled``, each block is aggregated across all
    properties and ``provider_abbr`` is null. The exception is ``slot_machines``, which is grouped
    by ``_property_code`` and stores that code in ``provider_abbr``.
    """
    matches = DimensionMatches(tables, rules)
    return union_all(
        _aggregate_feed(tables[feed], blocks, matches, pooled)
        for feed, blocks in group_blocks_by_feed(block_names).items()
    )


def metric_block(
    tables: Tables,
    block_name: str,
    *,
    pooled: bool = False,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute one block over all days, preserving nulls.

    The grain is property and day. With ``pooled`` it is day only, or property code and day for
    ``slot_machines``. An unknown name raises ``ValueError``.
    """
    totals = compute_block_totals(
        tables, [block_name], pooled=pooled, rules=rules
    ).drop("block")
    if not pooled:
        return totals
    if block_name == BASE_BLOCK:
        return totals.withColumnRenamed("provider_abbr", "_property_code")
    return totals.drop("provider_abbr")


def export_blocks(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Register all temporary views and return the nine attached (non-base) blocks in long format."""
    matches = DimensionMatches(tables, rules)
    _register_temp_views(tables, BLOCKS, matches)
    feed_groups = group_blocks_by_feed(ATTACHED_BLOCKS).items()
    return unpivot_totals(
        union_all(
            _aggregate_feed(tables[feed], blocks, matches)
            for feed, blocks in feed_groups
        )
    )


def register_views(
    tables: Tables,
    block_names: Iterable[str] = BLOCKS,
    rules: HouseRules = DEFAULT_RULES,
) -> None:
    """Register each source table and each named block as a temporary view for SQL queries."""
    _register_temp_views(tables, block_names, DimensionMatches(tables, rules))


def compute_measures(
    aggregated_df: DataFrame,
    blocks: Iterable[MetricBlock],
    rules: HouseRules,
    keys: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Compute each row's block measures from its summed amounts and ``trips``."""
    measure_exprs = [
        f"IF(block = '{block.name}', {sql}, NULL) AS {name}"
        for block in blocks
        for name, sql in block.measure_sql(rules).items()
    ]
    return aggregated_df.selectExpr(*keys, *measure_exprs)


def unpivot_totals(totals: DataFrame, keys: Sequence[str] = BLOCK_KEYS) -> DataFrame:
    """Unpivot block totals to one row per key and ``measure`` of that block, keeping null values."""
    structs_sql = ", ".join(
        f"struct('{block.name}' AS owner, '{measure}' AS measure, CAST({measure} AS {HIGH_PRECISION_MONEY}) AS value)"
        for block in BLOCKS.values()
        for measure in block.measures
        if measure in totals.columns
    )
    return (
        totals.selectExpr(*keys, f"inline(array({structs_sql}))")
        .filter("owner = block")
        .drop("owner")
    )


def _register_temp_views(
    tables: Tables, block_names: Iterable[str], matches: DimensionMatches
) -> None:
    for table_name, df in tables.items():
        df.createOrReplaceTempView(table_name)
    for feed, blocks in group_blocks_by_feed(block_names).items():
        for block in blocks:
            _aggregate_feed(tables[feed], [block], matches).drop(
                "block"
            ).createOrReplaceTempView(block.name)


def _aggregate_feed(
    feed_df: DataFrame,
    blocks: Sequence[MetricBlock],
    matches: DimensionMatches,
    pooled: bool = False,
) -> DataFrame:
    feed = blocks[0].feed
    entries = build_block_entries(feed_df, blocks, matches)
    if pooled:
        property_code_sql = (
            f"IF(block = '{BASE_BLOCK}', _property_code, NULL)"
            if feed == "device_days"
            else "NULL"
        )
        entries = entries.withColumn(
            "provider_abbr", expr(f"CAST({property_code_sql} AS string)")
        )
    aggregates = sum_columns(*get_additive_amounts(blocks))
    if feed == "ratings":
        entries = aggregate_to_trips(entries, blocks, matches)
        aggregates += named_exprs(trips="count(*)")
    return compute_measures(
        entries.groupBy(*BLOCK_KEYS).agg(*aggregates), blocks, matches.rules
    )
