"""Approximate distinct patrons, quantiles and heavy-hitter cards, each in one pass that shuffles only sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from floortally.functions.dates import with_valid_gaming_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded_play, is_play
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.storage.tables import StoredTable, by_month

# A HyperLogLog of 2^14 registers takes 8 KB and has a standard error of 0.8%.
PATRON_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# With this many counters, the error in a card's count is at most 0.03% of all rows.
HEAVY_HITTER_COUNTERS = 10_000


def summary_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of daily patron sketches, to be upserted by property and day."""
    return StoredTable(
        spark,
        path,
        "provider_abbr string, gamingday date, patrons binary",
        by_month("gamingday"),
    )


def daily_patron_summaries(
    ratings_df: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the carded patrons who played, per property and day."""
    return (
        with_valid_gaming_day(ratings_df.filter(is_carded_play(rules)), "ratings")
        .groupBy(*PROPERTY_DAY_KEYS)
        .agg(*named_exprs(patrons=f"hll_sketch_agg(ptnid, {PATRON_SKETCH_BITS})"))
    )


def rolling_active_patrons(sketches_df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct patrons per day and over a trailing ``window_days`` window, using only the sketches."""
    window_spec = f"PARTITION BY provider_abbr ORDER BY unix_date(gamingday) RANGE {window_days - 1:d} PRECEDING"
    return sketches_df.selectExpr(
        *PROPERTY_DAY_KEYS,
        "hll_sketch_estimate(patrons) AS day_patrons",
        f"hll_sketch_estimate(hll_union_agg(patrons) OVER ({window_spec})) AS active_{window_days}d",
    )


def session_quantiles(
    ratings_df: DataFrame, rules: HouseRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 of session length and buy-in, per property and device type."""
    group_keys = ("provider_abbr", "devtypid")
    measures = ("timeondevsec", "totbuyin")
    quantiles_expr = (
        f"approx_percentile(value, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    )
    return (
        ratings_df.filter(is_play(rules))
        .selectExpr(
            *group_keys,
            *(f"CAST({measure} AS double) AS {measure}" for measure in measures),
        )
        .unpivot(group_keys, measures, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "measure")
        .agg(*named_exprs(value_count="count(*)", q=quantiles_expr))
        .selectExpr(
            *group_keys,
            "measure",
            "value_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_heavy_hitter_cards(
    ratings_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every card number found in at least ``min_share`` of session messages, and none below half that."""
    cutoff_share = 0.75 * min_share
    # The count error of a frequent-items sketch is at most about 3.5 * total rows / number of counters.
    num_counters = max(HEAVY_HITTER_COUNTERS, ceil(3.5 / (min_share - cutoff_share)))
    top_k_expr = f"approx_top_k(ptnid, {ceil(2 / min_share)}, {num_counters})"
    return (
        ratings_df.filter("ptnid IS NOT NULL")
        .agg(*named_exprs(leaders=top_k_expr, total_rows="count(*)"))
        .selectExpr("inline(leaders) AS (ptnid, row_estimate)", "total_rows")
        .filter(f"row_estimate >= {cutoff_share!r}D * total_rows")
    )
