"""Feed data quality checks: referential integrity, duplicates, late arrivals, gaps and nulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from floortally.functions.dates import with_valid_gaming_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_at_machine
from floortally.operators.joins import union_all
from floortally.plans.periods import LOOK_BACK_DAYS
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables
from floortally.sources.schemas import record_columns

# An HLL sketch with 2^14 registers has a standard error of 0.8%.
PROFILE_SKETCH_BITS = 14


def find_unmatched_keys(tables: Tables, rules: HouseRules = DEFAULT_RULES) -> DataFrame:
    """Find machine, patron and zone ids with no dimension row, and count the rows the report drops for each."""
    foreign_keys = {
        "ratings_device": (
            tables["ratings"].filter(is_at_machine(rules)),
            "devid",
            tables["devices"],
        ),
        "ratings_patron": (tables["ratings"], "ptnid", tables["patrons"]),
        "meters_device": (tables["device_days"], "devid", tables["devices"]),
        "device_zone": (tables["devices"], "zoneid", tables["zones"]),
    }
    # Aggregating the union of both sides of each foreign key avoids a join and reduces hot keys before the shuffle.
    keys_df = union_all(
        df.selectExpr(
            f"'{fk_name}' AS link", f"{key} AS missing_id", f"{is_target} AS is_target"
        )
        for fk_name, (referencing_df, key, target_df) in foreign_keys.items()
        for df, is_target in (
            (referencing_df, False),
            (target_df.dropna(subset=key), True),
        )
    )
    return (
        keys_df.groupBy("link", "missing_id")
        .agg(*named_exprs(row_count="count(*)", listed="bool_or(is_target)"))
        .filter("NOT listed")
        .drop("listed")
    )


def audit_duplicates(feeds: Tables) -> DataFrame:
    """Count rows, distinct records and duplicated records per feed and property.

    A record is *repeated* if it has multiple rows, and *resent* if their load times differ.
    """
    records_df = union_all(
        df.groupBy(*record_columns(feed))
        .agg(*named_exprs(copies="count(*)", resent="min(loadtime) < max(loadtime)"))
        .selectExpr(f"'{feed}' AS source", "provider_abbr", "copies", "resent")
        for feed, df in feeds.items()
    )
    return records_df.groupBy("source", "provider_abbr").agg(
        *named_exprs(
            row_count="sum(copies)",
            record_count="count(*)",
            repeated_records="count_if(copies > 1)",
            resent_records="count_if(resent)",
        )
    )


def audit_late_arrivals(
    feeds: Tables, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Summarize arrival lag per feed and property, and count the rows that miss the look-back window.

    Lag is the number of days from gaming day to load date. The exact 99th percentile is computed
    from a histogram with one row per lag value.
    """
    arrivals_df = union_all(
        with_valid_gaming_day(df, feed).selectExpr(
            f"'{feed}' AS source",
            "provider_abbr",
            "loadtime",
            "datediff(CAST(loadtime AS date), gamingday) AS lag",
        )
        for feed, df in feeds.items()
    )
    window = Window.partitionBy("source", "provider_abbr")
    return (
        arrivals_df.groupBy("source", "provider_abbr", "lag")
        .agg(*named_exprs(arrived="count(*)", last_loadtime="max(loadtime)"))
        .withColumns(
            {
                "so_far": F.sum("arrived").over(window.orderBy("lag")),
                "total": F.sum("arrived").over(window),
            }
        )
        .groupBy("source", "provider_abbr")
        .agg(
            *named_exprs(
                row_count="sum(arrived)",
                missed_rows=f"sum(IF(lag > {look_back_days:d}, arrived, 0))",
                p99_lag="min(lag) FILTER (WHERE 100 * so_far >= 99 * total)",
                max_lag="max(lag)",
                last_loadtime="max(last_loadtime)",
            )
        )
    )


def find_meter_gaps(device_days: DataFrame) -> DataFrame:
    """Find runs of reporting days with no meter reading between each machine's first and last reading.

    A reporting day is one on which any machine reported. Gaps are detected by comparing consecutive
    readings, so the missing machine-days are never materialized.
    """
    days_df = (
        with_valid_gaming_day(device_days, "device_days")
        .filter("devid IS NOT NULL")
        .select("devid", "gamingday")
    )
    # One row per reporting day, regardless of the number of machines.
    calendar_df = (
        days_df.select("gamingday")
        .distinct()
        .selectExpr(
            "gamingday",
            "row_number() OVER (ORDER BY gamingday) AS position",
            "lag(gamingday) OVER (ORDER BY gamingday) AS day_before",
            "lead(gamingday) OVER (ORDER BY gamingday) AS day_after",
        )
    )
    machine_window = "OVER (PARTITION BY devid ORDER BY gamingday)"
    return (
        days_df.distinct()
        .join(broadcast(calendar_df), "gamingday")
        .selectExpr(
            "devid",
            f"lag(day_after) {machine_window} AS first_missed",
            "day_before AS last_missed",
            f"position - lag(position) {machine_window} - 1L AS missed_days",
        )
        .filter("missed_days > 0")
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, in one pass over each table."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    # Hash values first because the HLL sketch supports few types and ignores empty strings.
    profile_exprs = ", ".join(
        f"""struct('{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
              hll_sketch_estimate(hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {PROFILE_SKETCH_BITS}))
                AS distinct_estimate)"""
        for column in df.columns
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        f"'{name}' AS source", "inline(profiles)"
    )
