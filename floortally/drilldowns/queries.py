"""Standalone drill-down queries for each filter, join, aggregation and conversion in the report.

These reuse the report's predicates and formulas, so their results are consistent with the report.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, date_format, expr, to_date

from floortally.functions import formulas, predicates
from floortally.functions.dates import date_from_parts, gaming_day
from floortally.functions.formulas import money_sum, named_exprs
from floortally.metrics.blocks import PROPERTY_DAY_KEYS, BASE_BLOCK
from floortally.metrics.dimensions import count_zone_listings
from floortally.metrics.queries import slot_machines
from floortally.metrics.totals import compute_block_totals, metric_block, register_views
from floortally.operators.joins import join_lookup, union_all
from floortally.plans import periods
from floortally.plans.reports import attach_blocks_to_slots, sort_by_day, zero_fill
from floortally.rules import DEFAULT_RULES as RULES
from floortally.sources.loading import load_report_tables, load_table

SESSION_COLUMNS = (
    "ratingid",
    *PROPERTY_DAY_KEYS,
    "ptnid",
    "devid",
    "devtypid",
    "gameid",
    "status",
)
METER_COLUMNS = (*PROPERTY_DAY_KEYS, "devid", "playcnt", "coininamt")
MACHINE_TABLES = ("device_days", "devices", "zones")


def _load_feed(spark: SparkSession, location: str, feed: str) -> DataFrame:
    return load_table(spark, location, feed).select("*", gaming_day(feed))


def source_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count total rows and complete rows (no nulls in the columns the report reads) per source table."""
    return union_all(
        df.agg(
            *named_exprs(
                source=f"'{name}'",
                row_count="count(*)",
                complete=f"count({', '.join(df.columns)})",
            )
        )
        for name, df in load_report_tables(spark, location).items()
    )


def carded_share_from_views(spark: SparkSession, location: str) -> DataFrame:
    """Compute the carded share of slot win in Spark SQL from two metric blocks registered as views."""
    register_views(
        load_report_tables(spark, location, "ratings", *MACHINE_TABLES),
        [BASE_BLOCK, "carded_slots"],
    )
    return spark.sql(
        f"""SELECT provider_abbr, gamingday, propslotgrosswin, cardedslotgrosswin,
                   {formulas.ratio("cardedslotgrosswin", "propslotgrosswin")} AS carded_share
            FROM slot_machines LEFT JOIN carded_slots USING (provider_abbr, gamingday)"""
    )


# Filters.


def finished_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return session messages with the finished status, the only status the report includes."""
    return (
        _load_feed(spark, location, "ratings")
        .filter(predicates.is_finished(RULES))
        .select(*SESSION_COLUMNS)
    )


def carded_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return session messages that have a loyalty card number."""
    return (
        _load_feed(spark, location, "ratings")
        .filter(predicates.is_carded(RULES))
        .select(*SESSION_COLUMNS)
    )


def machine_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return session messages from slot and hybrid machines."""
    return (
        _load_feed(spark, location, "ratings")
        .filter(predicates.is_at_machine(RULES))
        .select(*SESSION_COLUMNS)
    )


def sessions_outside_poker(spark: SparkSession, location: str) -> DataFrame:
    """Return session messages with a non-null, non-poker game ID."""
    return (
        _load_feed(spark, location, "ratings")
        .filter(~predicates.is_poker(RULES))
        .select(*SESSION_COLUMNS)
    )


def meters_outside_hybrid_zones(spark: SparkSession, location: str) -> DataFrame:
    """Return meter readings whose zone name is non-null and not a hybrid zone name."""
    return meters_with_zone(spark, location).filter(predicates.is_slot_zone(RULES))


def identified_patrons(spark: SparkSession, location: str) -> DataFrame:
    """Return patron records whose last name is neither null nor a placeholder."""
    return (
        load_table(spark, location, "patrons")
        .filter(predicates.is_named(RULES))
        .select("ptnid", "lastname")
    )


def meters_in_service(spark: SparkSession, location: str) -> DataFrame:
    """Return in-service readings. All qualify for slots; only those flagged ``played`` qualify for hybrids."""
    meters = _load_feed(spark, location, "device_days").filter(
        predicates.is_in_service()
    )
    return meters.select(*METER_COLUMNS, predicates.is_played().alias("played"))


def meters_since_year(
    spark: SparkSession, location: str, year: int = periods.FIRST_YEAR
) -> DataFrame:
    """Return meter readings from ``year`` onward, the period used by the pooled report."""
    return _load_meters_for_period(spark, location, periods.since_year(year))


def meters_of_recent_days(
    spark: SparkSession, location: str, as_of: date = date(2021, 7, 3)
) -> DataFrame:
    """Return meter readings within the daily report's lookback window."""
    return _load_meters_for_period(spark, location, periods.trailing_days(as_of=as_of))


def meters_of_day(
    spark: SparkSession, location: str, day: date = date(2021, 6, 18)
) -> DataFrame:
    """Return meter readings for one gaming day."""
    return _load_meters_for_period(spark, location, periods.on_day(day))


def meters_of_month(
    spark: SparkSession, location: str, year: int = 2021, month: int = 6
) -> DataFrame:
    """Return meter readings for one calendar month."""
    return _load_meters_for_period(spark, location, periods.in_month(year, month))


def _load_meters_for_period(
    spark: SparkSession, location: str, period: periods.Period
) -> DataFrame:
    return period.of_feed(
        _load_feed(spark, location, "device_days"), "device_days"
    ).select(*METER_COLUMNS)


# Joins.


def meters_with_zone(spark: SparkSession, location: str) -> DataFrame:
    """Join readings to each of their machine's zones; ``listings`` is how often the report counts them there."""
    tables = load_report_tables(spark, location, *MACHINE_TABLES)
    meters = tables["device_days"].select("*", gaming_day("device_days"))
    joined = join_lookup(
        meters,
        count_zone_listings(tables["devices"], tables["zones"]),
        "devid",
        "inner",
    )
    return joined.select(*METER_COLUMNS, "zoneid", "zonename", "listings")


def sessions_with_patron(spark: SparkSession, location: str) -> DataFrame:
    """Inner join session messages to patrons, adding a last name and total and identified patron record counts."""
    patrons = (
        load_table(spark, location, "patrons")
        .withColumn("identifies", predicates.is_named(RULES))
        .groupBy("ptnid")
        .agg(
            *named_exprs(
                lastname="min(lastname)",
                listings="count(*)",
                name_matches="count_if(identifies)",
            )
        )
    )
    sessions = join_lookup(
        _load_feed(spark, location, "ratings"), patrons, "ptnid", "inner"
    )
    return sessions.select(*SESSION_COLUMNS, "lastname", "listings", "name_matches")


def slots_with_table_games(spark: SparkSession, location: str) -> DataFrame:
    """Left join slot totals to table game totals on property and day, without zero-filling nulls."""
    tables = load_report_tables(spark, location, "table_shifts", *MACHINE_TABLES)
    return metric_block(tables, BASE_BLOCK).join(
        metric_block(tables, "table_games"), list(PROPERTY_DAY_KEYS), "left"
    )


def slots_with_pooled_poker(spark: SparkSession, location: str) -> DataFrame:
    """Left join slot totals to the group-wide daily poker win, which repeats for every property."""
    tables = load_report_tables(spark, location, "table_shifts", *MACHINE_TABLES)
    return metric_block(tables, BASE_BLOCK).join(
        metric_block(tables, "poker", pooled=True), "gamingday", "left"
    )


def slots_with_signups_by_label(spark: SparkSession, location: str) -> DataFrame:
    """Left join slot units to ``signups_by_date_label`` on property and the date parsed from the labels."""
    date_parts = (
        f"CAST({label} AS int)" for label in ("year_label", "month_label", "day_label")
    )
    signups = signups_by_date_label(spark, location).withColumn(
        "gamingday", expr(date_from_parts(*date_parts))
    )
    slots = slot_machines(spark, location).select(*PROPERTY_DAY_KEYS, "slotunits")
    return slots.join(signups, list(PROPERTY_DAY_KEYS), "left")


def slots_with_hybrids(spark: SparkSession, location: str) -> DataFrame:
    """Add daily hybrid totals to slot totals once per property and day, with no per-machine fan-out."""
    tables = load_report_tables(spark, location, *MACHINE_TABLES)
    return attach_blocks_to_slots(
        compute_block_totals(tables, [BASE_BLOCK, "hybrid_machines"]), PROPERTY_DAY_KEYS
    )


def slots_in_day_order(spark: SparkSession, location: str) -> DataFrame:
    """Return slot totals in the report's sort order."""
    return sort_by_day(slot_machines(spark, location))


def table_games_as_shown(spark: SparkSession, location: str) -> DataFrame:
    """Return table game totals as reported, with 0 where a metric or its join key is null."""
    block = metric_block(
        load_report_tables(spark, location, "table_shifts"), "table_games"
    )
    return zero_fill(
        block, ["proptabledrop", "proptablegrosswin", "tablempl"], PROPERTY_DAY_KEYS
    )


# Control totals per property and day, over every row of a feed.


def metered_coin_in(spark: SparkSession, location: str) -> DataFrame:
    """Sum all metered coin-in, regardless of the machine's zone or state."""
    return _control_totals(
        spark, location, "device_days", coin_in=money_sum("coininamt")
    )


def tagged_readings(spark: SparkSession, location: str) -> DataFrame:
    """Count all readings and units (readings with a non-null asset number)."""
    return _control_totals(
        spark, location, "device_days", readings="count(*)", units="count(assetnum)"
    )


def distinct_cards(spark: SparkSession, location: str) -> DataFrame:
    """Count session messages and distinct card numbers."""
    return _control_totals(
        spark, location, "ratings", messages="count(*)", cards="count(DISTINCT ptnid)"
    )


def session_win_by_method(spark: SparkSession, location: str) -> DataFrame:
    """Compare the report's session win (a difference of sums) with the win of rows that have both amounts."""
    row_level_win = money_sum("totbuyin - totwalkwith")
    return _control_totals(
        spark,
        location,
        "ratings",
        win=formulas.SESSION_WIN.of_sums,
        complete_rows_win=row_level_win,
    )


def other_table_drop(spark: SparkSession, location: str) -> DataFrame:
    """Sum adjusted other drop, ignoring shifts where the amount or its adjustment is null."""
    other_drop = money_sum("posteddrop_other + posteddrop_other_adj")
    return _control_totals(spark, location, "table_shifts", other_drop=other_drop)


def _control_totals(
    spark: SparkSession, location: str, feed: str, **aggregates: str
) -> DataFrame:
    return (
        _load_feed(spark, location, feed)
        .groupBy(*PROPERTY_DAY_KEYS)
        .agg(*named_exprs(**aggregates))
    )


def point_value_by_site(spark: SparkSession, location: str) -> DataFrame:
    """Sum redeemed points per property and site, and convert them to money at the site's rate."""
    redemptions = load_table(spark, location, "patron_days").withColumn(
        "shares", formulas.point_shares(RULES)
    )
    value = formulas.shares_as_money("sum(shares)", RULES)
    return redemptions.groupBy("provider_abbr", "gstid").agg(
        *named_exprs(points=money_sum("eprused"), value=value)
    )


def enrolments_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Count enrolments per calendar day across all properties, including placeholder patrons."""
    signups = load_table(spark, location, "signups")
    return signups.groupBy(gaming_day("signups")).agg(
        *named_exprs(enrolments="count(ptnid)")
    )


def signups_by_date_label(spark: SparkSession, location: str) -> DataFrame:
    """Count sign-ups of identified patrons per property and zero-padded year, month and day."""
    patterns = {"year_label": "yyyy", "month_label": "MM", "day_label": "dd"}
    labels = [
        date_format("gamingday", pattern).alias(name)
        for name, pattern in patterns.items()
    ]
    signups = _load_feed(spark, location, "signups").filter(predicates.is_named(RULES))
    return signups.groupBy("provider_abbr", *labels).agg(
        *named_exprs(newsignups="count(ptnid)")
    )


def meter_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Return each property's latest metered day up to today and its count of future-dated readings."""
    return (
        _load_feed(spark, location, "device_days")
        .groupBy("provider_abbr")
        .agg(
            *named_exprs(
                latest_day="max(gamingday) FILTER (WHERE gamingday <= current_date())",
                future_readings="count_if(gamingday > current_date())",
            )
        )
    )


# Row-level amounts and date handling.


def machine_day_results(spark: SparkSession, location: str) -> DataFrame:
    """Return each reading with business-friendly column names and its row-level win."""
    win = formulas.MACHINE_WIN.of_row
    return _load_feed(spark, location, "device_days").select(
        *PROPERTY_DAY_KEYS,
        *named_exprs(machine="devid", games="playcnt", coin_in="coininamt", win=win),
    )


def shift_results(spark: SparkSession, location: str) -> DataFrame:
    """Compute drop and win per shift; each is null if any of its input amounts is null."""
    drop = formulas.TABLE_DROP.of_row
    win = formulas.TABLE_WIN.of_row
    shifts = _load_feed(spark, location, "table_shifts")
    return shifts.select(
        *PROPERTY_DAY_KEYS,
        "devid",
        "shiftnum",
        "gameid",
        *named_exprs(total_drop=drop, win=win),
    )


def redemption_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return each redemption with its site's point rate, which is null if none is configured."""
    rate = formulas.lookup_by_site(RULES.point_rates).alias("rate")
    return _load_feed(spark, location, "patron_days").select(
        *PROPERTY_DAY_KEYS, "ptnid", "gstid", rate
    )


def redemption_values(spark: SparkSession, location: str) -> DataFrame:
    """Return each redemption with its points converted to money."""
    redemptions = _load_feed(spark, location, "patron_days").withColumn(
        "shares", formulas.point_shares(RULES)
    )
    value = formulas.shares_as_money("shares", RULES)
    return redemptions.select(
        *PROPERTY_DAY_KEYS,
        "ptnid",
        "gstid",
        *named_exprs(points="eprused", value=value),
    )


def session_date_fields(spark: SparkSession, location: str) -> DataFrame:
    """Count session messages by raw date fields and parsed gaming day (null for invalid dates)."""
    sessions = _load_feed(spark, location, "ratings")
    return sessions.groupBy(
        "yyyyinserted", "mminserted", "ddinserted", "gamingday"
    ).agg(*named_exprs(messages="count(*)"))


def meter_deadlines(spark: SparkSession, location: str) -> DataFrame:
    """Return each reading with the last run date whose lookback covers it, and whether it was loaded by then."""
    last_run_date = date_add("gamingday", periods.LOOK_BACK_DAYS)
    is_on_time = to_date("loadtime") <= last_run_date
    meters = _load_feed(spark, location, "device_days")
    return meters.select(
        *PROPERTY_DAY_KEYS,
        "devid",
        last_run_date.alias("last_run_date"),
        is_on_time.alias("in_time"),
    )
