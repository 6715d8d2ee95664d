"""Query entry points that load source tables and run the floor analyses."""

from pyspark.sql import DataFrame, SparkSession

from floortally.floor import machines, occupancy, placement, tables, trends
from floortally.plans import periods
from floortally.plans.reports import build_report_rows
from floortally.sources.loading import load_report_tables, load_table, load_tables


def daily_operating_ratios(spark: SparkSession, location: str) -> DataFrame:
    """Compute total and net win, hold, win per unit and carded share for each reported day."""
    return trends.operating_ratios(
        build_report_rows(load_report_tables(spark, location), periods.all_days())
    )


def win_trend_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily win with month-to-date, year-to-date and rolling 7-day totals and week-over-week change."""
    return trends.win_trend(
        load_report_tables(
            spark, location, "device_days", "table_shifts", "devices", "zones"
        )
    )


def zone_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compare each zone's monthly win per machine-day with its property's average."""
    return machines.zone_performance(
        **load_tables(spark, location, "device_days", "devices", "zones")
    )


def machine_win_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank machines by win per day within each property and month."""
    return machines.rank_machines_by_win(load_table(spark, location, "device_days"))


def meter_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return coin-in readings that are outliers relative to their machine's median."""
    return machines.meter_outliers(load_table(spark, location, "device_days"))


def machine_win_zone_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate machine results by historical and current zone class."""
    table_names = ("device_days", "device_moves", "devices", "zones")
    return placement.win_by_zone_class(**load_tables(spark, location, *table_names))


def machine_zone_effects(spark: SparkSession, location: str) -> DataFrame:
    """Decompose coin-in into machine and zone effects."""
    return placement.fit_zone_effects(
        **load_tables(spark, location, "device_days", "device_moves")
    )


def table_hold_by_game(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly drop, win and hold per table game and shift."""
    return tables.hold_by_game(load_table(spark, location, "table_shifts"))


def chip_count_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Return shifts whose opening chip count differs from the table's previous closing count."""
    return tables.chip_count_breaks(load_table(spark, location, "table_shifts"))


def rated_vs_posted_drop(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile rated cash buy-ins against posted drop per table and day."""
    return tables.rated_vs_posted(
        **load_tables(spark, location, "ratings", "table_shifts")
    )


def hourly_floor_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Compute the number of devices in use and their busy time per clock hour."""
    return occupancy.hourly_occupancy(load_table(spark, location, "ratings"))


def peak_concurrent_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Compute peak concurrent sessions per property and day."""
    return occupancy.peak_sessions(load_table(spark, location, "ratings"))


def device_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Score devices by PageRank over patron transitions between devices."""
    return occupancy.device_flow_rank(
        **load_tables(spark, location, "ratings", "patrons")
    )
