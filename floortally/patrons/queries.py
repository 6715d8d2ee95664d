"""Entry points that load tables from a source location and run the patron analyses."""

from pyspark.sql import DataFrame, SparkSession

from floortally.patrons import (
    accounts,
    behaviour,
    companions,
    compliance,
    game_sets,
    offers,
    worth,
)
from floortally.sources.loading import Tables, load_table, load_tables
from floortally.storage.tables import replace_table
from floortally.storage.workspace import make_run_path


def _load_sessions_and_patrons(spark: SparkSession, location: str) -> Tables:
    return load_tables(spark, location, "ratings", "patrons")


def carded_total_cutoff_hour(
    spark: SparkSession, location: str, cutoff_hour: int = 6
) -> DataFrame:
    """Aggregate carded play by a gaming day starting at ``cutoff_hour``, so an overnight visit counts as one trip."""
    return worth.carded_total_by_cutoff_hour(
        **_load_sessions_and_patrons(spark, location), cutoff_hour=cutoff_hour
    )


def carded_monthly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct patrons, trips, play time and win by property and month, with subtotals."""
    return worth.monthly_totals(**_load_sessions_and_patrons(spark, location))


def patron_trip_table(
    spark: SparkSession, location: str, table_name: str = "patron_trips"
) -> DataFrame:
    """Save the trips underlying the report's counts as a named table, and read it back."""
    return replace_table(
        worth.trips(**_load_sessions_and_patrons(spark, location)),
        table_name,
        make_run_path(spark, table_name),
    )


def top_patrons_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 patrons by house win for each property and month."""
    return worth.top_patrons(**_load_sessions_and_patrons(spark, location))


def patron_worth_deciles(spark: SparkSession, location: str) -> DataFrame:
    """Rank all identified patrons into deciles by lifetime win."""
    return worth.worth_deciles(**_load_sessions_and_patrons(spark, location))


def free_play_reinvestment(spark: SparkSession, location: str) -> DataFrame:
    """Compare redeemed free play with house win for each card and month."""
    return worth.free_play_reinvestment(
        **load_tables(spark, location, "patron_days", "ratings")
    )


def signup_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of each monthly signup cohort that plays in each month from signup onward."""
    return behaviour.cohort_retention(
        **load_tables(spark, location, "signups", "ratings")
    )


def monthly_patron_flow(spark: SparkSession, location: str) -> DataFrame:
    """Count each month's new, retained and reactivated cards, and those that churn the next month."""
    return behaviour.monthly_retention_and_churn(load_table(spark, location, "ratings"))


def cross_property_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count the patrons shared by each pair of properties."""
    return behaviour.property_overlap(**_load_sessions_and_patrons(spark, location))


def overlapping_card_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Find sessions that overlap another session on the same card."""
    return behaviour.overlapping_sessions(load_table(spark, location, "ratings"))


def frequent_game_sets(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs and triples of games frequently played on the same trip."""
    return game_sets.frequent_game_sets(**_load_sessions_and_patrons(spark, location))


def merged_account_survivors(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each account's merge chain to its surviving account."""
    return accounts.resolve_surviving_accounts(load_table(spark, location, "patrons"))


def trips_by_person(spark: SparkSession, location: str) -> DataFrame:
    """Compare the report's trip counts with distinct people, counting merged accounts as one person."""
    return accounts.trips_by_person(**_load_sessions_and_patrons(spark, location))


def split_cash_watchlist(spark: SparkSession, location: str) -> DataFrame:
    """Find cards whose cash buy-in exceeds 10,000 over three days but not on any single property-day."""
    return compliance.detect_cash_structuring(load_table(spark, location, "ratings"))


def free_play_without_play(spark: SparkSession, location: str) -> DataFrame:
    """Find free play redeemed on days when the card has no tracked play at the property."""
    return compliance.find_free_play_without_sessions(
        **load_tables(spark, location, "patron_days", "ratings")
    )


def companion_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of patrons who repeatedly start sessions at the same table together."""
    return companions.companion_groups(**_load_sessions_and_patrons(spark, location))


def patron_theoretical_win(spark: SparkSession, location: str) -> DataFrame:
    """Return the theoretical (expected) house win for each patron, per month and per trip."""
    return worth.theoretical_win(load_table(spark, location, "ratings"))


def offer_holdout_results(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the incremental trips and buy-in from each free-play mailing, relative to its holdout group."""
    return offers.holdout_results(**load_tables(spark, location, "offers", "ratings"))
