"""Load the fact feeds, quarantining rows that lack the property or valid date needed for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from floortally.functions.dates import gaming_day
from floortally.functions.formulas import named_exprs
from floortally.operators.joins import union_all
from floortally.plans.periods import Period
from floortally.session import run_concurrently
from floortally.sources.loading import Tables
from floortally.sources.schemas import FACTS, SCHEMAS
from floortally.storage.files import Folder
from floortally.storage.tables import StoredTable, by_month, by_year

OUTCOMES = ("loaded", "no_property", "bad_date")


def with_outcome(df: DataFrame, feed: str) -> DataFrame:
    """Add the ``gamingday`` and ``outcome`` columns. A missing property takes precedence over an invalid date."""
    outcome_sql = """CASE WHEN provider_abbr IS NULL THEN 'no_property'
                      WHEN gamingday IS NULL THEN 'bad_date' ELSE 'loaded' END"""
    return df.select("*", gaming_day(feed)).withColumn("outcome", expr(outcome_sql))


def load_feeds(feeds: Tables, folder: str) -> DataFrame:
    """Write each feed to ``loaded/`` and ``quarantine/``, and return row and day counts per feed and outcome.

    Rows are stored unchanged, including duplicates, and each goes to exactly one of the two locations.
    Each run overwrites the previous output, so the load is idempotent.
    """
    spark = next(iter(feeds.values())).sparkSession
    written_df = union_all(
        run_concurrently(
            spark, lambda feed: _write_feed(feeds[feed], feed, folder), feeds
        )
    )
    daily_counts = written_df.groupBy("source", "outcome", "gamingday").agg(
        *named_exprs(row_count="count(*)")
    )
    values_sql = ", ".join(
        f"('{feed}', '{outcome}', 0L)" for feed in feeds for outcome in OUTCOMES
    )
    zero_counts = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS zeros(source, outcome, row_count)"
    )
    return (
        union_all([daily_counts, zero_counts])
        .groupBy("source", "outcome")
        .agg(*named_exprs(row_count="sum(row_count)", day_count="count(gamingday)"))
    )


def read_loaded_feeds(spark: SparkSession, folder: str, period: Period) -> Tables:
    """Read the rows accepted by ``load_feeds``, pruning partitions that do not overlap the period."""
    if "loaded" not in Folder(spark, folder).names():
        raise ValueError(f"no feeds have been loaded into {folder}")
    feeds = {}
    period_bounds = spark.sql(
        f"VALUES DATE '{period.first}', DATE '{period.last}' AS ends(gamingday)"
    )
    for feed in FACTS:
        table = _get_loaded_table(spark, folder, feed)
        partition_bounds = table.partitions_of(period_bounds)
        feeds[feed] = table.read(
            p
            for p in table.partitions()
            if min(partition_bounds) <= p <= max(partition_bounds)
        ).drop("gamingday")
    return feeds


def _get_loaded_table(spark: SparkSession, folder: str, feed: str) -> StoredTable:
    # Sign-ups are sparse and span many years, so monthly partitions would be too small.
    partitioning = by_year if feed == "signups" else by_month
    schema = f"{SCHEMAS[feed].toDDL()}, gamingday date"
    return StoredTable(
        spark, f"{folder}/loaded/{feed}", schema, partitioning("gamingday")
    )


def _write_feed(df: DataFrame, feed: str, folder: str) -> DataFrame:
    """Write one feed, and read back the gaming day and outcome of every row written."""
    classified_df = with_outcome(df, feed)
    valid_df = classified_df.filter("outcome = 'loaded'").drop("outcome")
    invalid_df = classified_df.filter("outcome <> 'loaded'")
    loaded_table = _get_loaded_table(df.sparkSession, folder, feed)
    quarantine_table = StoredTable(
        df.sparkSession,
        f"{folder}/quarantine/{feed}",
        invalid_df.schema,
        by_year("gamingday"),
    )
    loaded_table.replace(valid_df)
    quarantine_table.replace(invalid_df)
    stored_df = union_all(
        [
            loaded_table.read().withColumn("outcome", lit("loaded")),
            quarantine_table.read(),
        ]
    )
    return stored_df.selectExpr(f"'{feed}' AS source", "outcome", "gamingday")
