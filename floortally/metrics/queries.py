"""Entry points that compute each metric block per property and day from a source location."""

from pyspark.sql import DataFrame, SparkSession

from floortally.metrics.blocks import block_named
from floortally.metrics.totals import export_blocks, metric_block
from floortally.sources.loading import load_report_tables, load_tables


def compute_block_by_name(
    spark: SparkSession, location: str, block_name: str, pooled: bool = False
) -> DataFrame:
    """Compute a block, loading only the tables it needs. Raise ``ValueError`` for an unknown name."""
    tables = load_report_tables(
        spark, location, *block_named(block_name).tables, pooled=pooled
    )
    return metric_block(tables, block_name, pooled=pooled)


def slot_machines(spark: SparkSession, location: str) -> DataFrame:
    """Return units, coin-in, win and cash drop for slots, including idle machines."""
    return compute_block_by_name(spark, location, "slot_machines")


def hybrid_machines(spark: SparkSession, location: str) -> DataFrame:
    """Return units, win and cash drop for hybrid machines that were played."""
    return compute_block_by_name(spark, location, "hybrid_machines")


def carded_slots(spark: SparkSession, location: str) -> DataFrame:
    """Return trips, time, cash buy-in and win for carded slot play, including unidentified patrons."""
    return compute_block_by_name(spark, location, "carded_slots")


def carded_hybrids(spark: SparkSession, location: str) -> DataFrame:
    """Return trips, time, cash buy-in and win for carded hybrid machine play, including unidentified patrons."""
    return compute_block_by_name(spark, location, "carded_hybrids")


def carded_tables(spark: SparkSession, location: str) -> DataFrame:
    """Return trips, time, cash buy-in and win for identified patrons at table games, excluding poker."""
    return compute_block_by_name(spark, location, "carded_tables")


def carded_total(spark: SparkSession, location: str) -> DataFrame:
    """Return trips, time and win for identified patrons across all machines and tables, including poker."""
    return compute_block_by_name(spark, location, "carded_total")


def pooled_carded_total(spark: SparkSession, location: str) -> DataFrame:
    """Return daily carded totals across all properties. Same-day visits to several properties count as one trip."""
    return compute_block_by_name(spark, location, "carded_total", pooled=True)


def free_play(spark: SparkSession, location: str) -> DataFrame:
    """Return the monetary value of redeemed reward points, with and without non-cashable credit."""
    return compute_block_by_name(spark, location, "free_play")


def new_signups(spark: SparkSession, location: str) -> DataFrame:
    """Return loyalty sign-up counts for identified patrons."""
    return compute_block_by_name(spark, location, "new_signups")


def table_games(spark: SparkSession, location: str) -> DataFrame:
    """Return drop, win and other drop for table games, excluding poker."""
    return compute_block_by_name(spark, location, "table_games")


def poker(spark: SparkSession, location: str) -> DataFrame:
    """Return poker win."""
    return compute_block_by_name(spark, location, "poker")


def metric_block_export(spark: SparkSession, location: str) -> DataFrame:
    """Register the sources and blocks as temporary views, and return the nine attached blocks in long format."""
    return export_blocks(load_tables(spark, location))
