"""The ingest jobs over a source location, each storing its tables in a new folder under ``spark.checkpoint.dir``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floortally.ingest.quarantine import load_feeds
from floortally.ingest.zone_history import ZoneHistory
from floortally.sources.loading import split_by_load_time, load_table, load_tables
from floortally.sources.schemas import FACTS
from floortally.storage.workspace import make_run_path


def source_load_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Load the five fact feeds, quarantine rows without a property or valid date, and return counts per outcome."""
    return load_feeds(
        load_tables(spark, location, *FACTS), make_run_path(spark, "source_load")
    )


def device_zone_history(
    spark: SparkSession,
    location: str,
    cutoffs: Sequence[datetime] = (datetime(2021, 5, 1),),
) -> DataFrame:
    """Build each machine's zone history by merging moves in batches split at the given load times."""
    history = ZoneHistory(spark, make_run_path(spark, "zone_history"))
    for batch in split_by_load_time(
        load_table(spark, location, "device_moves"), *cutoffs
    ):
        history.merge(batch)
    return history.periods.read()
