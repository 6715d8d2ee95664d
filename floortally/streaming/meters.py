"""Streaming ingestion and deduplication of meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from floortally.functions.dates import gaming_day_sql
from floortally.operators.joins import join_null_safe, filter_by_keys
from floortally.sources.loading import Tables
from floortally.sources.schemas import SCHEMAS, record_columns
from floortally.streaming.job import LiveJob

READING_COLUMNS = record_columns("device_days")


class MeterLanding(LiveJob):
    """Deduplicate meter readings, no matter how late a duplicate arrives.

    Duplicates have the same date as the original, so each batch is anti-joined against the matching
    date partitions of the result table, and no separate state store is needed. Existing readings are
    prefiltered by row hash, so only those matching a hash in the batch reach the anti join.
    """

    feeds = ("device_days",)

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        schema = StructType(
            [SCHEMAS["device_days"][column] for column in READING_COLUMNS]
        )
        self.result = self.table(
            "readings", schema, self.by_time(gaming_day_sql("device_days"))
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams["device_days"].select(*READING_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        row_hash = xxhash64(*READING_COLUMNS).alias("digest")
        with self.staged(batch_df.distinct().select("*", row_hash)) as incoming_df:
            existing_df = self.result.read(
                self.result.partitions_of(incoming_df)
            ).select("*", row_hash)
            self.result.append(
                join_null_safe(
                    incoming_df,
                    filter_by_keys(existing_df, incoming_df, ["digest"]),
                    READING_COLUMNS,
                    "left_anti",
                )
            )
