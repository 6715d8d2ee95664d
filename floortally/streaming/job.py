"""Shared streaming job infrastructure: file ingestion, checkpointing and replay of stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.session import run_concurrently, session_settings
from floortally.sources.footers import (
    guarded_columns,
    schema_errors,
    with_sentinel_defaults,
)
from floortally.sources.loading import Tables, split_by_load_time
from floortally.sources.schemas import SCHEMAS, check_schema
from floortally.storage.files import Folder
from floortally.storage.tables import PartitionSpec, StoredTable, by_day

BATCH_BYTES = 64 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LiveJob(ABC):
    """Base class for streaming jobs that keep a result table and checkpoint under one directory.

    ``by_time`` sets the granularity of the job's date-partitioned tables. A batch reads and rewrites only
    the affected partitions, so use daily partitions for live feeds and monthly ones for multi-week batches.
    ``shuffle_partitions`` overrides the session setting for the stream and is fixed once checkpointed.
    """

    feeds: ClassVar[tuple[str, ...]] = ("ratings",)
    # Enabled by jobs with one state row per session, which is too large for the JVM heap.
    state_on_disk: ClassVar[bool] = False
    # The output table that the job maintains.
    result: StoredTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        rules: HouseRules = DEFAULT_RULES,
        by_time: Callable[[str], PartitionSpec] = by_day,
        shuffle_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.by_time = by_time
        self.shuffle_partitions = shuffle_partitions
        self._tables: list[StoredTable] = []

    @abstractmethod
    def transform(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. The same batch is retried after a failure."""

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {
            "main": self.transform(streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        }

    def start(self, streams: Tables, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job on streaming DataFrames from any source, with a ``DataStreamWriter`` trigger."""
        for table in self._tables:
            table.recover()
        with session_settings(self.spark, self._stream_settings()):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(streams).items()
            ]

    def catch_up(self, landing_path: str) -> None:
        """Process all files that have landed since the last run, then stop."""
        queries = self.start(
            read_feed_streams(self.spark, landing_path, *self.feeds), availableNow=True
        )
        try:
            with schema_errors():
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def compact(self) -> None:
        """Compact the small files in the job's tables. The job must not be running."""
        for table in self._tables:
            table.compact()

    def table(
        self, name: str, schema: StructType | str, partitioning: PartitionSpec
    ) -> StoredTable:
        """Open a table in the job's directory and register it for recovery and compaction."""
        table = StoredTable(self.spark, f"{self.folder}/{name}", schema, partitioning)
        self._tables.append(table)
        return table

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a batch to temporary Parquet files for the duration of the ``with`` block.

        Downstream steps then get accurate size statistics and run with adaptive query execution,
        which Spark disables for the micro-batches of a stateful stream.
        """
        with Folder(self.spark, f"{self.folder}/staged").scratch_child() as staging_dir:
            df.write.parquet(staging_dir.path)
            yield self.spark.read.schema(df.schema).parquet(staging_dir.path)

    def _stream_settings(self) -> dict[str, str]:
        settings = {}
        if self.state_on_disk:
            settings[_STATE_STORE_PROVIDER_KEY] = self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        if self.shuffle_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.shuffle_partitions)
        return settings


def read_feed_streams(
    spark: SparkSession, landing_path: str, *feeds: str, batch_bytes: int = BATCH_BYTES
) -> Tables:
    """Read the Parquet files in each ``<landing_path>/<feed>`` as a stream with the declared schema.

    If files already exist, the schema of one is validated up front. After that, a batch fails before
    writing anything if a column the job uses is missing or has the wrong type in any file.
    """
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}

    def read_stream(feed: str) -> DataFrame:
        feed_dir = Folder(spark, f"{landing_path}/{feed}")
        if any(not name.startswith(("_", ".")) for name in feed_dir.names()):
            check_schema(
                feed_dir.path, spark.read.parquet(feed_dir.path).schema, SCHEMAS[feed]
            )
        df = spark.readStream.load(
            feed_dir.path, "parquet", with_sentinel_defaults(SCHEMAS[feed]), **options
        )
        return df.select(*guarded_columns(SCHEMAS[feed]))

    return dict(zip(feeds, run_concurrently(spark, read_stream, feeds), strict=True))


def replay(job: LiveJob, tables: Tables, num_batches: int = 3) -> DataFrame:
    """Replay stored feeds through a new job in load time order and return its result.

    Rows are written unchanged to the landing directory in batches of similar size. The job stops after
    each batch and resumes from its checkpoint for the next, as it would under a scheduler.
    """
    quantiles_sql = ", ".join(f"{i / num_batches}D" for i in range(num_batches))
    (start_times,) = (
        tables[job.feeds[0]]
        .selectExpr(f"approx_percentile(loadtime, array({quantiles_sql}), 100)")
        .first()
    )
    landing_path = f"{job.folder}/landing"

    def write_to_landing(feed_batch: tuple[str, DataFrame]) -> None:
        feed, df = feed_batch
        df.write.mode("append").parquet(f"{landing_path}/{feed}")

    for batch_dfs in zip(
        *(
            split_by_load_time(tables[feed], *(start_times or [])[1:])
            for feed in job.feeds
        ),
        strict=True,
    ):
        run_concurrently(
            job.spark, write_to_landing, zip(job.feeds, batch_dfs, strict=True)
        )
        job.catch_up(landing_path)
    return job.result.read()
