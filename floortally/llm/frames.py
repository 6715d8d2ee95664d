"""Shared DataFrame helpers for deduplicating by id, materializing intermediate results and sizing partitions."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
)

from floortally.operators.joins import broadcast_if_small
from floortally.session import session_settings
from floortally.storage.files import Folder
from floortally.storage.workspace import (
    materialize_as_files,
    make_run_path,
    get_checkpoint_dir,
)

Store = Callable[[DataFrame], DataFrame]

# Cap the Arrow batch size, since executors and Python workers retain the buffers of their largest batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6000000"}
# Shuffle files are no longer needed once the result is materialized.
_MATERIALIZE_CONF = _SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the greatest content value per id, breaking ties on the other columns.

    Ids are counted first so that the content is shuffled only if there are duplicates.
    """
    non_null_df = df.filter(col(key).isNotNull())
    total_count, distinct_count = non_null_df.select(
        count(key), count_distinct(key)
    ).first()
    if total_count == distinct_count:
        return non_null_df
    row = struct("*")
    ranked_df = non_null_df.select(
        key,
        row.alias("row"),
        struct(content_col, row.cast("string")).alias("precedence"),
    )
    return (
        ranked_df.groupBy(key)
        .agg(max_by("row", "precedence").alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized ``excluded_df`` on ``doc_id``, keeping all their columns."""
    excluded_ids = broadcast_if_small(excluded_df.select("doc_id"), excluded_df.count())
    return (
        nest_documents(deduplicate_by_id(docs))
        .join(excluded_ids, "doc_id", "left_anti")
        .select("document.*")
    )


def nest_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full row nested in a ``document`` struct to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), struct("*").alias("document"))


def unnest_documents(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct into top-level columns, replacing its ``text``."""
    return df.select(col("document").withField("text", text).alias("document")).select(
        "document.*"
    )


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a new table in shared storage that outlives the job and its executors."""
    return _write(df, make_run_path(df.sparkSession, label))


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table. Use only for results of bounded size."""
    with session_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return df.toArrow()


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int, label: str
) -> DataFrame:
    """Like ``materialize_table``, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle.

    The bucket count is capped at Spark's configured maximum, in which case each bucket holds more keys.
    """
    spark = df.sparkSession
    table_name = f"floortally_{uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with session_settings(spark, _MATERIALIZE_CONF):
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=make_run_path(spark, label)
        )
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The DataFrame keeps its bucket spec and files after the table is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize_table`` whose tables are deleted when the block exits, even on error."""
    temp_dir = Folder(spark, get_checkpoint_dir(spark)).new_child()
    try:
        yield lambda df: _write(df, temp_dir.new_child().path)
    finally:
        temp_dir.remove()


def prefer_small_batches(spark: SparkSession) -> None:
    """Default the session to small Arrow batches so lazily evaluated results use them too. Keep any existing size."""
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def choose_partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count large enough that each partition fits in a task and no core is idle."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def _write(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_as_files(df, path)
