"""Partitioning for aggregations on high-cardinality keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.floortally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the row count to limit task size.

    Otherwise, an aggregation holds every group of an entire file split in memory. After this step,
    aggregations and windows whose keys include ``keys`` run per partition without another shuffle.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task)),
        *keys,
    )
