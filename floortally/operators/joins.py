"""Join helpers for skewed or nullable keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

BROADCAST_ROWS_SETTING = "spark.floortally.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether the row count is within the broadcast threshold. Assumes a few small columns."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if the upper bound on its row count is within the threshold."""
    return broadcast(df) if can_broadcast(df.sparkSession, max_row_count) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with a possibly skewed key to a lookup aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregated lookup is already partitioned by its key and would skip that shuffle, so the key is
    wrapped in a no-op expression to force one. Spark also skips the skew optimization if the next
    step groups by the same key, so aggregate before joining.
    """
    key_col = key if isinstance(key, str) else key[0]
    return df.join(
        lookup.withColumn(key_col, expr(f"greatest({key_col}, {key_col})")), key, how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality.

    Spark shuffles both sides on derived keys that no other step shares, so it can always
    split a skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys occur in the materialized ``keys_df``, broadcasting it if small to avoid a shuffle."""
    return join_null_safe(
        df,
        broadcast_if_small(keys_df.select(*keys).distinct(), keys_df.count()),
        keys,
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
