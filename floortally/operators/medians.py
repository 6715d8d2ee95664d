"""Exact medians per group, for groups of any size."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from floortally.functions.formulas import named_exprs
from floortally.operators.joins import broadcast_if_small, join_null_safe
from floortally.operators.ordered import with_preceding_aggregates
from floortally.storage.workspace import materialize

MAX_SORTED_GROUP_ROWS = 20_000


def with_median_and_spread(
    rows: DataFrame,
    key: str,
    value: str,
    max_sorted_group_rows: int = MAX_SORTED_GROUP_ROWS,
) -> DataFrame:
    """Add the per-group ``median`` and median absolute deviation (``spread``) of a decimal column.

    Both are exact decimals; key and value must not be null. Groups within the size limit are sorted in
    one shuffle. Larger groups are ranked across tasks, so that no single task holds an entire one.
    """
    group_sizes = rows.groupBy(key).agg(*named_exprs(_size="count(*)"))
    large_groups = materialize(group_sizes.filter(col("_size") > max_sorted_group_rows))
    num_large_groups = large_groups.count()
    if num_large_groups == 0:
        return _add_median_and_mad(rows, key, value, _median_within_task)
    large_groups = broadcast_if_small(large_groups, num_large_groups)
    small_group_rows = join_null_safe(rows, large_groups, [key], "left_anti")
    large_group_rows = materialize(join_null_safe(rows, large_groups, [key]))
    return _add_median_and_mad(
        small_group_rows, key, value, _median_within_task
    ).unionByName(
        _add_median_and_mad(
            large_group_rows,
            key,
            value,
            partial(_median_across_tasks, groups=num_large_groups),
        ).drop("_size")
    )


def _add_median_and_mad(
    rows: DataFrame, key: str, value: str, with_median: Callable[..., DataFrame]
) -> DataFrame:
    deviations = with_median(rows, key, value, "median").withColumn(
        "_distance", expr(f"abs({value} - median)")
    )
    return with_median(deviations, key, "_distance", "spread").drop("_distance")


def _median_within_task(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    ordered_window = f"PARTITION BY {key} ORDER BY {value}"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    is_middle = f"2 * row_number() OVER ({ordered_window}) - count(*) OVER ({unbounded_window}) IN (0, 1, 2)"
    return (
        rows.withColumn("_middle", expr(f"IF({is_middle}, {value}, NULL)"))
        .withColumn(
            name,
            expr(
                f"(min(_middle) OVER ({unbounded_window}) + max(_middle) OVER ({unbounded_window})) * 0.5"
            ),
        )
        .drop("_middle")
    )


def _median_across_tasks(
    rows: DataFrame, key: str, value: str, name: str, groups: int
) -> DataFrame:
    value_counts = rows.groupBy(key, "_size", value).agg(
        *named_exprs(copies="count(*)")
    )
    medians = (
        with_preceding_aggregates(
            value_counts, [key], [value], {"below": ("sum", "copies")}
        )
        .filter("2 * below <= _size AND _size <= 2 * (below + copies)")
        .groupBy(key)
        .agg(expr(f"(min({value}) + max({value})) * 0.5").alias(name))
    )
    return join_null_safe(rows, broadcast_if_small(materialize(medians), groups), [key])
