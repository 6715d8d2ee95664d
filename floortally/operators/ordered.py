"""Running aggregates and lag values for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id

from floortally.operators.joins import join_null_safe
from floortally.storage.workspace import materialize

# SQL templates that combine the aggregate of preceding partitions with that of preceding rows in the same partition.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({carried}, 0) + coalesce({local}, 0)",
    "max": "greatest({carried}, {local})",
    "min": "least({carried}, {local})",
}


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``aggregates`` maps an output name to a function (``sum``, ``max`` or ``min``) and an SQL
    expression. On a group's first row a sum is 0 and the others are null. To emulate ``lag``,
    take the ``max`` of a struct that starts with the order columns.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, each
    partition is windowed independently, and a group that spans partitions carries its subtotal
    forward. ``order`` should be unique within a group, since ties go to the same partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *keys]
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    subtotal_exprs = []
    carryover_exprs = []
    local_exprs = {}
    combined_exprs = {}
    for name, (function, value) in aggregates.items():
        aggregate = expr(f"{function}({value})")
        subtotal_exprs.append(aggregate.alias(name))
        carryover_exprs.append(
            expr(f"{function}({name})")
            .over(preceding_partitions)
            .alias(f"_carried_{name}")
        )
        local_exprs[name] = aggregate.over(preceding_rows)
        combined_exprs[name] = expr(
            _COMBINE_TEMPLATES[function].format(carried=f"_carried_{name}", local=name)
        )

    # Only a partition's first group can continue from an earlier partition, so this has at most one row per partition.
    carryover_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*subtotal_exprs)
        .select(
            *partition_keys,
            *carryover_exprs,
            count("*").over(preceding_partitions).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
    )
    return (
        join_null_safe(
            partitioned_df.withColumns(local_exprs),
            broadcast(carryover_df),
            partition_keys,
            "left",
        )
        .withColumns(combined_exprs)
        .select(*df.columns, *aggregates)
    )
