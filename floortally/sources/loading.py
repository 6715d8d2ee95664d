"""Read source tables and validate them against their declared schemas.

A *location* is either a directory containing ``<table>.parquet`` for each table, as a file or a
directory of files, or ``catalog:<database>`` for tables and views of any format in Spark's catalog.
Sites with custom table names can instead pass a mapping from each table to a path or ``catalog:<view>``.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floortally.functions.dates import timestamp_ntz_literal
from floortally.session import run_concurrently
from floortally.sources.footers import read_validated_parquet
from floortally.sources.schemas import (
    DIMENSIONS,
    FACTS,
    SCHEMAS,
    SchemaError,
    check_schema,
    report_schema,
)

if TYPE_CHECKING:
    from floortally.plans.periods import Period

Tables = Mapping[str, DataFrame]
Location = str | Mapping[str, str]

CATALOG_PREFIX = "catalog:"


def load_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one table with all its declared columns, or raise ``SchemaError``."""
    return _read_table(spark, location, name, SCHEMAS[name])


def load_tables(spark: SparkSession, location: Location, *names: str) -> Tables:
    """Read the named tables with all their declared columns. Defaults to all fact and dimension tables."""
    return _read_tables(
        spark,
        location,
        {name: SCHEMAS[name] for name in names or FACTS + DIMENSIONS},
        {},
    )


def load_report_tables(
    spark: SparkSession,
    location: Location,
    *names: str,
    pooled: bool = False,
    period: "Period | None" = None,
) -> Tables:
    """Like ``load_tables``, but require and read only the columns of the per-property or the ``pooled`` report.

    Pass the reporting ``period`` to skip schema validation for files in partitions outside it.
    """
    schemas = {
        name: report_schema(name, pooled) for name in names or FACTS + DIMENSIONS
    }
    return _read_tables(
        spark,
        location,
        schemas,
        {feed: period.condition(feed) for feed in FACTS} if period else {},
    )


def resolve_table_location(location: Location, name: str) -> str:
    """Return the table's path, or its catalog name prefixed with ``catalog:``."""
    if isinstance(location, Mapping):
        if name not in location:
            raise SchemaError(f"no path or view is given for the source {name}")
        return location[name]
    return (
        f"{location}.{name}"
        if location.startswith(CATALOG_PREFIX)
        else f"{location.rstrip('/')}/{name}.parquet"
    )


def filter_loaded_before(tables: Tables, cutoff: datetime) -> Tables:
    """Filter fact tables to rows loaded before ``cutoff``. Dimensions have no load time and are not filtered."""
    return {
        name: (
            df.filter(f"loadtime < {timestamp_ntz_literal(cutoff)}")
            if name in FACTS
            else df
        )
        for name, df in tables.items()
    }


def split_by_load_time(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split a feed into batches by load time. ``cutoffs`` must be in ascending order."""
    lower_bounds = [
        "true",
        *(f"loadtime >= {timestamp_ntz_literal(cutoff)}" for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(f"loadtime < {timestamp_ntz_literal(cutoff)}" for cutoff in cutoffs),
        "true",
    ]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def _read_tables(
    spark: SparkSession,
    location: Location,
    schemas: Mapping[str, StructType],
    partition_filters: Mapping[str, str],
) -> Tables:
    def read(name: str) -> DataFrame:
        return _read_table(
            spark, location, name, schemas[name], partition_filters.get(name, "true")
        )

    return dict(zip(schemas, run_concurrently(spark, read, schemas), strict=True))


def _read_table(
    spark: SparkSession,
    location: Location,
    name: str,
    schema: StructType,
    partition_filter: str = "true",
) -> DataFrame:
    table_location = resolve_table_location(location, name)
    if table_location.startswith(CATALOG_PREFIX):
        view = table_location.removeprefix(CATALOG_PREFIX)
        if not spark.catalog.tableExists(view):
            raise SchemaError(
                f"{view}: the catalog has no such table or view for the source {name}"
            )
        df = spark.table(view)
        check_schema(view, df.schema, schema)
    else:
        df = read_validated_parquet(spark, [table_location], schema, partition_filter)
    return df.selectExpr(*schema.names)
