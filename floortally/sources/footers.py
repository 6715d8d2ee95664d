"""Per-file schema validation for Parquet tables.

Spark infers a table's schema from one file and reads columns missing from other files as null,
which a report would show as a plausible 0. If the column has a default, Spark reads that instead.
A sentinel default that no feed should contain therefore distinguishes missing columns from null ones.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from floortally.sources.schemas import (
    AMOUNT,
    INT,
    LONG,
    TEXT,
    TIME,
    SchemaError,
    check_schema,
)

# Use extreme values of each type so that Parquet min/max statistics can rule them out.
_MISSING_COLUMN_SENTINELS = {
    INT: "-2147483647",
    LONG: "-9223372036854775807",
    AMOUNT: "-9999999999999999.98",
    TEXT: "'\U0010fffd absent'",
    TIME: "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}

_MISSING_COLUMN_PATTERN = re.compile(r"\S+: column \w+ \(\S+\) is missing")
_TYPE_MISMATCH_PATTERN = re.compile(
    r"reading file (\S+)\. Data type mismatches when reading Parquet column \[(\w+)\]"
)


def read_validated_parquet(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    partition_filter: str = "true",
) -> DataFrame:
    """Read Parquet files, raising a ``SchemaError`` naming the file if a column is missing or has the wrong type.

    Executors scan for the sentinel defaults, which reads only the footer of a valid file.
    Partitions pruned by the SQL predicate ``partition_filter`` are not opened for validation.
    """
    check_schema(", ".join(paths), spark.read.parquet(*paths).schema, schema)
    df = spark.read.schema(schema).parquet(*paths)
    if len(df._jdf.inputFiles()) > 1:
        filter_fields = [
            field
            for field in schema
            if re.search(rf"\b{field.name}\b", partition_filter)
        ]
        sentinel_rows_df = (
            spark.read.schema(with_sentinel_defaults(schema))
            .parquet(*paths)
            .filter(
                " OR ".join(
                    [
                        f"({partition_filter})",
                        *map(_missing_column_condition, filter_fields),
                    ]
                )
            )
            .filter(" OR ".join(map(_missing_column_condition, schema)))
        )
        with schema_errors():
            # The first flagged file raises, unless its data actually contains a sentinel value.
            for (file_path,) in (
                sentinel_rows_df.select("_metadata.file_path")
                .distinct()
                .toLocalIterator()
            ):
                check_schema(
                    unquote(file_path),
                    spark.read.parquet(unquote(file_path)).schema,
                    schema,
                )
    return df


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return the schema with a sentinel default per column, used when a file is missing that column."""
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )
    return sentinel_schema


def guarded_columns(schema: StructType) -> list[Column]:
    """Return columns for a stream read using ``with_sentinel_defaults``; each raises on evaluation if missing."""

    def guard_column(field: StructField) -> Column:
        message = lit(
            f": column {field.name} ({field.dataType.simpleString()}) is missing"
        )
        error_expr = raise_error(concat("_metadata.file_path", message))
        return (
            when(expr(_missing_column_condition(field)), error_expr)
            .otherwise(col(field.name))
            .alias(field.name)
        )

    return [guard_column(field) for field in schema]


@contextmanager
def schema_errors() -> Iterator[None]:
    """Re-raise task failures caused by a missing column or a type mismatch as ``SchemaError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if missing_column := _MISSING_COLUMN_PATTERN.search(str(error)):
            raise SchemaError(missing_column[0]) from error
        if type_mismatch := _TYPE_MISMATCH_PATTERN.search(str(error)):
            raise SchemaError(
                f"{type_mismatch[1]}: column {type_mismatch[2]} is not of its declared type"
            ) from error
        raise


def _missing_column_condition(field: StructField) -> str:
    return f"{field.name} = {_MISSING_COLUMN_SENTINELS[field.dataType]}"
