"""Helpers for comparing Spark results with DuckDB reference SQL run on the same tables."""

import math

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from floortally.sources.schemas import SCHEMAS


def run_sql(location: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{location}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in ascending order, nulls last. Floating-point columns are only used as tiebreakers."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = {
        str(position): _to_sortable(column)
        for position, column in enumerate(sort_columns)
    }
    sorted_table = table.take(
        pc.sort_indices(pa.table(sort_keys), [(key, "ascending") for key in sort_keys])
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema, True).simpleString()
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _to_sortable(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return (
        pa.array(map(repr, column.to_pylist()), pa.string())
        if pa.types.is_list(column.type)
        else column
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
