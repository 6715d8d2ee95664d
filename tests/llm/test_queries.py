"""Compare the exact queries with their DuckDB reference SQL on the sample tables."""

import duckdb
import pytest

from floortally.llm import queries, sql


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passage_removal",
        "benchmark_contamination",
        "best_inner_products",
        "shared_line_removal",
    ],
)
def test_query_matches_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(sql, name.upper()))
    actual = getattr(queries, name)(spark, sample)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
