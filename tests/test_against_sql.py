"""Check that every query with DuckDB reference SQL returns the same result as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from floortally.catalogue import discover_queries
from tests.support.compare import assert_results_equal, run_sql
from tests.support.parallel import precompute_test_results
from tests.support.sessions import create_shuffle_session

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = QUERIES[query_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def locations(sample, awkward, empty):
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def query_results(request, spark, locations):
    def run_query(name: str, dataset: str) -> pa.Table:
        session = (
            create_shuffle_session(spark)
            if dataset == "awkward"
            else spark.newSession()
        )
        session.sql(f"CREATE DATABASE {name}_{dataset}")
        session.catalog.setCurrentDatabase(f"{name}_{dataset}")
        return QUERIES[name](session, locations[dataset]).toArrow()

    yield from precompute_test_results(request, run_query)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, query_results, locations, name, dataset):
    expected = run_sql(locations[dataset], get_reference_sql(name))
    assert expected.num_rows > 0 or dataset == "empty"
    assert_results_equal(query_results[request.node.name].result(), expected)


def test_only_approximate_model_and_time_dependent_queries_lack_reference_sql():
    approximate = {
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("sketches", "models")
    }
    without_reference_sql = {name for name in QUERIES if not get_reference_sql(name)}
    assert without_reference_sql == approximate | {
        "source_column_profile",
        "run_daily_report",
    }
