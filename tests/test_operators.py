"""Tests for the generic operators against brute-force results, with execution forced across many tasks."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, zeroifnull

from floortally import load_tables
from floortally.operators.graphs import resolve_roots, connected_components, page_rank
from floortally.operators.medians import with_median_and_spread
from floortally.operators.ordered import with_preceding_aggregates
from floortally.patrons.companions import companion_groups
from floortally.patrons.sql import COMPANION_GROUPS
from tests.support.compare import assert_results_equal, run_sql
from tests.support.parallel import precompute_test_results
from tests.support.tables import session, write_tables


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_aggregates_match_builtin_window_functions(spread_out, keys):
    df = spread_out.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 3 = 0 THEN NULL ELSE id % 11 END AS key",
        "id AS position",
        "IF(id % 7 = 0 OR id BETWEEN 100 AND 400, NULL, hash(id) % 50) AS value",
    )
    order_by = [desc("position")]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = {
        "sum": zeroifnull(F.sum("value").over(preceding_window)),
        "max": F.max("value").over(preceding_window),
        "min": F.min("value").over(preceding_window),
    }
    actual = with_preceding_aggregates(
        df, keys, order_by, {agg_name: (agg_name, "value") for agg_name in expected}
    )
    assert_results_equal(actual, df.withColumns(expected))


@pytest.mark.parametrize("largest_sorted_group", [0, 4, 1000])
def test_median_and_spread_are_exact_on_both_code_paths(
    spread_out, largest_sorted_group
):
    rng = Random(3)
    groups = {
        size: [Decimal(rng.randrange(-9, 30)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 6, 51, 200)
    }
    df = spread_out.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key long, value decimal(18,2)"
    )
    actual = with_median_and_spread(df, "key", "value", largest_sorted_group).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (
            key,
            value,
            median(values),
            median(abs(other - median(values)) for other in values),
        )
        for key, values in groups.items()
        for value in values
    )


def test_resolve_roots_follows_chains_and_returns_null_for_cycles(spread_out):
    chain_edges = list(pairwise(range(71)))
    fan_in_edges = [(100 + n, 35) for n in range(50)]
    cycle_edges = [
        (200, 201),
        (201, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
        (304, 303),
    ]
    edges_df = spread_out.createDataFrame(
        chain_edges + fan_in_edges + cycle_edges, "node long, target long"
    )
    expected = {node: (70, 70 - node) for node, _ in chain_edges} | {
        node: (70, 36) for node, _ in fan_in_edges
    }
    expected |= {node: (None, None) for node, _ in cycle_edges}
    assert {
        node: (root, hops) for node, root, hops in resolve_roots(edges_df).collect()
    } == expected


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = Random(5).sample(range(40), 40)
    edges = [sorted(edge) for edge in pairwise(path)] + [
        (leaf, 200) for leaf in range(100, 130)
    ]
    components = connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert dict(components.collect()) == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(100, 130), 200], 100
    )


def test_page_rank_with_dangling_nodes_matches_power_iteration(spread_out):
    weights = np.random.default_rng(2).integers(0, 3, (8, 8))
    weights[[2, 5]] = 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    transition = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition = transition / transition.sum(axis=1, keepdims=True)
    expected = np.full(8, 1 / 8)
    for _ in range(6):
        expected = 0.15 / 8 + 0.85 * expected @ transition
    ranks = page_rank(
        spread_out.createDataFrame(edges, "source long, target long, weight long"),
        6,
        0.85,
    )
    assert [row.score for row in ranks.orderBy("node").collect()] == pytest.approx(
        expected, abs=1e-12
    )


@pytest.fixture(scope="module")
def tournaments(tmp_path_factory):
    """Write session bursts around midnight on 12 dates. Most patrons attend a few; patron 1 has three sessions in each."""
    rng = Random(7)
    visits = [
        (ptnid, day)
        for ptnid in range(2, 90)
        for day in rng.sample(range(12), rng.randrange(1, 5))
    ]
    visits += [(1, day) for day in range(12)] * 3
    sessions = [
        session(
            0,
            datetime(2021, 6, 1) + timedelta(day, rng.randrange(-400, 400)),
            ptnid=ptnid,
            devtypid=3,
        )
        for ptnid, day in visits
    ]
    patrons = [{"ptnid": ptnid, "lastname": "Ames"} for ptnid in range(90)]
    return write_tables(
        tmp_path_factory.mktemp("tournaments"), ratings=sessions, patrons=patrons
    )


@pytest.fixture(scope="module")
def found_groups(request, spark, sample, awkward, tournaments):
    locations = {"sample": sample, "awkward": awkward, "tournaments": tournaments}

    def compute_groups(dataset: str, crowd_size: int):
        return companion_groups(
            **load_tables(spark, locations[dataset], "ratings", "patrons"),
            crowd_size=crowd_size
        )

    yield from precompute_test_results(request, compute_groups)


@pytest.mark.parametrize(
    ("dataset", "crowd_size"),
    [("sample", 2), ("awkward", 1), ("awkward", 5), ("tournaments", 8)],
)
def test_companion_groups_are_independent_of_crowd_size_threshold(
    request, found_groups, dataset, crowd_size
):
    assert_results_equal(
        found_groups[request.node.name].result(),
        run_sql(request.getfixturevalue(dataset), COMPANION_GROUPS),
    )


def test_companion_groups_match_reference_sql_for_always_crowded_table(spark, tmp_path):
    """Use more regular patrons than fit in one bitmask word, with discrete start times often exactly five minutes apart."""
    rng = Random(8)
    evenings = [datetime(2021, 6, day, 23, 50) for day in range(1, 5)]
    sessions = [
        session(
            0,
            evening + timedelta(seconds=100 * rng.randrange(-200, 200)),
            ptnid=ptnid,
            devtypid=3,
        )
        for ptnid in range(1, 151)
        for evening in evenings * 4
    ]
    patrons = [{"ptnid": ptnid, "lastname": "Ames"} for ptnid in range(1, 151)]
    location = write_tables(tmp_path, ratings=sessions, patrons=patrons)
    actual = companion_groups(
        **load_tables(spark, location, "ratings", "patrons"), crowd_size=4
    )
    assert_results_equal(actual, run_sql(location, COMPANION_GROUPS))
