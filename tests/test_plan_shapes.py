"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import functions as F

from floortally import load_table, periods
from floortally.catalogue import discover_queries
from floortally.operators.joins import broadcast_if_small, join_null_safe, join_lookup
from floortally.storage.tables import StoredTable, partition_by_id_range
from tests.support.tables import DAY, session, write_tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["property_daily_report", "pooled_daily_report"])
def test_report_scans_each_feed_once_with_period_filter_pushed_down(
    spark, golden, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, golden))
    scans = re.findall(
        r"/(\w+)\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    date_columns = {
        "ratings": "yyyyinserted",
        "device_days": "year",
        "table_shifts": "year",
        "patron_days": "year",
    }
    for feed, column in (date_columns | {"signups": "anndate"}).items():
        ((pushed_filters, read_schema),) = [
            scan[1:] for scan in scans if scan[0] == feed
        ]
        assert re.search(rf"GreaterThan(OrEqual)?\({column},", pushed_filters)
        assert "loadtime" not in read_schema
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_period_filter_prunes_partitions(spark, golden, tmp_path, plan_of):
    meters_df = load_table(spark, golden, "device_days")
    meters_df.write.partitionBy("year", "month", "day").parquet(
        f"{tmp_path}/device_days.parquet"
    )
    june_df = periods.in_month(2021, 6).of_feed(
        load_table(spark, str(tmp_path), "device_days"), "device_days"
    )
    assert re.search(
        r"PartitionFilters: .*\(year#\d+ = 2021\), \(month#\d+ = 6\)", plan_of(june_df)
    )
    assert june_df.count() == 8


def test_report_does_not_broadcast_large_dimensions(spread_out, golden, plan_of):
    assert "Broadcast" not in plan_of(
        QUERIES["property_daily_report"](spread_out, golden)
    )


def test_join_with_unwritten_table_is_optimized_away(spark, tmp_path, plan_of):
    empty_df = StoredTable(
        spark, str(tmp_path), "id bigint", partition_by_id_range("id", 10, 2)
    ).read()
    for left, right in ((empty_df, spark.range(5)), (spark.range(5), empty_df)):
        assert "Join" not in plan_of(join_null_safe(left, right, ["id"], "left_anti"))


def test_bridge_pushes_down_filter_and_aggregates_sessions_before_patron_join(
    spread_out, golden, plan_of
):
    bridge_df = QUERIES["carded_total_bridge"](spread_out, golden)
    assert re.search(
        r"ratings\.parquet\]\nPushedFilters: .*EqualTo\(status,CLOSED\)",
        plan_of(bridge_df),
    )
    assert re.search(
        r"hashpartitioning\(ptnid#\d+L, \d+\).*\n.*HashAggregate",
        plan_of(bridge_df, "simple"),
    )


def test_pooling_gaps_scale_partitions_with_input_and_count_trips_without_reshuffle(
    spread_out, tmp_path, plan_of
):
    spread_out.conf.set("spark.floortally.rowsPerTask", "6")
    cards = range(1, spread_out.sparkContext.defaultParallelism + 4)
    table_sessions = [
        session(n, ptnid=n, provider_abbr=site, devtypid=3)
        for n in cards
        for site in ("A", "B", None)
    ]
    patrons = [{"ptnid": n, "lastname": "Ames"} for n in cards]
    location = write_tables(tmp_path, ratings=table_sessions * 2, patrons=patrons)
    gaps_df = QUERIES["pooled_vs_property_gaps"](spread_out, location)
    plan = plan_of(gaps_df, "simple")
    assert re.findall(
        r"hashpartitioning\((?=[^)]*ptnid)(?=[^)]*gamingday)[^)]* (\d+)\)", plan
    ) == [str(len(cards))]
    assert not re.search(r"count\(distinct|SortMergeJoin \[ptnid", plan)
    assert sorted(map(tuple, gaps_df.collect())) == [
        (DAY, measure, len(cards), 3 * len(cards))
        for measure in ("cardedtabletrips", "cardedtotaltrips")
    ]


def test_top_patrons_limit_is_applied_before_shuffle(spark, golden, plan_of):
    assert re.search(
        "WindowGroupLimit.*20, Partial",
        plan_of(QUERIES["top_patrons_monthly"](spark, golden), "simple"),
    )


def test_broadcast_depends_on_row_count_threshold(spread_out, plan_of):
    spread_out.conf.set("spark.floortally.broadcastRows", "10")
    ids_df = spread_out.range(10)
    assert "Broadcast" in plan_of(ids_df.join(broadcast_if_small(ids_df, 10), "id"))
    assert "Broadcast" not in plan_of(ids_df.join(broadcast_if_small(ids_df, 11), "id"))


def test_skewed_key_is_split_when_joined_to_aggregated_lookup(spread_out, plan_of):
    spread_out.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    spread_out.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    spread_out.conf.set("spark.sql.shuffle.partitions", "40")
    fact_df = spread_out.range(0, 90_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS v"
    )
    lookup_df = (
        spread_out.range(90_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    )
    total_df = join_lookup(fact_df, lookup_df, "key").agg(F.sum("count"), F.max("v"))
    assert total_df.collect()[0][0] == 2 * (30_000 + 30_000)
    assert "skew=true" in plan_of(total_df, "simple")
