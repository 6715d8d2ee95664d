"""Tests for source loading and schema validation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from floortally import (
    load_report_tables,
    load_table,
    periods,
    pooled_report,
    property_report,
)
from floortally.catalogue import discover_queries
from floortally.sources.schemas import NON_REPORT_COLUMNS, SCHEMAS, SchemaError
from tests.support.compare import assert_results_equal
from tests.support.golden import POOLED_ROWS, PROPERTY_ROWS, make_golden_rows
from tests.support.tables import make_arrow_table, write_tables


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"ptnid": ["1"], "lastname": ["Ames"]}), tmp_path / "patrons.parquet"
    )
    expected = r"patrons.parquet: column ptnid is string, expected bigint; column mergedto \(bigint\) is missing"
    with pytest.raises(SchemaError, match=expected):
        load_table(spark, str(tmp_path), "patrons")


def test_load_ignores_column_order_case_and_extra_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"floor": [2], "ZONENAME": ["WT"], "ZoneId": [7]}),
        tmp_path / "zones.parquet",
    )
    assert load_table(spark, str(tmp_path), "zones").first().asDict() == {
        "zoneid": 7,
        "zonename": "WT",
    }


@pytest.mark.parametrize(
    ("report", "unread_key", "expected"),
    [
        (property_report, "_property_code", PROPERTY_ROWS[1:]),
        (pooled_report, "provider_abbr", POOLED_ROWS),
    ],
)
def test_report_accepts_custom_views_with_only_required_columns(
    spark, report, unread_key, expected
):
    views = {}
    for name, rows in make_golden_rows().items():
        df = spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])
        df.drop(unread_key, *NON_REPORT_COLUMNS.get(name, ())).createOrReplaceTempView(
            f"our_{name}"
        )
        views[name] = f"catalog:our_{name}"
    rows = report(
        load_report_tables(spark, views, pooled=report is pooled_report),
        periods.since_year(),
    )
    assert [tuple(row) for row in rows.collect()] == expected


@pytest.mark.parametrize("views", [{}, {"zones": "catalog:nowhere.zone_view"}])
def test_missing_view_error_includes_source_name(spark, views):
    with pytest.raises(SchemaError, match="for the source zones"):
        load_table(spark, views, "zones")


def write_tables_with_modified_file(folder, name: str, transform) -> dict[str, str]:
    """Write the golden tables and return their paths; `name` gets two valid files and one modified by `transform`."""
    location = write_tables(folder, **make_golden_rows())
    table = make_arrow_table(name, make_golden_rows()[name])
    (folder / "parts").mkdir()
    for index, part in enumerate([table, table, transform(table)]):
        pq.write_table(part, folder / f"parts/part-{index}.parquet")
    return {source: f"{location}/{source}.parquet" for source in SCHEMAS} | {
        name: f"{location}/parts"
    }


@pytest.mark.parametrize(
    "query", ["property_daily_report", "pooled_daily_report", "source_load_quarantine"]
)
@pytest.mark.parametrize("mistyped", [False, True])
def test_job_fails_on_missing_column_or_type_mismatch_in_any_file(
    spark, tmp_path, query, mistyped
):
    def break_schema(table: pa.Table) -> pa.Table:
        recent = table.set_column(
            table.column_names.index("year"),
            "year",
            pa.array([2022] * len(table), pa.int32()),
        )
        without_fill = recent.drop_columns("fill")
        return (
            without_fill.append_column("fill", pa.array(["1"] * len(table)))
            if mistyped
            else without_fill
        )

    with pytest.raises(SchemaError, match=r"part-2\.parquet: column fill"):
        discover_queries()[query](
            spark,
            write_tables_with_modified_file(tmp_path, "table_shifts", break_schema),
        )


@pytest.mark.parametrize("column", ["ptnid", "yyyyinserted", "status", "starttime"])
def test_missing_column_is_detected_for_any_data_type(spark, tmp_path, column):
    location = write_tables_with_modified_file(
        tmp_path, "ratings", lambda table: table.drop_columns(column)
    )
    with pytest.raises(SchemaError, match=f"column {column} .* is missing"):
        load_report_tables(spark, location, "ratings", period=periods.since_year())
        load_table(spark, location, "ratings")


def test_nulls_and_extreme_values_are_not_treated_as_missing_columns(spark, tmp_path):
    edge_case = make_arrow_table("devices", [{"devid": -(2**63) + 1}])
    df = load_table(
        spark,
        write_tables_with_modified_file(tmp_path, "devices", lambda table: edge_case),
        "devices",
    )
    assert (-(2**63) + 1, None) in df.collect()


def test_loads_table_from_catalog(spark, golden):
    signups_df = load_table(spark, golden, "signups")
    spark.sql("CREATE DATABASE feeds")
    signups_df.write.format("orc").saveAsTable("feeds.signups")
    assert_results_equal(load_table(spark, "catalog:feeds", "signups"), signups_df)
