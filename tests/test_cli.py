"""End-to-end tests for the command-line interface."""

import csv
import json
from datetime import datetime

import pytest

from floortally import load_table
from floortally.cli import main
from floortally.ingest import sql
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.golden import POOLED_ROWS, PROPERTY_ROWS, make_golden_rows
from tests.support.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["poker"] == "Poker win."


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["report", "--as-of", "2021-06-28", "--look-back", "10"], PROPERTY_ROWS[1:]),
        (["report", "--month", "2018-12"], PROPERTY_ROWS[:1]),
        (["pooled"], POOLED_ROWS),
        (["run", "single_day_report"], PROPERTY_ROWS[1:]),
        (["sql", "SELECT sum(proppokerwin) AS win FROM poker"], [(240,)]),
    ],
)
def test_command_saves_result_as_table(spark, golden, arguments, expected):
    assert main([*arguments, "--source", golden, "--table", "saved"]) == 0
    assert to_sorted_rows(spark.table("saved")) == expected


@pytest.mark.parametrize("arguments", [["history", "--all-days"], ["backfill"]])
def test_publish_commands_write_report_to_folder(spark, golden, tmp_path, arguments):
    assert main([*arguments, "--source", golden, "--folder", str(tmp_path)]) == 0
    assert [
        row[:31] for row in to_sorted_rows(spark.read.parquet(str(tmp_path)))
    ] == PROPERTY_ROWS


def test_restate_writes_days_with_late_arriving_data_to_history(spark, tmp_path):
    rows = make_golden_rows()
    rows["device_days"][0]["loadtime"] = datetime(2021, 6, 25)
    options = ["--folder", f"{tmp_path}/history", "--changes", f"{tmp_path}/changes"]
    assert (
        main(
            [
                "restate",
                "--source",
                write_tables(tmp_path, **rows),
                "--published-at",
                "2021-06-20",
                *options,
            ]
        )
        == 0
    )
    assert [
        row[:31] for row in to_sorted_rows(spark.read.parquet(f"{tmp_path}/history"))
    ] == PROPERTY_ROWS[1:]


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        pytest.param("load", sql.SOURCE_LOAD_QUARANTINE, id="load"),
        pytest.param("merge-sessions", sql.RATINGS_CURRENT_UPSERT, id="merge-sessions"),
        pytest.param("merge-moves", sql.DEVICE_ZONE_HISTORY, id="merge-moves"),
    ],
)
def test_ingest_command_output_matches_reference_sql(
    spark, awkward, tmp_path, command, statement
):
    assert (
        main(
            [
                command,
                "--source",
                awkward,
                "--folder",
                f"{tmp_path}/job",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(awkward, statement)
    )


def test_extract_reads_any_declared_table(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("zoneid,zonename\n1,MAIN\nx,WT\n")
    options = [
        "--source",
        f"{tmp_path}/zones.csv",
        "--folder",
        f"{tmp_path}/job",
        "--table",
        "zone_list",
    ]
    assert main(["extract", "zones", "--records-sent", "2", *options]) == 0
    assert to_sorted_rows(spark.table("zone_list")) == [(1, "MAIN")]


def test_block_applies_rules_file_and_writes_csv(golden, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"placeholder_prefixes": ["Ames"]}))
    options = [
        "--rules",
        f"{tmp_path}/rules.json",
        "--output",
        f"{tmp_path}/out",
        "--format",
        "csv",
    ]
    assert main(["block", "new_signups", "--pooled", "--source", golden, *options]) == 0
    records = [
        row
        for file in tmp_path.glob("out/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {row["gamingday"]: row["newsignups"] for row in records} == {
        "2021-06-18": "2",
        "2021-06-19": "1",
    }


def test_stream_ingests_and_deduplicates_landed_files(spark, golden, tmp_path):
    readings_df = load_table(spark, golden, "device_days")
    readings_df.union(readings_df).write.parquet(f"{tmp_path}/landing/device_days")
    assert (
        main(
            [
                "stream",
                "meters",
                "--source",
                f"{tmp_path}/landing",
                "--folder",
                f"{tmp_path}/job",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/job/readings").count() == readings_df.count()


def test_invalid_schema_exits_with_error_message_instead_of_traceback(
    spark, tmp_path, capsys
):
    spark.range(1).write.parquet(f"{tmp_path}/signups.parquet")
    assert main(["block", "new_signups", "--source", str(tmp_path)]) == 1
    assert "column anndate (timestamp_ntz) is missing" in capsys.readouterr().err


def test_report_reads_loaded_tables_and_mapped_sources(spark, golden, tmp_path):
    assert main(["load", "--source", golden, "--folder", str(tmp_path)]) == 0
    map_options = [
        f"--map={name}={golden}/{name}.parquet"
        for name in ("devices", "zones", "patrons")
    ]
    assert (
        main(
            [
                "pooled",
                "--source",
                "nowhere",
                *map_options,
                "--loaded",
                str(tmp_path),
                "--table",
                "from_load",
            ]
        )
        == 0
    )
    assert to_sorted_rows(spark.table("from_load")) == POOLED_ROWS
