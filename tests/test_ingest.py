"""Tests for ingest jobs with duplicate batches, out-of-order batches and edge-case text."""

from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from floortally import load_tables, periods
from floortally.ingest import sql
from floortally.ingest.extracts import ingest_extract, write_extract
from floortally.ingest.quarantine import load_feeds, read_loaded_feeds
from floortally.ingest.zone_history import ZoneHistory
from floortally.plans.queries import load_then_report
from floortally.sources.schemas import SCHEMAS
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.golden import PROPERTY_ROWS
from tests.support.tables import DAY, make_dataframe, session

HEADER = "provider_abbr,ptnid,lastname,anndate,loadtime\n"
# Synthetic names, each covering a different edge case for delimited formats.
EDGE_CASE_NAMES = [None, "", " ", "NULL", '"', '""', "\\", '\\"', "a,b"]
EDGE_CASE_NAMES += ["a\nb", "a\r\nb", "\r", "#x", "\0", "\ufeffx", "é" * 9000]


def test_load_is_idempotent_and_stores_each_row_once(spark, awkward, tmp_path):
    feeds = load_tables(spark, awkward, "ratings", "signups")
    first_result = load_feeds(feeds, str(tmp_path)).toArrow()
    assert_results_equal(load_feeds(feeds, str(tmp_path)), first_result)
    for name, source_df in feeds.items():
        loaded_df, quarantined_df = (
            spark.read.parquet(f"{tmp_path}/{subdir}/{name}")
            for subdir in ("loaded", "quarantine")
        )
        assert_results_equal(
            loaded_df.select(*source_df.columns).union(
                quarantined_df.select(*source_df.columns)
            ),
            source_df,
        )
        assert loaded_df.filter("gamingday IS NULL OR provider_abbr IS NULL").isEmpty()


def test_late_arriving_move_splits_existing_zone_period(spark, tmp_path):
    march, april, may = (datetime(2021, month, 1) for month in (3, 4, 5))
    history = ZoneHistory(spark, str(tmp_path))
    late_batch = [(1, 8, april)]
    for batch in (
        [(1, 7, march), (1, 7, may), (2, None, march)],
        late_batch,
        late_batch,
    ):
        moves = [
            {"devid": devid, "zoneid": zoneid, "movetime": movetime}
            for devid, zoneid, movetime in batch
        ]
        history.merge(make_dataframe(spark, "device_moves", moves))
    expected = [
        (1, 7, march, april),
        (1, 7, may, None),
        (1, 8, april, may),
        (2, None, march, None),
    ]
    assert to_sorted_rows(history.periods.read()) == expected


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.datetimes()),
        min_size=30,
        max_size=60,
    )
)
@example([(name, datetime(2021, 3, 14, 2, 30, 0, 1)) for name in EDGE_CASE_NAMES])
def test_extract_round_trip_preserves_strings_and_timestamps(
    spark, tmp_path_factory, values
):
    base_dir = tmp_path_factory.mktemp("extract")
    rows = [
        {"provider_abbr": name, "ptnid": 1, "lastname": name, "anndate": timestamp}
        for name, timestamp in values
    ]
    signups = make_dataframe(spark, "signups", rows)
    write_extract(signups, f"{base_dir}/files")
    ingested = ingest_extract(
        spark, f"{base_dir}/files", SCHEMAS["signups"], f"{base_dir}/records", len(rows)
    )
    assert_results_equal(ingested.accepted, signups)


def test_malformed_records_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic records, deliberately corrupted.
    malformed = ["A,n/a,Bell,,", "A,2,Cole,yesterday,", "A,3", "A,4,Dunn,,,extra"]
    (tmp_path / "signups.csv").write_text(
        HEADER + "\n".join(["A,1,Ames,2021-06-18T09:00:00,", *malformed, ""])
    )
    ingested = ingest_extract(
        spark, f"{tmp_path}/signups.csv", SCHEMAS["signups"], f"{tmp_path}/records", 5
    )
    assert to_sorted_rows(ingested.accepted) == [
        ("A", 1, "Ames", datetime(2021, 6, 18, 9), None)
    ]
    assert {row.raw_record for row in ingested.quarantined.collect()} == set(malformed)


def test_ingest_raises_on_header_or_record_count_mismatch(spark, tmp_path):
    (tmp_path / "short.csv").write_text(HEADER + "A,1,Ames,,\n")
    with pytest.raises(ValueError, match="2 records were sent, but 1 were read"):
        ingest_extract(
            spark,
            f"{tmp_path}/short.csv",
            SCHEMAS["signups"],
            f"{tmp_path}/a",
            records_sent=2,
        )
    (tmp_path / "swapped.csv").write_text(
        "lastname,ptnid,provider_abbr,anndate,loadtime\nAmes,1,A,,\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_extract(
            spark, f"{tmp_path}/swapped.csv", SCHEMAS["signups"], f"{tmp_path}/b"
        )


def test_nightly_run_is_idempotent_and_prunes_earlier_month_partitions(
    spark, golden, tmp_path
):
    for _ in range(2):
        assert (
            to_sorted_rows(
                load_then_report(spark, golden, "nightly", DAY, str(tmp_path))
            )
            == PROPERTY_ROWS[1:]
        )
    meters = read_loaded_feeds(spark, str(tmp_path), periods.trailing_days(as_of=DAY))[
        "device_days"
    ]
    assert (tmp_path / "loaded/device_days/yyyymm=201812").is_dir()
    assert {file.split("/")[-2] for file in meters.inputFiles()} == {"yyyymm=202106"}
