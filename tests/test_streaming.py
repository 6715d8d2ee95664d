"""Live jobs under disordered deliveries and failures."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from floortally import load_report_tables
from floortally.sources.footers import schema_errors
from floortally.sources.schemas import DIMENSIONS, SchemaError
from floortally.storage.tables import StoredTable
from floortally.streaming import sql
from floortally.streaming.alerts import LargeCashAlerts, OverdueSessions
from floortally.streaming.first_play import SignupFirstPlay
from floortally.streaming.job import LiveJob, read_feed_streams
from floortally.streaming.meters import MeterLanding
from floortally.streaming.report import LiveReport
from floortally.streaming.visits import PatronVisits
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import to_sorted_rows
from tests.support.parallel import precompute_test_results
from tests.support.tables import (
    DAY,
    NOON,
    make_arrow_table,
    make_date_fields,
    session,
    write_tables,
)

HOUR = timedelta(hours=1)
SHUFFLED_ROWS = generate_edge_case_rows(seed=2)


def land_and_process(job: LiveJob, **rows: list[dict]) -> None:
    """Land one file per feed of a job, and let it catch up."""
    for feed in job.feeds:
        folder = Path(job.folder, "landing", feed)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(feed, rows.get(feed, [])), folder / f"{uuid4()}.parquet"
        )
    job.catch_up(f"{job.folder}/landing")


def deliver(job: LiveJob, **rows: list[dict]) -> list[tuple]:
    """The job's result after these rows have landed."""
    land_and_process(job, **rows)
    return to_sorted_rows(job.result.read())


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shuffled"), **SHUFFLED_ROWS)


@pytest.fixture(scope="module")
def after_a_failure(request, spark, shuffled):
    """Each job's result after two deliveries in no order, the second of which it had to store twice."""

    def run(kind: type[LiveJob]) -> DataFrame:
        class FailsBeforeCommit(kind):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise RuntimeError("stopped before the checkpoint")

        own = spark.newSession()
        folder = f"{shuffled}/{kind.__name__}"
        options = (
            {"dimensions": load_report_tables(own, shuffled, *DIMENSIONS)}
            if kind is LiveReport
            else {}
        )
        first, second = (
            {feed: SHUFFLED_ROWS[feed][half::2] for feed in kind.feeds}
            for half in (0, 1)
        )
        deliver(kind(own, folder, **options), **first)
        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            deliver(FailsBeforeCommit(own, folder, **options), **second)
        resumed = kind(own, folder, **options)
        resumed.catch_up(f"{folder}/landing")
        return resumed.result.read()

    yield from precompute_test_results(request, run)


def test_job_refuses_to_start_on_files_that_lack_a_column(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    pq.write_table(
        make_arrow_table("ratings", [session(1)]).drop_columns("cashbuyin"),
        tmp_path / "ratings/1.parquet",
    )
    with pytest.raises(SchemaError, match="cashbuyin"):
        LargeCashAlerts(spark, f"{tmp_path}/job").catch_up(str(tmp_path))


@pytest.mark.parametrize("column", ["cashbuyin", "status"])
def test_running_job_stops_on_a_later_file_that_lacks_a_column(spark, tmp_path, column):
    job = LargeCashAlerts(spark, f"{tmp_path}/job")
    table = make_arrow_table("ratings", [session(1)])
    (tmp_path / "ratings").mkdir()
    (query,) = job.start(
        read_feed_streams(spark, str(tmp_path), "ratings"), processingTime="0 seconds"
    )
    pq.write_table(table.drop_columns(column), tmp_path / "late.parquet")
    (tmp_path / "late.parquet").rename(tmp_path / "ratings/late.parquet")
    try:
        with pytest.raises(
            SchemaError, match=rf"late\.parquet: column {column} "
        ), schema_errors():
            query.awaitTermination(120)
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [PatronVisits, LiveReport, MeterLanding])
def test_one_row_reads_no_more_after_forty_days_than_after_four(
    spark, golden, tmp_path, monkeypatch, kind
):
    """The card and the machine never rest, so that all of the history is one visit."""
    options = {
        PatronVisits: {"ids_per_range": 24},
        LiveReport: {"dimensions": load_report_tables(spark, golden)},
    }
    rows_read, read = Counter(), StoredTable.read

    def feeds(hours: range) -> dict[str, list[dict]]:
        return {
            "ratings": [session(1211 + hour, NOON + hour * HOUR) for hour in hours],
            "device_days": [
                make_date_fields(NOON + hour * HOUR) | {"devid": 10, "playcnt": hour}
                for hour in hours
            ],
        }

    def counting(table: StoredTable, partitions=None) -> DataFrame:
        rows = read(table, partitions)
        for file in (Path(urlparse(name).path) for name in rows.inputFiles()):
            rows_read[file.relative_to(tmp_path).parts[0]] += pq.read_metadata(
                file
            ).num_rows
        return rows

    jobs = {
        days: kind(spark, f"{tmp_path}/{days}", **options.get(kind, {}))
        for days in (4, 40)
    }
    for days, job in jobs.items():
        deliver(job, **feeds(range(-24 * days, 0)))
    monkeypatch.setattr(StoredTable, "read", counting)
    for job in jobs.values():
        land_and_process(job, **feeds(range(1)))
    assert 0 < rows_read["40"] <= rows_read["4"]


def test_live_report_keeps_only_session_amounts_per_patron(spark, tmp_path):
    columns_per_patron = set()

    class Watched(LiveReport):
        def staged(self, rows):
            if "ptnid" in rows.columns:
                columns_per_patron.update(rows.columns)
            return super().staged(rows)

    floor = write_tables(
        tmp_path,
        devices=[{"devid": 10, "zoneid": 1}],
        zones=[{"zoneid": 1, "zonename": "MAIN"}],
    )
    job = Watched(
        spark, f"{tmp_path}/job", load_report_tables(spark, floor, *DIMENSIONS)
    )
    meters = make_date_fields(DAY) | {
        "provider_abbr": "A",
        "devid": 10,
        "playcnt": 1,
        "coininamt": 7,
    }
    land_and_process(job, ratings=[session(1), session(2)], device_days=[meters])
    keys = {"block", "provider_abbr", "gamingday", "ptnid"}
    assert columns_per_patron - keys == {
        "timeondevsec",
        "cashbuyin",
        "totbuyin",
        "totwalkwith",
    }
    assert to_sorted_rows(
        job.result.read().select("propslotci", "cardedslottrips", "cardedslotci")
    ) == [(7, 1, 200)]


def test_session_sent_again_into_a_growing_visit_counts_once(spark, tmp_path):
    job = PatronVisits(spark, str(tmp_path))
    deliver(job, ratings=[session(1), session(2, NOON - 9 * HOUR)])
    visits = deliver(
        job, ratings=[session(1, NOON + HOUR), session(2, NOON + HOUR, devid=11)]
    )
    assert [visit[4:] for visit in visits] == [(1, 1), (2, 2)]


def test_alert_is_raised_on_passing_the_threshold_and_kept_current(spark, tmp_path):
    job = LargeCashAlerts(spark, str(tmp_path))
    assert deliver(job, ratings=[session(1, cashbuyin=10_000)] * 2) == []
    assert deliver(job, ratings=[session(2, cashbuyin=1)]) == [("A", 1, DAY, 10_001, 2)]
    assert deliver(
        job, ratings=[session(2, cashbuyin=7), session(1, status="VOID")]
    ) == [("A", 1, DAY, 10_007, 2)]


def test_open_session_becomes_overdue_with_time_and_leaves_when_it_ends(
    spark, tmp_path
):
    job = OverdueSessions(spark, str(tmp_path))
    assert (
        deliver(job, ratings=[session(1, status="OPEN"), session(2, NOON + 24 * HOUR)])
        == []
    )
    assert deliver(
        job, ratings=[session(2, status="OPEN"), session(3, NOON + 25 * HOUR)]
    ) == [(1, "A", 1, 10, NOON)]
    assert deliver(job, ratings=[session(1)]) == []


def test_late_session_unites_two_visits_across_midnight(spark, tmp_path):
    job = PatronVisits(spark, str(tmp_path))
    evening = NOON + 10 * HOUR
    apart = [
        session(1, evening, timeondevsec=3600),
        session(2, evening + 3 * HOUR, timeondevsec=3600),
    ]
    assert len(deliver(job, ratings=apart)) == 2
    assert deliver(job, ratings=[session(3, evening + 2 * HOUR, devid=11)]) == [
        (1, "A", evening, evening + 4 * HOUR, 3, 2)
    ]


def test_play_that_arrives_before_its_signup_is_matched(spark, tmp_path):
    job = SignupFirstPlay(spark, str(tmp_path))
    starts = {1: -1, 2: 0, 3: 23, 4: 24}
    resent = session(2, NOON + 13 * HOUR)
    assert (
        deliver(
            job,
            ratings=[
                resent,
                *(session(n, NOON + hours * HOUR) for n, hours in starts.items()),
            ],
        )
        == []
    )
    signup = {"provider_abbr": "A", "ptnid": 1, "lastname": "Ames", "anndate": NOON}
    assert deliver(job, signups=[signup]) == [("A", 1, NOON, NOON, 2)]
