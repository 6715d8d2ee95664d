"""Tests for the streaming visits job's stored state and its distinct counts for long visits."""

import pytest
from pyspark.errors import StreamingQueryException

from floortally.streaming import sql
from floortally.streaming.visits import PatronVisits
from tests.support.compare import assert_results_equal, run_sql
from tests.support.tables import NOON, session, write_tables
from tests.test_streaming import HOUR, deliver, land_and_process


def test_short_visit_sessions_are_stored_in_a_single_log(spark, tmp_path):
    sessions = [
        session(1),
        session(1),
        session(2, NOON + HOUR, devid=11),
        session(3, NOON + 9 * HOUR, devid=None),
    ]
    visits = deliver(PatronVisits(spark, str(tmp_path)), ratings=sessions)
    assert sorted(visit[4:] for visit in visits) == [(1, 0), (2, 2)]
    written_dirs = {
        file.relative_to(tmp_path).parts[0] for file in tmp_path.rglob("*.parquet")
    }
    assert written_dirs == {"landing", "sessions_by_start", "visits"}


def test_distinct_counts_stay_correct_as_visits_extend_and_merge_for_low_and_high_volume_cards(
    spark, tmp_path
):
    # Each tuple is (session ID, start offset in hours, duration in hours, device ID).
    short_visits = [(1, 0, 10, 10), (2, 20, 10, 11), (3, 70, 1, 12), (4, 200, 1, 10)]
    new_long_visits = [(5, 11, 9, 13), (6, 300, 20, 10), (7, 320, 20, None)]
    long_visit_extensions = [
        (1, 30, 10, 11),
        (5, 31, 1, 13),
        (8, -1, 1, 14),
        (3, 32, 1, 10),
        (6, 340, 1, 10),
    ]
    long_short_visit_merge = [(9, 41, 20, 12), (10, 60, 9, 15)]
    post_merge_extensions = [
        (3, 72, 1, 12),
        (2, 73, 1, 16),
        (11, 74, 1, 14),
        (4, 201, 1, 11),
    ]
    job = PatronVisits(spark, f"{tmp_path}/job", ids_per_range=4, busy_sessions=5)
    sent_rows = []

    def process_batch(batch: list[tuple]) -> None:
        rows = [
            session(
                session_id,
                NOON + start * HOUR,
                timeondevsec=hours * 3600,
                devid=devid,
                provider_abbr=site,
            )
            for session_id, start, hours, devid in batch
            for site in ("A", None, None, None)
        ]
        sent_rows.extend(rows)
        land_and_process(job, ratings=rows)

    def assert_matches_reference_sql() -> None:
        expected = run_sql(
            write_tables(tmp_path / str(len(sent_rows)), ratings=sent_rows),
            sql.STREAM_PATRON_VISITS,
        )
        assert_results_equal(job.result.read(), expected)

    def fail_upsert(*args, **kwargs) -> None:
        raise RuntimeError("stopped before the visits were stored")

    for batch in (
        short_visits,
        new_long_visits,
        long_visit_extensions,
        long_short_visit_merge,
    ):
        process_batch(batch)
        assert_matches_reference_sql()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(job.result, "upsert", fail_upsert)
        process_batch(post_merge_extensions)
    job.catch_up(f"{job.folder}/landing")
    assert_matches_reference_sql()
