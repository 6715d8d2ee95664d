"""Tests for published reports across reruns, interrupted backfills and restatements."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from floortally import load_report_tables, load_tables, periods
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.plans.publishing import (
    Backfill,
    history_table,
    report_table,
    restate,
    update_history,
)
from floortally.plans.reports import build_report_rows
from floortally.sources.loading import filter_loaded_before
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.golden import EVE, NEXT_DAY, PROPERTY_ROWS, make_golden_rows
from tests.support.tables import DAY, make_date_fields, write_tables

DECEMBER = date(2018, 12, 1)
JUNE = date(2021, 6, 1)


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_history_update_preserves_old_days_and_is_idempotent(spark, golden, tmp_path):
    tables = load_report_tables(spark, golden)
    history = history_table(spark, str(tmp_path))
    update_history(history, tables, DAY, periods.all_days())
    for _ in range(2):
        update_history(history, tables, NEXT_DAY)
        run_dates = (DAY, NEXT_DAY, NEXT_DAY)
        assert to_sorted_rows(history.read()) == [
            (*row, day) for row, day in zip(PROPERTY_ROWS, run_dates, strict=True)
        ]


def test_backfill_resumes_without_reprocessing_or_duplicating_months(
    spark, golden, tmp_path
):
    tables = load_report_tables(spark, golden)
    backfill = Backfill(spark, str(tmp_path))
    assert backfill.run(tables, stop_after=1) == [DECEMBER]
    first_run_mtimes = get_file_mtimes(tmp_path)

    partial_df = build_report_rows(tables, periods.on_day(DAY)).limit(1)
    partial_df.write.parquet(str(tmp_path / f"report_month={JUNE}"))
    assert [row.gamingday for row in backfill.read().collect()] == [EVE]

    assert backfill.run(tables) == [JUNE]
    assert to_sorted_rows(backfill.read()) == [
        (*row, row[1].replace(day=1)) for row in PROPERTY_ROWS
    ]
    final_mtimes = get_file_mtimes(tmp_path)
    assert first_run_mtimes.items() <= final_mtimes.items()

    assert backfill.run(tables) == []
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_restatement_updates_report_and_lists_each_change(spark, tmp_path):
    published_at = datetime(2021, 6, 20, 12)
    rows = make_golden_rows()
    resent_signup = rows["signups"][0] | {"loadtime": published_at}
    first_slot_row = (
        rows["device_days"][0] | make_date_fields(NEXT_DAY) | {"loadtime": published_at}
    )
    rows["signups"].append(resent_signup)
    rows["device_days"].append(first_slot_row)
    tables = load_tables(spark, write_tables(tmp_path / "sources", **rows))
    published = report_table(spark, str(tmp_path / "report"))
    published.upsert(
        build_report_rows(
            filter_loaded_before(tables, published_at), periods.all_days()
        ),
        PROPERTY_DAY_KEYS,
    )
    december_mtimes = get_file_mtimes(tmp_path / "report" / "yyyymm=201812")

    changes_df = restate(published, tables, published_at, str(tmp_path / "changes"))

    assert to_sorted_rows(changes_df.filter("NOT is_new_row")) == [
        ("A", DAY, "newsignups", 2, 3, False)
    ]
    assert (
        changes_df.filter(
            f"is_new_row AND old_value IS NULL AND gamingday = '{NEXT_DAY}'"
        ).count()
        == 29
    )
    assert_results_equal(
        published.read(), build_report_rows(tables, periods.all_days())
    )
    assert get_file_mtimes(tmp_path / "report" / "yyyymm=201812") == december_mtimes
    with pytest.raises(AnalysisException, match="already exists"):
        restate(published, tables, published_at, str(tmp_path / "changes"))
