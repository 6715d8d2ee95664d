"""Tests for table storage, with a focus on recovery from interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from floortally.storage.tables import StoredTable, by_day, by_month, replace_table
from floortally.storage.workspace import make_run_path, get_checkpoint_dir
from tests.support.compare import to_sorted_rows

SCHEMA = "site string, day date, amount bigint"
KEYS = ["site", "day"]
MAY, JUNE = date(2021, 5, 1), date(2021, 6, 1)
STORED_ROWS = [("A", MAY, 1), ("A", JUNE, 2), (None, JUNE, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, by_month("day"))
    table.upsert(rows(*STORED_ROWS), KEYS)
    return table


def test_upsert_updates_inserts_and_matches_null_keys(table, rows):
    for _ in range(2):
        table.upsert(rows((None, JUNE, 30), ("B", JUNE, 4)), KEYS)
        assert to_sorted_rows(table.read()) == [
            ("A", MAY, 1),
            ("A", JUNE, 2),
            ("B", JUNE, 4),
            (None, JUNE, 30),
        ]


def test_upsert_preserves_other_partitions_and_clears_journal(
    spark, table, rows, tmp_path
):
    may_files = set((tmp_path / "yyyymm=202105").iterdir())
    table.upsert(rows(("A", JUNE, 20)), KEYS)
    assert set((tmp_path / "yyyymm=202105").iterdir()) == may_files
    assert not list((tmp_path / "_journal").iterdir())
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_deleting_last_key_empties_partition(table, rows):
    table.upsert(rows(("A", MAY, -1)), KEYS, keep="amount > 0")
    assert to_sorted_rows(table.read()) == STORED_ROWS[1:]


def test_rows_lost_in_interrupted_overwrite_are_recovered_exactly_once(
    table, rows, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(self, new_df):
        rows().write.mode("overwrite").parquet(str(tmp_path / "yyyymm=202106"))
        raise OSError("stopped between deleting a partition and renaming its successor")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "_overwrite_partitions", truncate_partition_and_fail)
        table.upsert(rows(("A", JUNE, 20)), KEYS)
    assert to_sorted_rows(table.read()) == STORED_ROWS[:1]

    table.upsert(rows(("B", JUNE, 4)), KEYS)
    table.recover()
    assert to_sorted_rows(table.read()) == [
        ("A", MAY, 1),
        ("A", JUNE, 20),
        ("B", JUNE, 4),
        (None, JUNE, 3),
    ]


def test_failed_merge_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="bad row"):
        table.rewrite(
            [202106], lambda df: df.filter("assert_true(amount < 0, 'bad row') IS NULL")
        )
    table.recover()
    assert to_sorted_rows(table.read()) == STORED_ROWS


def test_replace_drops_old_partitions_and_preserves_unrelated_files(
    table, rows, tmp_path
):
    table.replace(rows(STORED_ROWS[0]))
    assert to_sorted_rows(table.read()) == STORED_ROWS[:1]
    (tmp_path / "notes.txt").write_text("not part of the table")
    table.replace(rows(STORED_ROWS[1]))
    assert to_sorted_rows(table.read()) == STORED_ROWS[1:2]
    assert (tmp_path / "notes.txt").exists()


def test_compaction_merges_small_files_and_keeps_every_row(table, rows, tmp_path):
    for _ in range(3):
        table.append(rows(STORED_ROWS[1]))
    rows_before = to_sorted_rows(table.read())
    assert table.compact(small_files_tolerated=3) == [202106]
    assert len(list(tmp_path.glob("yyyymm=202106/*.parquet"))) == 1
    assert to_sorted_rows(table.read()) == rows_before


def test_table_cannot_be_reopened_with_different_partitioning(spark, table, tmp_path):
    with pytest.raises(ValueError, match="not partitioned by yyyymmdd"):
        StoredTable(spark, str(tmp_path), table.schema, by_day("day")).read()


@pytest.fixture(params=["managed", "external"])
def table_folder(request, tmp_path):
    return str(tmp_path) if request.param == "external" else None


def test_catalog_table_is_created_then_fully_replaced(rows, table_folder):
    assert (
        to_sorted_rows(replace_table(rows(*STORED_ROWS), "replaced", table_folder))
        == STORED_ROWS
    )
    assert (
        to_sorted_rows(replace_table(rows(STORED_ROWS[0]), "replaced", table_folder))
        == STORED_ROWS[:1]
    )
    empty_df = replace_table(rows(), "replaced", table_folder)
    assert (empty_df.columns, empty_df.count()) == (["site", "day", "amount"], 0)


def test_replace_updates_location_without_dropping_table_and_deletes_old_data(
    spark, rows, tmp_path
):
    replace_table(rows(*STORED_ROWS), "repointed", str(tmp_path))
    spark.sql("ALTER TABLE repointed SET TBLPROPERTIES (steward = 'finance')")
    assert (
        to_sorted_rows(replace_table(rows(STORED_ROWS[0]), "repointed", str(tmp_path)))
        == STORED_ROWS[:1]
    )
    assert ("steward", "finance") in spark.sql("SHOW TBLPROPERTIES repointed").collect()
    assert len(list(tmp_path.iterdir())) == 1
    assert replace_table(spark.range(2), "repointed", str(tmp_path), "orc").columns == [
        "id"
    ]


def test_failed_replace_leaves_catalog_table_unchanged(spark, rows, table_folder):
    replace_table(rows(*STORED_ROWS), "survivor", table_folder)
    with pytest.raises(Exception, match="bad row"):
        replace_table(
            rows(*STORED_ROWS).filter("assert_true(amount < 0, 'bad row') IS NULL"),
            "survivor",
            table_folder,
        )
    assert to_sorted_rows(spark.table("survivor")) == STORED_ROWS


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_run_path(spark, "job")
    second_path = make_run_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
