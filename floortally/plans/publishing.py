"""Jobs that persist the per-property report: history upserts, backfill and restatement."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from floortally.functions.dates import (
    with_valid_gaming_day,
    month_start,
    today,
    timestamp_ntz_literal,
)
from floortally.functions.formulas import HIGH_PRECISION_MONEY
from floortally.metrics.blocks import PROPERTY_DAY_KEYS
from floortally.operators.joins import join_null_safe, union_all
from floortally.plans import periods
from floortally.plans.periods import Period
from floortally.plans.reports import MEASURES, REPORT_SCHEMA, build_report_rows
from floortally.rules import DEFAULT_RULES, HouseRules
from floortally.sources.loading import Tables
from floortally.sources.schemas import FACTS
from floortally.storage.files import Folder
from floortally.storage.tables import StoredTable, by_month
from floortally.storage.workspace import materialize


def report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the per-property report table at ``path``, partitioned by month."""
    return StoredTable(spark, path, REPORT_SCHEMA, by_month("gamingday"))


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a per-property report table whose ``run_date`` records the run that last computed each row."""
    return StoredTable(
        spark, path, f"{REPORT_SCHEMA}, run_date date", by_month("gamingday")
    )


def update_history(
    history: StoredTable,
    tables: Tables,
    run_date: date,
    period: Period | None = None,
    rules: HouseRules = DEFAULT_RULES,
) -> None:
    """Upsert one run into the history, by default for its lookback window. Other days are left unchanged."""
    report_df = build_report_rows(
        tables, period or periods.trailing_days(as_of=run_date), rules
    )
    history.upsert(report_df.withColumn("run_date", lit(run_date)), PROPERTY_DAY_KEYS)


class Backfill:
    """A resumable backfill of the full report, written one monthly partition at a time.

    A completion marker is written after each month's data. Completed months are never recomputed,
    and a month without a marker is overwritten. Use the history table instead for months that are
    still receiving data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._finished = self._folder.child("_finished")

    def finished_months(self) -> list[date]:
        return sorted(
            date.fromisoformat(name)
            for name in self._finished.names()
            if not name.startswith(".")
        )

    def run(
        self,
        tables: Tables,
        *,
        stop_after: int | None = None,
        months_per_batch: int = 12,
        rules: HouseRules = DEFAULT_RULES,
    ) -> list[date]:
        """Write the pending months in chronological order and return them.

        ``stop_after`` limits the number of months written in this run. Each batch of ``months_per_batch``
        months shares one scan of the feeds, so a failure loses at most one batch of work.
        """
        # Safe to collect: the number of distinct months is bounded regardless of feed size.
        months_df = (
            with_valid_gaming_day(tables["device_days"], "device_days")
            .select(month_start())
            .distinct()
        )
        pending = sorted(
            {month for (month,) in months_df.collect()} - set(self.finished_months())
        )[:stop_after]
        for start in range(0, len(pending), months_per_batch):
            batch_months = pending[start : start + months_per_batch]
            days = [
                m.replace(day=d + 1)
                for m in batch_months
                for d in range(monthrange(m.year, m.month)[1])
            ]
            batch_df = materialize(
                build_report_rows(tables, periods.on_days(days), rules)
            )
            for month in batch_months:
                month_df = batch_df.filter(
                    f"trunc(gamingday, 'month') = DATE '{month.isoformat()}'"
                )
                month_df.write.mode("overwrite").parquet(self._month_path(month))
                self._finished.touch(month.isoformat())
        return pending

    def read(self) -> DataFrame:
        """Read the completed months, including the ``report_month`` partition column."""
        reader = self.spark.read.schema(f"{REPORT_SCHEMA}, report_month date")
        paths = [self._month_path(month) for month in self.finished_months()]
        if paths:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*paths)

    def _month_path(self, month: date) -> str:
        return f"{self._folder.path}/report_month={month.isoformat()}"


def restate(
    published_table: StoredTable,
    tables: Tables,
    published_at: datetime,
    changes_path: str,
    run_date: date | None = None,
    rules: HouseRules = DEFAULT_RULES,
) -> DataFrame:
    """Restate the days before ``published_at`` with late-arriving data and return the changed measures.

    Only days affected by rows loaded since then are recomputed. The change log is written before the
    upsert so that no change is applied unrecorded; ``changes_path`` must not already exist. In a
    history table, restated rows are stamped with ``run_date``, which defaults to today.
    """
    late_days_df = union_all(
        with_valid_gaming_day(
            tables[feed].filter(f"loadtime >= {timestamp_ntz_literal(published_at)}"),
            feed,
        ).select("gamingday")
        for feed in FACTS
    )
    # The number of distinct days is bounded, and collecting them as literals enables scan pruning.
    affected_days = (
        late_days_df.filter(col("gamingday") < published_at.date()).distinct().collect()
    )
    restated_df = materialize(
        build_report_rows(
            tables, periods.on_days(day for (day,) in affected_days), rules
        )
    )

    published_table.recover()
    changes_df = diff_report_measures(published_table.read(), restated_df)
    changes_df.write.parquet(changes_path)
    published_table.upsert(
        restated_df.withColumn(
            "run_date", lit(run_date or today(published_table.spark))
        ),
        PROPERTY_DAY_KEYS,
    )
    return published_table.spark.read.schema(changes_df.schema).parquet(changes_path)


def diff_report_measures(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per measure value in ``new_df`` that is missing from or different in ``old_df``."""
    old_measures_df = old_df.selectExpr(
        *PROPERTY_DAY_KEYS, f"struct({', '.join(MEASURES)}) AS old"
    )
    measure_structs = ", ".join(
        f"struct('{name}' AS measure, CAST(old.{name} AS {HIGH_PRECISION_MONEY}) AS old_value,"
        f" CAST({name} AS {HIGH_PRECISION_MONEY}) AS new_value)"
        for name in MEASURES
    )
    return (
        join_null_safe(new_df, old_measures_df, PROPERTY_DAY_KEYS, "left")
        .selectExpr(
            *PROPERTY_DAY_KEYS,
            f"inline(array({measure_structs}))",
            "old IS NULL AS is_new_row",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
