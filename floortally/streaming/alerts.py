"""Operational alerts for large cash buy-ins and overdue open sessions."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from floortally.functions.dates import with_valid_gaming_day, timestamp_ntz_literal
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded_play
from floortally.operators.joins import filter_by_keys, union_all
from floortally.sources.loading import Tables
from floortally.storage.tables import PartitionSpec, partition_by_id_range
from floortally.streaming.job import LiveJob

PATRON_DAY_KEYS = ["provider_abbr", "ptnid", "gamingday"]

ALERTS_SCHEMA = "provider_abbr string, ptnid bigint, gamingday date, cash_total decimal(38,2), session_count bigint"
BUY_INS_SCHEMA = "provider_abbr string, ptnid bigint, gamingday date, ratingid bigint, cashbuyin decimal(18,2)"
OPEN_SESSIONS_SCHEMA = "ratingid bigint, provider_abbr string, ptnid bigint, devid bigint, opened_at timestamp_ntz"


class LargeCashAlerts(LiveJob):
    """Maintain an alert with current totals for each patron, property and day whose cash buy-ins exceed the threshold.

    Each session is deduplicated to the maximum cash buy-in among its finished events. Totals
    therefore never decrease, and an alert is never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Decimal | int = 10_000,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.threshold = threshold
        self.result = self.table("alerts", ALERTS_SCHEMA, self.by_time("gamingday"))
        self._buy_ins = self.table("buy_ins", BUY_INS_SCHEMA, self.by_time("gamingday"))

    def transform(self, streams: Tables) -> DataFrame:
        buy_ins_df = with_valid_gaming_day(
            streams["ratings"]
            .filter(is_carded_play(self.rules))
            .filter("cashbuyin > 0"),
            "ratings",
        )
        return buy_ins_df.select(*self._buy_ins.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.staged(self._per_session(batch_df)) as incoming_df:
            self._buy_ins.append(incoming_df)
            buy_ins_df = self._buy_ins.read(self._buy_ins.partitions_of(incoming_df))
            totals_df = (
                self._per_session(
                    filter_by_keys(buy_ins_df, incoming_df, PATRON_DAY_KEYS)
                )
                .groupBy(*PATRON_DAY_KEYS)
                .agg(
                    *named_exprs(cash_total="sum(cashbuyin)", session_count="count(*)")
                )
            )
            self.result.upsert(
                totals_df.filter(col("cash_total") > self.threshold), PATRON_DAY_KEYS
            )

    @staticmethod
    def _per_session(buy_ins_df: DataFrame) -> DataFrame:
        return buy_ins_df.groupBy(*PATRON_DAY_KEYS, "ratingid").agg(
            *named_exprs(cashbuyin="max(cashbuyin)")
        )


class OverdueSessions(LiveJob):
    """Track sessions that opened more than ``grace_hours`` before the feed's latest load time and have not ended.

    Ended sessions stay in the streaming state because an end event may arrive before its open event.
    Each batch updates only the sessions it contains and those whose grace period expired during it.
    """

    state_on_disk = True

    def __init__(
        self, spark: SparkSession, folder: str, grace_hours: int = 24, **options
    ):
        super().__init__(spark, folder, **options)
        self.grace_hours = grace_hours
        partitioning = partition_by_id_range(
            "ratingid", ids_per_range=1 << 24, partitions=4096
        )
        self.result = self.table("overdue", OPEN_SESSIONS_SCHEMA, partitioning)
        self._unfinished = self.table("unfinished", OPEN_SESSIONS_SCHEMA, partitioning)
        self._clock = self.table(
            "clock", "last_load timestamp_ntz", PartitionSpec("part", "0", "last_load")
        )

    def transform(self, streams: Tables) -> DataFrame:
        status = col("status")
        flagged_df = streams["ratings"].withColumns(
            {
                "opens": status == self.rules.open_status,
                "ends": status.isin(self.rules.finished_status, self.rules.void_status),
            }
        )
        min_if_open = "min(IF(opens, {}, NULL))".format
        return flagged_df.groupBy("ratingid").agg(
            *named_exprs(
                provider_abbr=min_if_open("provider_abbr"),
                ptnid=min_if_open("ptnid"),
                devid=min_if_open("devid"),
                opened_at=min_if_open("loadtime"),
                ended="bool_or(ends IS TRUE)",
                last_load="max(loadtime)",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.staged(batch_df) as incoming_df:
            previous_max, batch_max = (
                df.selectExpr("max(last_load)").first()[0]
                for df in (self._clock.read(), incoming_df)
            )
            if batch_max is None:
                return
            as_of = max(batch_max, previous_max or batch_max)
            opened_df = incoming_df.filter("opened_at IS NOT NULL")
            self._unfinished.upsert(opened_df, ["ratingid"], keep="NOT ended")
            changes_df = opened_df.filter(self._overdue_at(as_of))
            if previous_max is not None:
                newly_overdue_df = self._unfinished.read().filter(
                    f"{self._overdue_at(as_of)} AND NOT {self._overdue_at(previous_max)}"
                )
                changes_df = union_all(
                    [
                        changes_df,
                        newly_overdue_df.join(changes_df, "ratingid", "left_anti"),
                    ]
                )
            self.result.upsert(changes_df, ["ratingid"], keep="ended IS NOT TRUE")
        # Advance the high-water mark last so that a retried batch finds the same newly overdue sessions.
        self._clock.replace(
            self.spark.sql(f"SELECT {timestamp_ntz_literal(as_of)} AS last_load")
        )

    def _overdue_at(self, as_of: datetime) -> str:
        return f"opened_at < {timestamp_ntz_literal(as_of - timedelta(hours=self.grace_hours))}"
