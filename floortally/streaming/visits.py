"""Streaming sessionization of patron play sessions into visits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from floortally.functions.dates import add_seconds, second_of_day
from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded_play, is_timed
from floortally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    filter_by_keys,
    union_all,
)
from floortally.sources.loading import Tables
from floortally.storage.tables import partition_by_id_range
from floortally.storage.workspace import materialize
from floortally.streaming.job import LiveJob

VISIT_GAP_SECONDS = 2 * 3600
PATRON_KEYS = ["ptnid", "provider_abbr"]
INTERVAL_COLUMNS = ["visit_start", "visit_end"]
VISIT_KEYS = [*PATRON_KEYS, *INTERVAL_COLUMNS]
# Partition for visits longer than a day. All other visits end within a day of their sessions.
LONG_VISITS_PARTITION = 0

_VISIT_SCHEMA = "ptnid bigint, provider_abbr string, visit_start timestamp_ntz, visit_end timestamp_ntz"
_SESSION_SCHEMA = (
    "ptnid bigint, provider_abbr string, starttime timestamp_ntz, ratingid bigint"
)
_MERGED_VISIT_EXPRS = [
    *PATRON_KEYS,
    "whole_start AS visit_start",
    "whole_end AS visit_end",
]
_IS_LONG_VISIT = "visit_end > visit_start + INTERVAL 1 DAY"


class PatronVisits(LiveJob):
    """Group each patron's sessions at a property into visits, splitting on gaps of two hours or more.

    Each micro-batch is merged with the same patrons' nearby stored visits, and counts for new visits
    are computed in the same pass. Changed visits of up to a day are recomputed from the session log.
    Longer visits are updated incrementally, regardless of duration: sessions are deduplicated by id
    lookup, and devices are tracked in a separate table. They are recomputed only when a late session
    merges stored visits, since distinct counts are not additive, or when a batch is replayed.

    To handle skew, counting is distributed across tasks for any patron with more than
    ``busy_sessions`` sessions at one property in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_range: int = 1 << 24,
        busy_sessions: int = 10_000,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.busy_sessions = busy_sessions
        by_end = self.by_time("visit_end")
        by_end = replace(
            by_end,
            formula=f"IF({_IS_LONG_VISIT}, {LONG_VISITS_PARTITION}, {by_end.formula})",
        )
        by_id = partition_by_id_range("ratingid", ids_per_range, partitions=4096)
        self.result = self.table(
            "visits",
            f"{_VISIT_SCHEMA}, session_count bigint, device_count bigint",
            by_end,
        )
        self._devices = self.table("devices", f"{_VISIT_SCHEMA}, devid bigint", by_end)
        self._by_id = self.table(
            "sessions_by_id", f"{_SESSION_SCHEMA}, batch_id bigint", by_id
        )
        self._by_start = self.table(
            "sessions_by_start",
            f"{_SESSION_SCHEMA}, devid bigint",
            self.by_time("starttime"),
        )

    def transform(self, streams: Tables) -> DataFrame:
        sessions = streams["ratings"].filter(
            is_carded_play(self.rules) & is_timed(self.rules)
        )
        return sessions.select(*self._by_start.schema.names, "timeondevsec")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.staged(batch) as sessions, self.staged(
            sessions.groupBy(*PATRON_KEYS).count()
        ) as patrons:
            self._by_start.append(sessions)
            intervals = _build_session_intervals(
                sessions, patrons.filter(col("count") > self.busy_sessions)
            )
            with self.staged(
                _compute_changed_visits(intervals, self._visits_near(sessions, patrons))
            ) as visits:
                self._update(visits, sessions, batch_id)

    def _visits_near(self, sessions: DataFrame, patrons: DataFrame) -> DataFrame:
        bounds = (
            add_seconds("starttime", seconds)
            for seconds in (-VISIT_GAP_SECONDS, f"timeondevsec + {VISIT_GAP_SECONDS}")
        )
        days = sessions.selectExpr(
            "explode(sequence(date({}), date({}) + 1)) AS visit_end".format(*bounds)
        )
        partitions = self.result.partitions_of(
            days.selectExpr("*", "visit_end AS visit_start")
        )
        return filter_by_keys(
            self.result.read([LONG_VISITS_PARTITION, *partitions]), patrons, PATRON_KEYS
        )

    def _update(
        self, visits: DataFrame, batch_sessions: DataFrame, batch_id: int
    ) -> None:
        counted = visits.filter("counted").select(*self.result.schema.names)
        uncounted = visits.filter("NOT counted")
        if not uncounted.isEmpty():
            visit_sessions = materialize(
                _join_sessions_to_visits(batch_sessions, uncounted.select(*VISIT_KEYS))
            )
            counted = union_all(
                [counted, self._count(uncounted, visit_sessions, batch_id)]
            )
        changes = union_all(
            [
                counted.withColumn("current", lit(True)),
                _get_superseded_visits(uncounted).select(*VISIT_KEYS),
            ]
        )
        self.result.upsert(changes, [*PATRON_KEYS, "visit_start"], keep="current")

    def _count(
        self, visits: DataFrame, batch_sessions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute per-visit counts from new and stored sessions, and save session and device ids for long visits."""
        long_visit_sessions = batch_sessions.filter(_IS_LONG_VISIT)
        superseded = _get_superseded_visits(visits)
        id_ranges = self._by_id.partitions_of(long_visit_sessions)
        id_matches = filter_by_keys(
            self._by_id.read(id_ranges), long_visit_sessions, ["ratingid"]
        )
        is_replay = not id_matches.filter(f"batch_id = {batch_id}").isEmpty()
        is_incremental = expr(f"{_IS_LONG_VISIT} AND NOT united") & lit(not is_replay)
        to_increment = superseded.filter(is_incremental)
        to_recompute = superseded.filter(~is_incremental)
        visit_sessions = union_all([batch_sessions, self._sessions_of(to_recompute)])

        stored_devices = join_null_safe(
            self._devices.read([LONG_VISITS_PARTITION]), to_increment, VISIT_KEYS
        ).selectExpr(*_MERGED_VISIT_EXPRS, "devid")
        devices = materialize(
            stored_devices.union(visit_sessions.select(*VISIT_KEYS, "devid"))
            .filter("devid IS NOT NULL")
            .distinct()
        )
        stored_sessions = _join_sessions_to_visits(id_matches, to_increment).selectExpr(
            *_MERGED_VISIT_EXPRS, "ratingid"
        )
        added_sessions = visit_sessions.select(*VISIT_KEYS, "ratingid").subtract(
            stored_sessions
        )
        previous_counts = to_increment.selectExpr(*_MERGED_VISIT_EXPRS, "session_count")

        if id_ranges:
            # Write the session ids first: they are used to detect the replay of a partially written batch.
            unindexed_sessions = visit_sessions.filter(
                f"{_IS_LONG_VISIT} AND was_long IS NOT TRUE"
            )
            self._by_id.append(unindexed_sessions.withColumn("batch_id", lit(batch_id)))
            replaced = (
                union_all([superseded, visits])
                .filter(_IS_LONG_VISIT)
                .select(*VISIT_KEYS)
            )
            self._devices.rewrite(
                [LONG_VISITS_PARTITION],
                lambda df: join_null_safe(df, replaced, VISIT_KEYS, "left_anti").union(
                    devices.filter(_IS_LONG_VISIT)
                ),
            )
        count_exprs = named_exprs(
            session_count="coalesce(sum(session_count), 0) + count(ratingid)",
            device_count="count(devid)",
        )
        return (
            union_all([previous_counts, added_sessions, devices])
            .groupBy(*VISIT_KEYS)
            .agg(*count_exprs)
        )

    def _sessions_of(self, superseded: DataFrame) -> DataFrame:
        """Read the logged sessions of superseded visits and assign each to its merged visit."""
        partitions = self._by_start.partitions_of(
            _explode_by_day(superseded).selectExpr("start_date AS starttime")
        )
        logged = _join_sessions_to_visits(
            self._by_start.read(partitions), superseded
        ).withColumn("was_long", expr(_IS_LONG_VISIT))
        return materialize(
            logged.selectExpr(
                *_MERGED_VISIT_EXPRS, "starttime", "ratingid", "devid", "was_long"
            )
        )


def _explode_by_day(visits: DataFrame) -> DataFrame:
    return visits.selectExpr(
        "*", "explode(sequence(date(visit_start), date(visit_end))) AS start_date"
    )


def _join_sessions_to_visits(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each session to the visit it starts in. Date is a join key because a patron has few visits per day."""
    dated_sessions = sessions.withColumn("start_date", to_date("starttime"))
    visit_days = _explode_by_day(visits)
    same_day = join_null_safe(
        dated_sessions,
        broadcast_if_small(visit_days, visit_days.count()),
        [*PATRON_KEYS, "start_date"],
    )
    return same_day.filter("starttime BETWEEN visit_start AND visit_end")


def _merge_sessions_by_time_bucket(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate sessions into one interval per start-time bucket.

    Buckets are as wide as the visit gap, so a patron's sessions in one bucket always share a visit.
    The output has at most twelve rows per patron, property and day, regardless of session volume.
    """
    bucket_exprs = named_exprs(
        start_date="CAST(starttime AS date)",
        slot=f"{second_of_day('starttime')} DIV {VISIT_GAP_SECONDS}",
    )
    interval_exprs = named_exprs(
        visit_start="min(starttime)",
        visit_end=f"max({add_seconds('starttime', 'timeondevsec')})",
    )
    return (
        sessions.groupBy(*PATRON_KEYS, *bucket_exprs)
        .agg(*interval_exprs)
        .select(*PATRON_KEYS, *INTERVAL_COLUMNS)
    )


def _build_session_intervals(
    sessions: DataFrame, skewed_patrons: DataFrame
) -> DataFrame:
    """Return each session's interval and ids, pre-aggregating hot keys instead to avoid overloading one task."""
    hot_keys = broadcast_if_small(
        skewed_patrons.select(*PATRON_KEYS), skewed_patrons.count()
    )
    regular, skewed = (
        join_null_safe(sessions, hot_keys, PATRON_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    interval_exprs = named_exprs(
        visit_start="starttime",
        visit_end=add_seconds("starttime", "timeondevsec"),
        is_session="true",
    )
    return union_all(
        [
            regular.select(*PATRON_KEYS, *interval_exprs, "ratingid", "devid"),
            _merge_sessions_by_time_bucket(skewed),
        ]
    )


def _compute_changed_visits(
    new_intervals: DataFrame, stored_visits: DataFrame
) -> DataFrame:
    """Merge new intervals with stored visits and return the new or changed visits.

    ``supersedes`` lists the stored visits each one replaces. Counts are valid only where ``counted``
    is true: the visit lasts at most a day and consists solely of new, unaggregated sessions.
    """
    intervals = union_all(
        [
            new_intervals.selectExpr("*", "true AS is_new"),
            stored_visits.selectExpr("*", "false AS is_new"),
        ]
    )
    window_spec = f"PARTITION BY {', '.join(PATRON_KEYS)} ORDER BY visit_start, is_new"
    latest_end = f"max(visit_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    agg_exprs = named_exprs(
        visit_end="max(visit_end)",
        session_count="bigint(size(collect_set(ratingid)))",
        device_count="bigint(size(collect_set(devid)))",
        supersedes="collect_list(IF(is_new, NULL, struct(visit_start, visit_end, session_count)))",
        changed="bool_or(is_new)",
        all_sessions="bool_and(is_session IS TRUE)",
    )
    return (
        intervals.withColumn(
            "continues",
            expr(f"visit_start < {add_seconds(latest_end, VISIT_GAP_SECONDS)}"),
        )
        .withColumn(
            "whole_start",
            expr(f"max(IF(continues, NULL, visit_start)) OVER ({window_spec})"),
        )
        .groupBy(*PATRON_KEYS, "whole_start")
        .agg(*agg_exprs)
        .filter("changed")
        .withColumnRenamed("whole_start", "visit_start")
        .withColumn("counted", expr(f"all_sessions AND NOT ({_IS_LONG_VISIT})"))
        .drop("changed", "all_sessions")
    )


def _get_superseded_visits(visits: DataFrame) -> DataFrame:
    """Return one row per superseded visit, with the interval of the merged visit that replaces it."""
    merged_exprs = named_exprs(
        whole_start="visit_start", whole_end="visit_end", united="size(supersedes) > 1"
    )
    return visits.select(*PATRON_KEYS, *merged_exprs, "supersedes").selectExpr(
        "* EXCEPT (supersedes)", "inline(supersedes)"
    )
