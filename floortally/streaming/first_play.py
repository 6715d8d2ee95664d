"""Track whether new members play within 24 hours of signing up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, to_date

from floortally.functions.formulas import named_exprs
from floortally.functions.predicates import is_carded, is_carded_play, is_named
from floortally.operators.joins import join_null_safe, union_all
from floortally.operators.ordered import with_preceding_aggregates
from floortally.sources.loading import Tables
from floortally.storage.workspace import materialize
from floortally.streaming.job import LiveJob

MEMBER_KEYS = ["provider_abbr", "ptnid"]

FIRST_PLAY_SCHEMA = """
    provider_abbr string, ptnid bigint, anndate timestamp_ntz, first_play timestamp_ntz, session_count bigint
"""
EVENTS_SCHEMA = "provider_abbr string, ptnid bigint, instant timestamp_ntz, enrols boolean, ratingid bigint"


class SignupFirstPlay(LiveJob):
    """Track each member's first session start and session count within 24 hours of signup at the same property.

    Both feeds are appended to a single event log, so either may arrive first. A batch recomputes
    only the signups of its members that fall on its event dates or the previous day.
    """

    feeds = ("ratings", "signups")

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.result = self.table(
            "first_play", FIRST_PLAY_SCHEMA, self.by_time("anndate")
        )
        self._events = self.table("events", EVENTS_SCHEMA, self.by_time("instant"))

    def transform(self, streams: Tables) -> DataFrame:
        signups_df = streams["signups"].filter(
            is_carded(self.rules) & is_named(self.rules)
        )
        sessions_df = streams["ratings"].filter(is_carded_play(self.rules))
        event_dfs = [
            signups_df.selectExpr(*MEMBER_KEYS, "anndate AS instant", "true AS enrols"),
            sessions_df.selectExpr(
                *MEMBER_KEYS, "starttime AS instant", "false AS enrols", "ratingid"
            ),
        ]
        return union_all(event_dfs).filter(
            "provider_abbr IS NOT NULL AND instant IS NOT NULL"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.staged(batch_df.distinct()) as incoming_df:
            self._events.append(incoming_df)
            scan_dates_df = _expand_event_dates(incoming_df, -1, 0, 1).selectExpr(
                "event_date AS instant"
            )
            events_df = self._events.read(self._events.partitions_of(scan_dates_df))
            signups_df = materialize(
                _filter_by_member_days(
                    events_df.filter("enrols"), _expand_event_dates(incoming_df, -1, 0)
                )
            )
        sessions_df = materialize(
            _filter_by_member_days(
                events_df.filter("NOT enrols"), _expand_event_dates(signups_df, 0, 1)
            )
        )
        self.result.upsert(
            aggregate_first_day_sessions(signups_df, sessions_df),
            [*MEMBER_KEYS, "anndate"],
        )


def aggregate_first_day_sessions(
    signups_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Return the first session start and distinct session count in the 24 hours from each signup ``instant``.

    Signups and sessions per card are unbounded, so a reverse sweep line is used instead of a
    many-to-many join: a session becomes active at its start time and inactive 24 hours earlier.
    """
    # A session may arrive with multiple start times; clip its active intervals so they do not overlap.
    previous_start = f"lag(latest) OVER (PARTITION BY {', '.join(MEMBER_KEYS)}, ratingid ORDER BY latest)"
    intervals_df = (
        sessions_df.groupBy(*MEMBER_KEYS, "ratingid", to_date("instant"))
        .agg(*named_exprs(earliest="min(instant)", latest="max(instant)"))
        .withColumn(
            "leaves", expr(f"greatest(earliest - INTERVAL 24 HOURS, {previous_start})")
        )
    )
    event_dfs = [
        signups_df.selectExpr(*MEMBER_KEYS, "instant", "true AS enrols"),
        sessions_df.selectExpr(*MEMBER_KEYS, "instant", "instant AS started"),
        intervals_df.selectExpr(
            *MEMBER_KEYS, "stack(2, latest, 1, leaves, -1) AS (instant, change)"
        ),
    ]
    timeline_df = (
        union_all(event_dfs)
        .groupBy(*MEMBER_KEYS, "instant")
        .agg(
            *named_exprs(
                enrols="bool_or(enrols)",
                started="min(started)",
                change="coalesce(sum(change), 0)",
            )
        )
    )
    running_aggregates = {
        "in_view": ("sum", "change"),
        "next_start": ("min", "started"),
    }
    return (
        with_preceding_aggregates(
            timeline_df, MEMBER_KEYS, [desc("instant")], running_aggregates
        )
        .filter("enrols")
        .selectExpr(
            *MEMBER_KEYS,
            "instant AS anndate",
            "IF(in_view + change > 0, least(started, next_start), NULL) AS first_play",
            "in_view + change AS session_count",
        )
    )


def _expand_event_dates(events_df: DataFrame, *offsets: int) -> DataFrame:
    dates_sql = ", ".join(
        f"date_add(CAST(instant AS date), {offset})" for offset in offsets
    )
    return events_df.selectExpr(
        *MEMBER_KEYS, f"explode(array({dates_sql})) AS event_date"
    )


def _filter_by_member_days(
    events_df: DataFrame, member_days_df: DataFrame
) -> DataFrame:
    dated_events_df = events_df.withColumn("event_date", to_date("instant"))
    return join_null_safe(
        dated_events_df, member_days_df.distinct(), member_days_df.columns, "left_semi"
    ).drop("event_date")
