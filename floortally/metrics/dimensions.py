"""Dimension tables aggregated to one row per machine or patron.

Dimension keys are not unique, and the report counts a fact row once per match. Joining to match
counts gives the same totals as joining to the raw dimension rows, without join fan-out.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from floortally.functions.predicates import is_hybrid_zone, is_named, is_slot_zone
from floortally.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    join_lookup,
    union_all,
)
from floortally.rules import HouseRules
from floortally.sources.loading import Tables
from floortally.storage.workspace import materialize


class DimensionMatches:
    """Dimension match counts per machine and patron. Each dimension table is only required on first access.

    With ``reused``, each result is computed once and checkpointed, for jobs that join it many times.
    With ``hashed``, patrons always use a broadcast or shuffle hash join, so the other side is never sorted.
    """

    def __init__(
        self,
        tables: Tables,
        rules: HouseRules,
        reused: bool = False,
        hashed: bool = False,
    ):
        self.rules = rules
        self._tables = tables
        self._reused = reused
        self._hashed = hashed

    @cached_property
    def zones(self) -> DataFrame:
        """The slot zone and hybrid zone match counts per ``devid``."""
        devices = self._tables["devices"]
        match_counts = (
            devices.join(self._tables["zones"], "zoneid")
            .groupBy("devid")
            .agg(*zone_count_aggregates(self.rules))
        )
        # Spark overestimates join output size and would shuffle the fact table before runtime statistics are available.
        return broadcast_if_small(self._kept(match_counts), self._machines)

    @cached_property
    def names(self) -> DataFrame:
        """The number of identified patron records (``name_matches``) per ``ptnid`` that has any."""
        patrons = self._tables["patrons"]
        match_counts = self._kept(
            patrons.filter(is_named(self.rules))
            .groupBy("ptnid")
            .agg(count("*").alias("name_matches"))
        )
        if not self._hashed:
            return match_counts
        return match_counts.hint(
            "broadcast"
            if can_broadcast(patrons.sparkSession, patrons.count())
            else "shuffle_hash"
        )

    def with_zones(self, df: DataFrame, needs_zone: Column | None = None) -> DataFrame:
        """Join the zone match counts. If that requires a shuffle, rows not matching ``needs_zone`` skip the join."""
        if needs_zone is None or can_broadcast(df.sparkSession, self._machines):
            return join_lookup(df, self.zones, "devid")
        return union_all(
            [
                join_lookup(df.filter(needs_zone), self.zones, "devid"),
                df.filter(~needs_zone.eqNullSafe(True)),
            ]
        )

    @cached_property
    def _machines(self) -> int:
        return self._tables["devices"].count()

    def _kept(self, match_counts: DataFrame) -> DataFrame:
        return materialize(match_counts) if self._reused else match_counts


def zone_count_aggregates(rules: HouseRules) -> list[Column]:
    """Return aggregate expressions that count slot and hybrid zone rows, classified by zone name."""
    return [
        count_if(is_slot_zone(rules)).alias("slot_matches"),
        count_if(is_hybrid_zone(rules)).alias("hybrid_matches"),
    ]


def count_zone_listings(devices: DataFrame, zones: DataFrame) -> DataFrame:
    """Count device-zone matches (``listings``) per machine, zone ID and zone name."""
    return (
        devices.join(zones, "zoneid")
        .groupBy("devid", "zoneid", "zonename")
        .agg(count("*").alias("listings"))
    )


def filter_identified_patrons(
    df: DataFrame, patrons: DataFrame, rules: HouseRules
) -> DataFrame:
    """Filter to rows of identified patrons, without fan-out from duplicate patron records."""
    # Avoid a semi join, which Spark may push below the upstream aggregation that reduces skewed card keys.
    return join_lookup(
        df, DimensionMatches({"patrons": patrons}, rules).names, "ptnid", "inner"
    ).selectExpr(*df.columns)
