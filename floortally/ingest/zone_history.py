"""Machine zone assignments, tracked as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from floortally.operators.joins import join_lookup
from floortally.operators.ordered import with_preceding_aggregates
from floortally.storage.tables import StoredTable, partition_by_id_range

MOVE_SCHEMA = "devid bigint, zoneid bigint, movetime timestamp_ntz"
PERIOD_SCHEMA = (
    "devid bigint, zoneid bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def build_zone_periods(moves: DataFrame) -> DataFrame:
    """Return one row per machine zone assignment, from ``valid_from`` up to ``valid_to`` (null if current).

    For moves with the same timestamp, the highest zone ID is kept. Moves that do not change the zone are ignored.
    """
    deduplicated_moves = moves.groupBy("devid", "movetime").agg(
        F.max("zoneid").alias("zoneid")
    )
    zone_changes = (
        with_preceding_aggregates(
            deduplicated_moves,
            ["devid"],
            ["movetime"],
            {"previous": ("max", "struct(movetime, zoneid)")},
        )
        .filter("previous IS NULL OR zoneid IS DISTINCT FROM previous.zoneid")
        .selectExpr("devid", "zoneid", "movetime AS valid_from")
    )
    return with_preceding_aggregates(
        zone_changes,
        ["devid"],
        [desc("valid_from")],
        {"valid_to": ("min", "valid_from")},
    )


class ZoneHistory:
    """Stored zone periods, updated incrementally from batches of moves that may arrive out of order.

    Every move is also logged, because a redundant move can start a period once a late-arriving move precedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_range: int = 1 << 20,
        partitions: int = 1024,
    ):
        partitioning = partition_by_id_range("devid", ids_per_range, partitions)
        self.periods = StoredTable(
            spark, f"{folder}/periods", PERIOD_SCHEMA, partitioning
        )
        self._moves = StoredTable(spark, f"{folder}/moves", MOVE_SCHEMA, partitioning)

    def merge(self, moves: DataFrame) -> None:
        """Recompute the periods of the machines in the batch. Replaying a batch leaves the periods unchanged."""
        self._moves.append(moves)
        affected_partitions = self.periods.partitions_of(moves)
        moved_devices = moves.select("devid").distinct()
        rebuilt_periods = build_zone_periods(
            join_lookup(
                self._moves.read(affected_partitions),
                moved_devices,
                "devid",
                "left_semi",
            )
        )
        self.periods.rewrite(
            affected_partitions,
            lambda stored_df: join_lookup(
                stored_df, moved_devices, "devid", "left_anti"
            ).unionByName(rebuilt_periods),
        )
