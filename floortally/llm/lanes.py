"""Replicate the pages of a partitioned table to load-balance skewed lookups."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast, expr

from floortally.llm.ngrams import find_key_positions
from floortally.llm.parcels import ShuffleRouter, group_pages_by_partition


@dataclass(frozen=True)
class Lanes:
    """Replication plan for a table's pages. Each replica (lane) is one partition of ``route``.

    A page has ``usual_width`` replicas by default. ``busy`` lists hot pages with their first replica id and replica count.
    """

    route: ShuffleRouter
    usual_width: int
    busy: Broadcast

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        n_partitions: int,
        default_replicas: int,
        hot_parts: np.ndarray,
        replica_counts: np.ndarray,
    ) -> "Lanes":
        """Build a plan for ``n_partitions`` partitions. ``hot_parts`` is broadcast, so the caller must bound its size."""
        offsets = n_partitions * default_replicas + np.append(
            0, np.cumsum(replica_counts)
        )
        return cls(
            ShuffleRouter(int(offsets[-1])),
            default_replicas,
            spark.sparkContext.broadcast((hot_parts, offsets[:-1], replica_counts)),
        )

    def choose(self, part: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each request to a replica of its partition by hash. Runs on executors."""
        hot_parts, offsets, replica_counts = self.busy.value
        replica_ids = part * self.usual_width + ShuffleRouter(self.usual_width).part_of(
            hashes
        )
        if len(hot_parts):
            positions = find_key_positions(hot_parts, part)
            rows = np.flatnonzero(positions >= 0)
            replica_ids[rows] = (
                offsets[positions[rows]]
                + hashes[rows].view(np.int64) % replica_counts[positions[rows]]
            )
        return replica_ids

    def copies(self, pages: DataFrame) -> GroupedData:
        """Replicate the pages and group them by replica id, which overwrites ``part``."""
        if not len(self.busy.value[0]):
            return group_pages_by_partition(pages, self.usual_width)
        hot_parts = pa.table(
            [column.astype(np.int32) for column in self.busy.value],
            ["part", "first_lane", "width"],
        )
        offset_expr = f"coalesce(first_lane, part * {self.usual_width})"
        count_expr = f"coalesce(width, {self.usual_width})"
        return (
            pages.join(
                broadcast(pages.sparkSession.createDataFrame(hot_parts)), "part", "left"
            )
            .withColumn(
                "part",
                expr(
                    f"explode(sequence({offset_expr}, {offset_expr} + {count_expr} - 1))"
                ),
            )
            .select(*pages.columns)
            .groupBy("part")
        )
