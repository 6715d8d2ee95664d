"""The per-property report, updated incrementally from the five fact feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from floortally.functions.formulas import named_exprs, sum_columns
from floortally.metrics.blocks import (
    BLOCKS,
    PROPERTY_DAY_KEYS,
    get_additive_amounts,
    group_blocks_by_feed,
)
from floortally.metrics.dimensions import DimensionMatches
from floortally.metrics.entries import (
    BLOCK_KEYS,
    build_block_entries,
    aggregate_to_trips,
)
from floortally.metrics.totals import compute_measures
from floortally.operators.grouping import spread
from floortally.operators.joins import join_null_safe, filter_by_keys, union_all
from floortally.plans.reports import REPORT_SCHEMA, attach_blocks_to_slots
from floortally.sources.loading import Tables
from floortally.sources.schemas import FACTS
from floortally.storage.tables import by_month
from floortally.storage.workspace import materialize
from floortally.streaming.job import LiveJob

AMOUNT_COLUMNS = get_additive_amounts(BLOCKS.values())
AMOUNTS_SCHEMA = (
    "batch_id bigint, block string, provider_abbr string, gamingday date, trips bigint, "
    + ", ".join(f"{amount} {dtype}" for amount, dtype in AMOUNT_COLUMNS.items())
)
CARDED_BLOCKS = group_blocks_by_feed(BLOCKS)["ratings"]
TRIP_AMOUNT_COLUMNS = get_additive_amounts(CARDED_BLOCKS)
OTHER_AMOUNT_COLUMNS = [
    amount for amount in AMOUNT_COLUMNS if amount not in TRIP_AMOUNT_COLUMNS
]
TRIP_KEYS = [*BLOCK_KEYS, "ptnid"]
TRIPS_SCHEMA = (
    "batch_id bigint, block string, provider_abbr string, gamingday date, ptnid bigint"
)


class LiveReport(LiveJob):
    """Maintain one report row per property and day across all days. Dimension tables are static.

    Each micro-batch is aggregated with the same logic as the batch report. Only trips not seen in earlier
    batches are recorded, which makes the trip count additive across batches like the other amounts.
    Affected days are then recomputed from these partial aggregates.
    """

    feeds = FACTS

    def __init__(self, spark: SparkSession, folder: str, dimensions: Tables, **options):
        super().__init__(spark, folder, **options)
        self.result = self.table("report", REPORT_SCHEMA, by_month("gamingday"))
        self._amounts = self.table("amounts", AMOUNTS_SCHEMA, self.by_time("gamingday"))
        self._trips = self.table("trips", TRIPS_SCHEMA, self.by_time("gamingday"))
        self._matches = DimensionMatches(
            dimensions, self.rules, reused=True, hashed=True
        )

    def transform(self, streams: Tables) -> DataFrame:
        """Union the entries of all feeds into one stream with a single checkpoint."""

        def build_feed_entries(feed: str) -> DataFrame:
            blocks = group_blocks_by_feed(BLOCKS)[feed]
            entries_df = build_block_entries(
                streams[feed], blocks, self._matches
            ).filter("gamingday IS NOT NULL")
            return entries_df.select(
                *(TRIP_KEYS if feed == "ratings" else BLOCK_KEYS),
                *get_additive_amounts(blocks),
            )

        return union_all(map(build_feed_entries, FACTS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_column = lit(batch_id).alias("batch_id")
        is_trip = col("block").isin([block.name for block in CARDED_BLOCKS])
        with (
            self.staged(
                batch_df.groupBy(*BLOCK_KEYS).agg(
                    *sum_columns(*OTHER_AMOUNT_COLUMNS),
                    *named_exprs(entries="count(*)"),
                )
            ) as daily_df,
            self.staged(
                self._trips_of(batch_df.filter(is_trip), daily_df.filter(is_trip))
            ) as trips_df,
        ):
            affected_partitions = self._amounts.partitions_of(daily_df)
            existing_trips_df = self._trips.read(affected_partitions).filter(
                f"batch_id < {batch_id}"
            )
            new_trips_df = materialize(
                join_null_safe(
                    trips_df.select(*TRIP_KEYS),
                    filter_by_keys(existing_trips_df, trips_df, TRIP_KEYS),
                    TRIP_KEYS,
                    "left_anti",
                )
            )
            entries_df = union_all(
                [
                    daily_df.filter(~is_trip),
                    trips_df,
                    new_trips_df.withColumn("trips", lit(1)),
                ]
            )
            amounts_df = materialize(
                entries_df.groupBy(batch_id_column, *BLOCK_KEYS).agg(
                    *sum_columns("trips", *AMOUNT_COLUMNS)
                )
            )
        self._trips.append(new_trips_df.select("*", batch_id_column))
        self._amounts.append(amounts_df)
        self.result.upsert(self._report_rows(affected_partitions), PROPERTY_DAY_KEYS)

    def _trips_of(self, entries_df: DataFrame, daily_counts_df: DataFrame) -> DataFrame:
        """Aggregate entries to trips.

        Amounts from other feeds are omitted because trips are high-cardinality and even a null sum uses memory.
        """
        (entry_count,) = daily_counts_df.selectExpr("coalesce(sum(entries), 0)").first()
        return aggregate_to_trips(
            spread(entries_df, TRIP_KEYS, entry_count), CARDED_BLOCKS, self._matches
        ).select(*TRIP_KEYS, *TRIP_AMOUNT_COLUMNS)

    def _report_rows(self, partitions: list[int]) -> DataFrame:
        # Deduplicate first because a retried batch appends identical rows.
        totals_df = (
            self._amounts.read(partitions)
            .distinct()
            .groupBy(*BLOCK_KEYS)
            .agg(*sum_columns("trips", *AMOUNT_COLUMNS))
        )
        return attach_blocks_to_slots(
            compute_measures(totals_df, BLOCKS.values(), self.rules), PROPERTY_DAY_KEYS
        )
