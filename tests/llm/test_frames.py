"""Tests for deduplication by id, scratch tables and shuffle packet routing."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from floortally.llm.frames import materialize_bucketed, deduplicate_by_id, scratch
from floortally.llm.parcels import PACKET_SCHEMA, ShuffleRouter
from floortally.session import session_settings


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "p"),
        (1, "b", "q"),
        (1, None, "z"),
        (2, None, None),
        (None, "c", "y"),
    ]
    deduplicated = deduplicate_by_id(
        spark.createDataFrame(rows, "doc_id long, text string, row string")
    )
    assert sorted(map(tuple, deduplicated.collect())) == [
        (1, "b", "q"),
        (2, None, None),
    ]


def test_scratch_tables_are_deleted_on_exit(spark):
    with scratch(spark) as materialize:
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "buckets", [3, 20], ids=["few buckets", "more than Spark allows"]
)
def test_bucketed_table_is_grouped_without_a_shuffle(spark, buckets):
    with session_settings(spark, {"spark.sql.sources.bucketing.maxBuckets": "5"}):
        counts = (
            materialize_bucketed(spark.range(20), "id", buckets, "numbers")
            .groupBy("id")
            .count()
        )
    assert len(counts.collect()) == 20
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_multi_hop_shuffle_routes_records_to_target_partition(spark):
    router = ShuffleRouter(parts=23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            packets = router.wrap(batch["id"].to_numpy() % 23, [batch["id"].to_numpy()])
            yield packets[: router.fan_out]

    def unpack_partition(packets):
        return pa.table(
            {"part": packets["part"][:1], "ids": [router.unwrap(packets)[0]]}
        )

    packets = spark.range(500, numPartitions=2).mapInArrow(pack_batches, PACKET_SCHEMA)
    actual = (
        router.deliver(packets)
        .applyInArrow(unpack_partition, "part int, ids array<long>")
        .collect()
    )
    assert {part: sorted(ids) for part, ids in actual} == {
        part: list(range(part, 500, 23)) for part in range(23)
    }
