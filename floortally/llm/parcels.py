"""Shuffle per-word corpus records as compressed packets.

As individual Spark rows, these records would be several times larger than the text. Instead, each task
packs its records for a target partition into one compressed packet, and Spark shuffles and groups the packets.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, spark_partition_id

from floortally.llm.arrays import find_runs, stable_argsort

Columns = Sequence[np.ndarray]

PACKET_SCHEMA = "part int, parcel binary"
RECORDS_PER_PARTITION = 1_000_000

# Per-column header: length, subtracted base value, bytes per entry, and whether it is delta-encoded.
_HEADER_FORMAT = "<IqB?"


def pack_columns(columns: Columns) -> bytes:
    """Compress integer columns. Each byte plane is compressed separately because the high bytes are mostly 0."""
    headers = []
    body = []
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    for column in columns:
        values = column.astype(np.int64, copy=False)
        base = values.min() if len(values) else 0
        is_sorted = bool((values[1:] >= values[:-1]).all())
        offsets = (np.diff(values, prepend=base) if is_sorted else values - base).view(
            "<u8"
        )
        byte_width = (int(offsets.max(initial=0)).bit_length() + 7) // 8
        headers.append(
            struct.pack(_HEADER_FORMAT, len(values), base, byte_width, is_sorted)
        )
        for byte in range(byte_width):
            body.append(compressor.compress(offsets.view(np.uint8)[byte::8].copy()))
            body.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes([len(headers)]), *headers, *body, compressor.flush()])


def unpack_columns(*packets: pa.Scalar) -> list[np.ndarray]:
    """Decompress one or more packets and concatenate their columns as int64 arrays."""
    parsed_packets = []
    for packet in packets:
        data = memoryview(packet.as_buffer())
        body_start = 1 + data[0] * struct.calcsize(_HEADER_FORMAT)
        parsed_packets.append(
            (
                list(struct.iter_unpack(_HEADER_FORMAT, data[1:body_start])),
                data[body_start:],
            )
        )
    lengths = np.array(
        [[header[0] for header in headers] for headers, _ in parsed_packets]
    )
    columns = [np.zeros(total, "<i8") for total in lengths.sum(axis=0)]
    decompressor = zstandard.ZstdDecompressor()
    for (headers, body), ends in zip(parsed_packets, lengths.cumsum(axis=0).tolist()):
        planes = np.frombuffer(decompressor.decompressobj().decompress(body), np.uint8)
        for column, end, (length, base, byte_width, is_sorted) in zip(
            columns, ends, headers
        ):
            values = column[end - length : end]
            for byte in range(byte_width):
                values.view(np.uint8)[byte::8], planes = (
                    planes[:length],
                    planes[length:],
                )
            if is_sorted:
                np.cumsum(values, out=values)
            values += base
    return columns


def coalesce_chunks(
    chunks: Iterable[Columns], min_records: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks into batches of at least ``min_records``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= min_records:
            merged, buffer, n_buffered = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield merged
    if n_buffered:
        yield [np.concatenate(column) for column in zip(*buffer)]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to ``parts`` logical partitions, each small enough for one task.

    A task builds at most ``fan_out`` packets at a time, so they stay large enough to compress well.
    With more partitions than that, each packet targets a partition range and is split in later shuffle stages.
    """

    parts: int
    fan_out: int = 512

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(self.parts)
            >> np.uint64(32)
        ).view(np.int64)

    def wrap(self, partition_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Pack records into ``PACKET_SCHEMA`` rows by target partition. Runs on executors."""
        return _build_packets(partition_ids, columns, self._strides()[0])

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets and group them by target partition."""
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            # Salt by source partition id so that a retried task routes every record the same way.
            salted = packets.withColumn(
                "lane", spark_partition_id() % stride
            ).repartition("part", "lane")
            packets = salted.sortWithinPartitions("part").mapInArrow(
                partial(_repartition_packets, stride=next_stride), PACKET_SCHEMA
            )
        return packets.select("part", "parcel").groupBy("part")

    @staticmethod
    def unwrap(packets: pa.Table) -> list[np.ndarray]:
        """Unpack the records of one shuffled partition. Runs on executors."""
        return unpack_columns(*packets["parcel"])[1:]

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.parts:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def group_pages_by_partition(pages: DataFrame, replication_factor: int) -> GroupedData:
    """Replicate each table page to ``replication_factor`` router partitions and group by ``part``."""
    if replication_factor > 1:
        pages = pages.withColumn(
            "part",
            expr(
                f"explode(sequence(part * {replication_factor}, (part + 1) * {replication_factor} - 1))"
            ),
        )
    return pages.groupBy("part")


def _build_packets(
    partition_ids: np.ndarray, columns: Columns, stride: int
) -> pa.RecordBatch:
    columns, range_ids = [partition_ids, *columns], partition_ids // stride
    if (range_ids[1:] < range_ids[:-1]).any():
        sort_order = stable_argsort(range_ids)
        columns, range_ids = [
            column.take(sort_order) for column in columns
        ], range_ids.take(sort_order)
    starts, lengths = find_runs(range_ids)
    packets = [
        pack_columns([column[start:end] for column in columns])
        for start, end in zip(starts, starts + lengths)
    ]
    return pa.record_batch(
        {
            "part": range_ids[starts].astype(np.int32),
            "parcel": pa.array(packets, pa.binary()),
        }
    )


def _repartition_packets(
    batches: Iterator[pa.RecordBatch], stride: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), batch["parcel"])
    )
    for _, range_rows in groupby(rows, key=lambda row: row[0]):
        for partition_ids, *columns in coalesce_chunks(
            (unpack_columns(packet) for _, packet in range_rows), RECORDS_PER_PARTITION
        ):
            yield _build_packets(partition_ids, columns, stride)
