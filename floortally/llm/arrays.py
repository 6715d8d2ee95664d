"""NumPy building blocks for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _GOLDEN_RATIO % 2**64)
    for multiplier in _MIXERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(32)
    return mixed


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of all ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch. The results are in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows of non-negative integers, the first column deciding first.

    NumPy sorts values several times faster than it sorts indices, so the row number rides in the low
    bits of the key. Rows that are too wide for that are sorted in passes, from their last bits on.
    """
    size = len(columns[0])
    index_bits = size.bit_length()
    digits = [np.arange(size, dtype=np.uint64)]
    used = index_bits
    for column in reversed(columns):
        rest = column.astype(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while bits > 64 - used:
            digits[-1] |= rest << np.uint64(used)
            rest >>= np.uint64(64 - used)
            bits, used = bits - (64 - used), index_bits
            digits.append(np.zeros(size, np.uint64))
        rest <<= np.uint64(used)
        digits[-1] |= rest
        used += bits

    order = None
    for digit in digits:
        keys = (
            digit
            if order is None
            else digit.take(order) | np.arange(size, dtype=np.uint64)
        )
        keys.sort()
        keys &= np.uint64((1 << index_bits) - 1)
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column whose rows are the values between neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even pieces of at most about so much ``text``. A longer document stays whole."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(np.diff(get_utf8_buffers(batch["text"])[1]) + 1)
            pieces = -(-ends[-1] // text_bytes)
            starts, _ = find_runs((ends - 1) * pieces // ends[-1])
            yield from (
                batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
            )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Join neighbouring batches until they have so many rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if any(map(len, held)):
        yield pa.concat_batches(held)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Recut batches that are sorted by integer keys so that no group is split, and give each group's rows."""
    unfinished = None
    for batch in filter(len, batches):
        batch = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        starts = find_runs(*(batch[key].to_numpy() for key in keys))[0].tolist()
        unfinished = batch[starts[-1] :]
        if len(starts) > 1:
            yield batch[: starts[-1]], [slice(*group) for group in pairwise(starts)]
    if unfinished is not None:
        yield unfinished, [slice(0, len(unfinished))]


def get_utf8_buffers(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the bounds of its values in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return memoryview(data or b"")[bounds[0] : bounds[-1]], bounds - bounds[0]
