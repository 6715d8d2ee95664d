"""Learn word vectors by random indexing and pool them into one feature vector per document.

Each word has a fixed sparse index vector, and its context vector is the sum of its neighbours' index
vectors over the corpus. Words are hashed into a fixed number of slots, so the table size is independent
of the corpus. Each word shape (character classes and length) also has a slot and a vector, which
serves as a fallback for rare and out-of-vocabulary words.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from floortally.llm.arrays import (
    split_batches_by_text_size,
    changes,
    to_list_array,
    mix,
    find_runs,
)
from floortally.llm.frames import collect_as_arrow, select_id_and_text
from floortally.llm.words import VERBATIM, Words

DIMENSIONS = 32
WORD_SLOTS = 1 << 15

# Byte-level character classes. Unlisted bytes fall into an additional symbol class.
_CHAR_CLASSES = [
    chars.encode()
    for chars in (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:?'\"()",
    )
]
_CHAR_CLASSES.append(bytes(range(128, 256)))
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)
_LENGTH_TO_BUCKET = np.digitize(np.arange(26), [2, 4, 7, 12, 25])
_WORD_SHAPE_DIMS = (len(_CHAR_CLASSES) + 1,) * 3 + (_LENGTH_TO_BUCKET.max() + 1,)

NUM_SLOTS = WORD_SLOTS + int(np.prod(_WORD_SHAPE_DIMS))
NUM_FEATURES = 2 * (DIMENSIONS + 2) + 3

# An index vector is +1 in one dimension and -1 in another.
_POSITIVE_INDICES = (mix(np.arange(NUM_SLOTS), 1) % np.uint64(DIMENSIONS)).astype(
    np.uint8
)
_NEGATIVE_INDICES = (
    (_POSITIVE_INDICES + 1 + mix(np.arange(NUM_SLOTS), 2) % np.uint64(DIMENSIONS - 1))
    % DIMENSIONS
).astype(np.uint8)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a vector per slot: its index vector plus its normalized context vector, centred on the corpus average."""
    elementwise_sum = array(
        *(F.sum(col("context")[dimension]) for dimension in range(DIMENSIONS))
    )
    partial_sums = select_id_and_text(docs).mapInArrow(
        _sum_context_vectors, "slot long, context array<long>"
    )
    slot_sums = collect_as_arrow(
        partial_sums.groupBy("slot").agg(elementwise_sum.alias("context"))
    )

    contexts = np.zeros((NUM_SLOTS, DIMENSIONS))
    slots = slot_sums["slot"].to_numpy()
    contexts[slots] = (
        slot_sums["context"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    has_context = contexts.any(axis=1)
    contexts[has_context] = _clip_to_unit_norm(
        contexts[has_context]
    ) - _clip_to_unit_norm(contexts.sum(axis=0, keepdims=True))
    contexts[np.arange(NUM_SLOTS), _POSITIVE_INDICES] += 0.5**0.5
    contexts[np.arange(NUM_SLOTS), _NEGATIVE_INDICES] -= 0.5**0.5
    return contexts.astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute ``NUM_FEATURES`` features per text. Texts with no words get all zeros.

    Words and word shapes each contribute a mean vector, its norm and the ratio of distinct slots. Mean pooling
    ignores order, so the rates of adjacent duplicate words and repeated trigrams are added, then log word count.
    """
    words = Words.of(texts, VERBATIM)
    hashes = words.hashes()
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    doc_lengths = np.maximum(words.counts, 1)
    features = []
    for slots in _assign_slots(words, hashes):
        doc_slot_keys = np.sort(doc_indices * NUM_SLOTS + slots)
        starts, counts = find_runs(doc_slot_keys)
        distinct_slots, weights = doc_slot_keys[starts] % NUM_SLOTS, counts.astype(
            np.float32
        )
        doc_offsets = np.searchsorted(starts, words.bounds)
        sums = [
            weights[start:end] @ vectors.take(distinct_slots[start:end], axis=0)
            for start, end in pairwise(doc_offsets)
        ]
        means = np.array(sums) / doc_lengths[:, None]
        features += [
            means,
            np.linalg.norm(means, axis=1),
            np.diff(doc_offsets) / doc_lengths,
        ]

    adjacent_duplicates = np.bincount(
        doc_indices[~changes(doc_indices, hashes)], minlength=len(texts)
    )
    trigrams = mix(
        hashes[:-2] * np.uint64(9) + hashes[1:-1] * np.uint64(3) + hashes[2:]
    ) >> np.uint64(24)
    trigrams = np.sort(
        (doc_indices[2:] << 40 | trigrams.view(np.int64)).compress(
            doc_indices[2:] == doc_indices[:-2]
        )
    )
    repeated_trigrams = np.bincount(
        trigrams.compress(~changes(trigrams)) >> 40, minlength=len(texts)
    )
    return np.column_stack(
        [
            *features,
            adjacent_duplicates / doc_lengths,
            repeated_trigrams / doc_lengths,
            np.log1p(words.counts),
        ]
    )


def _assign_slots(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot and the word-shape slot of each word."""
    shape_ids = _LENGTH_TO_BUCKET.take(words.ends - words.starts, mode="clip")
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) >> 1,
        words.ends - 1,
    ):
        shape_ids = shape_ids * _WORD_SHAPE_DIMS[0] + _BYTE_TO_CHAR_CLASS.take(
            words.data.take(byte_offsets)
        )
    return hashes.view(np.int64) & (WORD_SLOTS - 1), WORD_SLOTS + shape_ids


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((NUM_SLOTS, DIMENSIONS), np.int64)
    for batch in split_batches_by_text_size(batches):
        words = Words.of(batch["text"], VERBATIM)
        bigram_starts = words.window_starts(2)
        for slots in _assign_slots(words, words.hashes()):
            left = slots.take(bigram_starts)
            right = slots.take(bigram_starts + 1)
            for row_offsets, neighbour_slots in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                np.add.at(
                    sums.ravel(),
                    row_offsets + _POSITIVE_INDICES.take(neighbour_slots),
                    1,
                )
                np.add.at(
                    sums.ravel(),
                    row_offsets + _NEGATIVE_INDICES.take(neighbour_slots),
                    -1,
                )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "slot": nonzero_slots,
            "context": to_list_array(
                np.arange(len(nonzero_slots) + 1) * DIMENSIONS,
                sums[nonzero_slots].ravel(),
            ),
        }
    )


def _clip_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
