"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Recompression assigns each window a core of high-level symbols, shared by many neighbouring windows.
A window can only be a duplicate if its core is, so only those candidate windows are compared individually.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floortally.llm.arrays import (
    split_batches_by_text_size,
    changes,
    merge_spans,
    mix,
    concat_ranges,
    stable_argsort,
)
from floortally.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    choose_partition_count,
    scratch,
    materialize_table,
)
from floortally.llm.parcels import (
    PACKET_SCHEMA,
    RECORDS_PER_PARTITION,
    Columns,
    ShuffleRouter,
    coalesce_chunks,
)
from floortally.llm.recompression import compute_window_cores
from floortally.llm.spans import (
    SPANS_SCHEMA,
    remove_spans,
    to_absolute_spans,
    build_span_column,
    join_spans,
)
from floortally.llm.words import VERBATIM, Words, hash_spans

_POSITION_BITS = 32


def repeated_spans(
    docs: DataFrame,
    window: int = 35,
    records_per_partition: int = RECORDS_PER_PARTITION,
) -> DataFrame:
    """Return ``doc_id`` and the merged word ``spans`` for each document that contains a repeated window.

    Text is split on ASCII whitespace without normalization. A window is ``window`` consecutive words of one
    document. It is repeated if the same words start at any other position, including overlapping ones in the
    same document. All occurrences are reported, including the first. Null, empty and short texts have no
    windows. There are no false negatives, and matches are verified by a 128-bit hash of the whole window.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    texts = select_id_and_text(deduplicate_by_id(docs))
    # Natural-language text has fewer than two cores per `window` bytes.
    estimated_cores = (
        2 * texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0] / window
    )
    with scratch(spark) as materialize:
        router = ShuffleRouter(
            choose_partition_count(spark, estimated_cores, records_per_partition)
        )
        candidate_spans = materialize(
            _find_duplicate_spans(
                texts, lambda batch: _fingerprint_cores(batch, window), router
            )
        )
        n_windows = (
            candidate_spans.selectExpr("inline(spans)")
            .selectExpr("coalesce(sum(end - start), 0)")
            .first()[0]
        )
        router = ShuffleRouter(
            choose_partition_count(spark, n_windows, records_per_partition)
        )
        candidate_texts = join_spans(texts, candidate_spans, "inner")
        verified_spans = _find_duplicate_spans(
            candidate_texts, lambda batch: _fingerprint_windows(batch, window), router
        )
        return materialize_table(verified_spans, "repeated-spans")


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove all ``repeated_spans``, returning ``doc_id``, ``text``, the original ``n_words`` and ``n_removed``.

    Duplicates are detected on the input only, so words that become adjacent after a removal are not rechecked.
    """
    return remove_spans(docs, repeated_spans(docs, window), VERBATIM)


def _fingerprint_cores(batch: pa.RecordBatch, window: int) -> Columns:
    """Return one fingerprint record per core, spanning the start positions of its windows."""
    words = Words.of(batch["text"], VERBATIM)
    cores = compute_window_cores(
        words.hashes(),
        words.window_starts(window),
        window,
        min_words=max(window // 4, 1),
    )
    order = stable_argsort(cores.first)
    return _build_fingerprint_records(
        batch, words, cores.first[order], cores.count[order], cores.name[order]
    )


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Return one fingerprint record per window that starts in a candidate span, covering the window's words."""
    words = Words.of(batch["text"], VERBATIM)
    span_starts, span_ends = to_absolute_spans(batch["spans"], words)
    starts = concat_ranges(span_starts, span_ends - span_starts)
    hashes = words.hashes()
    fingerprints = (
        hash_spans(mix(hashes, seed), starts, starts + window, seed) for seed in (1, 2)
    )
    return _build_fingerprint_records(
        batch, words, starts, np.full(len(starts), window), *fingerprints
    )


def _build_fingerprint_records(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    *fingerprints: np.ndarray,
) -> Columns:
    doc_indices = words.text_of(starts)
    return (
        batch["doc_id"].to_numpy()[doc_indices],
        starts - words.bounds[doc_indices],
        lengths,
        *fingerprints,
    )


def _find_duplicate_spans(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Columns],
    router: ShuffleRouter,
) -> DataFrame:
    """Find the spans whose fingerprint occurs more than once, and merge them per document."""

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, lengths, *fingerprints in coalesce_chunks(
            map(fingerprint_fn, split_batches_by_text_size(batches)),
            RECORDS_PER_PARTITION,
        ):
            # Local repeats are known duplicates. Route one by fingerprint so records from other chunks can match it.
            # Route the rest by position, with the fingerprint zeroed, so a frequent passage causes no partition skew.
            is_duplicate, seen_before = _flag_duplicates(fingerprints)
            partition_ids = router.part_of(
                np.where(
                    seen_before,
                    mix(mix(doc_ids) + (starts >> 10).view(np.uint64)),
                    fingerprints[0],
                )
            )
            yield router.wrap(
                partition_ids,
                [
                    doc_ids,
                    starts,
                    lengths,
                    is_duplicate,
                    *(column * ~seen_before for column in fingerprints),
                ],
            )

    def select_duplicates(packets: pa.Table) -> pa.Table:
        doc_ids, starts, lengths, is_local_duplicate, *fingerprints = router.unwrap(
            packets
        )
        duplicate_rows = np.flatnonzero(
            _flag_duplicates(fingerprints)[0] | is_local_duplicate
        )
        duplicates = [
            column.take(duplicate_rows) for column in (doc_ids, starts, lengths)
        ]
        return pa.table(router.wrap(router.part_of(mix(duplicates[0])), duplicates))

    def merge_document_spans(packets: pa.Table) -> pa.Table:
        doc_ids, starts, lengths = router.unwrap(packets)
        encoded_ids = pa.array(doc_ids).dictionary_encode()
        starts += encoded_ids.indices.to_numpy().astype(np.int64) << _POSITION_BITS
        starts, ends = merge_spans(starts, starts + lengths)
        offsets = np.searchsorted(
            starts >> _POSITION_BITS, np.arange(len(encoded_ids.dictionary) + 1)
        )
        position_mask = (1 << _POSITION_BITS) - 1
        return pa.table(
            {
                "doc_id": encoded_ids.dictionary,
                "spans": build_span_column(
                    offsets, starts & position_mask, ends & position_mask
                ),
            }
        )

    # A record's routing depends on the other records in its chunk, so sort to keep task retries deterministic.
    fingerprint_packets = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_fingerprints, PACKET_SCHEMA
    )
    duplicate_packets = router.deliver(fingerprint_packets).applyInArrow(
        select_duplicates, PACKET_SCHEMA
    )
    return router.deliver(duplicate_packets).applyInArrow(
        merge_document_spans, f"doc_id long, {SPANS_SCHEMA}"
    )


def _flag_duplicates(fingerprints: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: rows whose fingerprint is duplicated, and rows whose fingerprint occurs in an earlier row."""
    fingerprints = [column.view(np.uint64) for column in fingerprints]
    rows = np.arange(len(fingerprints[0]))
    # A cheap sort on the leading bits eliminates most unique fingerprints. Only the rest are sorted on the full key.
    for sort_key in ([fingerprints[0] >> np.uint64(28)], fingerprints):
        rows = rows.take(stable_argsort(*(column.take(rows) for column in sort_key)))
        is_run_start = changes(*(column.take(rows) for column in sort_key))
        rows, repeat_rows = rows.compress(
            ~(is_run_start & np.roll(is_run_start, -1))
        ), rows.compress(~is_run_start)
    is_duplicate, seen_before = np.zeros((2, len(fingerprints[0])), bool)
    is_duplicate[rows] = seen_before[repeat_rows] = True
    return is_duplicate, seen_before
