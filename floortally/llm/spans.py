"""Utilities for building word spans and removing them from text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floortally.llm.arrays import (
    split_batches_by_text_size,
    to_list_array,
    concat_ranges,
    get_utf8_buffers,
)
from floortally.llm.frames import select_id_and_text, deduplicate_by_id
from floortally.llm.words import Words
from floortally.operators.joins import broadcast_if_small

# Spans are half-open ranges [start, end) of zero-based word positions within a document.
SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


def build_span_column(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def to_absolute_spans(
    spans: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Convert document-relative spans to start and end positions in the flattened word array."""
    doc_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + doc_offsets for field in spans.flatten().flatten()
    )
    return starts, ends


def join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join texts to a materialized span table, broadcasting it if small enough to avoid shuffling the texts."""
    estimated_size = spans.selectExpr(
        "count(*) + coalesce(sum(size(spans)), 0)"
    ).first()[0]
    return texts.join(
        broadcast_if_small(spans.select("doc_id", "spans"), estimated_size),
        "doc_id",
        how,
    )


def remove_spans(docs: DataFrame, spans: DataFrame, alphabet: bytes) -> DataFrame:
    """Remove disjoint spans, returning ``doc_id``, the remaining ``text``, the original ``n_words`` and ``n_removed``.

    Each span is removed from the start of its first word to the end of its last. All other text is unchanged.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words = Words.of(batch["text"], alphabet)
            starts, ends = to_absolute_spans(batch["spans"], words)
            doc_indices = words.text_of(starts)
            data, offsets = get_utf8_buffers(batch["text"])
            byte_lengths = words.ends[ends - 1] - words.starts[starts]
            removed_positions = concat_ranges(
                words.starts[starts]
                - words.text_starts[doc_indices]
                + offsets[doc_indices],
                byte_lengths,
            )
            output_bytes = np.delete(np.frombuffer(data, np.uint8), removed_positions)
            output_offsets = (
                offsets - np.searchsorted(removed_positions, offsets)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.StringArray.from_buffers(
                        len(batch),
                        pa.py_buffer(output_offsets),
                        pa.py_buffer(output_bytes),
                    ),
                    "n_words": words.counts,
                    "n_removed": np.bincount(
                        doc_indices, ends - starts, len(batch)
                    ).astype(np.int64),
                }
            )

    texts_with_spans = join_spans(
        select_id_and_text(deduplicate_by_id(docs)), spans, "left"
    )
    return texts_with_spans.mapInArrow(
        remove_from_batches, "doc_id long, text string, n_words long, n_removed long"
    )
