"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Only line hashes are sorted, producing a bitmap per document. No text is shuffled until the bitmaps are applied.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, split, when

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import (
    coalesce_batches,
    split_batches_by_text_size,
    changes,
    get_utf8_buffers,
)
from floortally.llm.frames import (
    nest_documents,
    select_id_and_text,
    deduplicate_by_id,
    scratch,
    materialize_table,
    unnest_documents,
)
from floortally.llm.words import WHITE_SPACE
from floortally.operators.joins import broadcast_if_small

ROWS_PER_CHUNK = 1_000_000

_KEY_COLUMNS = ("key_high", "key_low")
_LINE_SCHEMA = "key_high long, key_low long, doc_id long, position int"

_KEPT_LINES_EXPR = """
    flatten(transform(
        transform(sequence(0, int((size(lines) - 1) DIV 64)), word -> coalesce(keep_bitmap[word], -1L)),
        (bits, word) -> filter(slice(lines, 64 * word + 1, 64), (line, bit) -> getbit(bits, bit) = 1)
    ))
"""


def keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    stretch_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and ``keep_bitmap`` for each document with lines to drop.

    Text is split on line feeds; a null or empty text is one empty line. A line's key is the line
    trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least ``min_length`` code points
    and occurs in at least ``min_documents`` documents, its lines are kept only in the document with
    the largest id, including any repeats within it. Keys are compared by a 128-bit hash.

    The bitmap maps ``n`` to a 64-bit word for the lines starting at ``64 n``, least significant bit
    first; a set bit keeps the line. Words with all bits set are omitted to save space.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    with scratch(docs.sparkSession) as store:
        # Materialize the hashes, because range partitioning samples them in a separate pass.
        lines = store(
            select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
                lambda batches: _hash_lines(batches, min_length), _LINE_SCHEMA
            )
        )
        sort_keys = [*_KEY_COLUMNS, desc("doc_id"), "position"]
        sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        candidates = store(
            sorted_lines.mapInArrow(
                lambda batches: (
                    _find_duplicate_lines(chunk, min_documents)
                    for chunk in coalesce_batches(batches, stretch_rows)
                ),
                f"{_LINE_SCHEMA}, settled boolean",
            )
        )
        duplicates = candidates.filter("settled").unionByName(
            _resolve_boundary_keys(candidates.filter("NOT settled"), min_documents)
        )
        return materialize_table(_build_line_bitmaps(duplicates), "keep-bitmaps")


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap. Documents without a bitmap are unchanged, even if their text is null."""
    n_bitmap_words = bitmaps.selectExpr("coalesce(sum(size(keep_bitmap)), 0)").first()[
        0
    ]
    bitmaps = broadcast_if_small(
        bitmaps.select("doc_id", "keep_bitmap"), n_bitmap_words
    )
    joined = nest_documents(deduplicate_by_id(docs)).join(bitmaps, "doc_id", "left")
    with_lines = joined.withColumn(
        "lines", when(col("keep_bitmap").isNotNull(), split("document.text", "\n"))
    )
    return unnest_documents(
        with_lines,
        expr(
            f"IF(keep_bitmap IS NULL, document.text, array_join({_KEPT_LINES_EXPR}, '\\n'))"
        ),
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE.decode())
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        data, offsets = get_utf8_buffers(keys)
        spans = zip(offsets[eligible].tolist(), offsets[eligible + 1].tolist())
        hash_halves = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(data[start:end]) for start, end in spans]),
            "<i8",
        )
        parent_rows = pc.list_parent_indices(lines).to_numpy()[eligible]
        yield pa.record_batch(
            {
                "key_high": hash_halves[::2],
                "key_low": hash_halves[1::2],
                "doc_id": batch["doc_id"].take(parent_rows),
                "position": (eligible - lines.offsets.to_numpy()[parent_rows]).astype(
                    np.int32
                ),
            }
        )


def _find_duplicate_lines(chunk: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the lines to drop from a sorted chunk: those after the first document of each frequent key.

    The first and last keys may continue in other chunks or tasks, which lets hot keys span partitions.
    Only their first ``min_documents`` documents can be unresolved; these are emitted with ``settled`` false.
    """
    high, low, doc_ids = (chunk[name].to_numpy() for name in (*_KEY_COLUMNS, "doc_id"))
    is_new_key = changes(high, low)
    is_new_doc = changes(high, low, doc_ids)
    key_index = np.cumsum(is_new_key) - 1
    doc_index = np.cumsum(is_new_doc) - 1
    rank = doc_index - doc_index[is_new_key][key_index]
    is_frequent = np.bincount(key_index[is_new_doc])[key_index] >= min_documents
    is_unresolved = ((key_index == 0) | (key_index == key_index[-1])) & (
        rank < min_documents
    )
    return chunk.append_column("settled", pa.array(~is_unresolved)).filter(
        is_unresolved | (is_frequent & (rank > 0))
    )


def _resolve_boundary_keys(unresolved: DataFrame, min_documents: int) -> DataFrame:
    key_window = Window.partitionBy(*_KEY_COLUMNS)
    return (
        unresolved.withColumn(
            "rank", dense_rank().over(key_window.orderBy(desc("doc_id")))
        )
        .withColumn("documents", F.max("rank").over(key_window))
        .filter(f"rank > 1 AND documents >= {min_documents}")
        .select(*unresolved.columns)
    )


def _build_line_bitmaps(duplicates: DataFrame) -> DataFrame:
    return (
        duplicates.repartition("doc_id")
        .groupBy("doc_id", expr("int(position DIV 64) AS word"))
        .agg(*named_exprs(bits="~bit_or(shiftleft(1L, position % 64))"))
        .groupBy("doc_id")
        .agg(
            *named_exprs(
                n_dropped="sum(bit_count(~bits))",
                keep_bitmap="map_from_entries(sort_array(collect_list(struct(word, bits))))",
            )
        )
    )
