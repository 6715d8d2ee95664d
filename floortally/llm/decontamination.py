"""Detect benchmark contamination in training text using one FM-index per corpus shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
compared by a 64-bit hash. The corpus is sharded as it is read, which avoids shuffling the text.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import (
    split_batches_by_text_size,
    changes,
    to_list_array,
    merge_spans,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from floortally.llm.fm_index import BitVector, FMIndex
from floortally.llm.frames import (
    collect_as_arrow,
    select_id_and_text,
    deduplicate_by_id,
    scratch,
    materialize_table,
)
from floortally.llm.spans import SPANS_SCHEMA, remove_spans, build_span_column
from floortally.llm.words import LETTERS_AND_DIGITS, encode_words
from floortally.operators.joins import union_all

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_INDEX_ARRAYS = (
    "doc_ids",
    "n_words",
    "vocabulary",
    "wavelet_tree",
    "sampled_rows",
    "sampled_positions",
)

_MERGED_SPANS = """
    zip_with(
        filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
        filter(ends, (stop, i) -> i = size(ends) - 1 OR get(starts, i + 1) > stop),
        (start, stop) -> named_struct('start', start, 'end', stop)
    ) AS spans
"""


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an index with one row of binary arrays per shard of whole documents.

    Save the result to check future benchmarks without rereading the text.
    """
    schema = ", ".join(f"{name} binary" for name in _INDEX_ARRAYS)
    return select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
        partial(_index_shards, shard_bytes=shard_bytes), schema
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, merged ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark`` has columns ``item_id`` and ``text``. The search phrases are each item's word n-grams
    of length ``window``, or the whole item if it is shorter; items with null text or no words have none.
    A word counts as a hit if it falls inside a phrase match, and a document is contaminated if at least
    one in ``words_per_hit`` words is a hit. ``item_ids`` holds the distinct matched ids as sorted strings.
    Rows with the same item id count as one item. Items with a null id produce hits but are not listed.

    The benchmark is broadcast in blocks of about ``block_bytes``, one at a time. With a single block,
    each shard is indexed and searched in the same task; with multiple blocks, the index is materialized.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        return _search_shards(
            select_id_and_text(deduplicate_by_id(docs)),
            _index_shards,
            blocks,
            window,
            words_per_hit,
        )
    with scratch(docs.sparkSession) as materialize:
        return _search_shards(
            materialize(build_index(docs)), iter, blocks, window, words_per_hit
        )


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """Like ``find_contamination``, but search the output of ``build_index`` instead of the documents."""
    return _search_shards(
        index,
        iter,
        _split_benchmark(benchmark, BENCHMARK_BLOCK_BYTES),
        window,
        words_per_hit,
    )


def remove_contamination(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched spans and return ``doc_id``, the cleaned ``text``, the original ``n_words`` and ``n_removed``."""
    return remove_spans(docs, findings.filter("n_hit > 0"), LETTERS_AND_DIGITS)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    n_blocks = math.ceil(
        items.selectExpr("coalesce(sum(octet_length(text)), 1)").first()[0]
        / block_bytes
    )
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    ]


def _search_shards(
    df: DataFrame,
    index_fn: Callable,
    blocks: list[DataFrame],
    window: int,
    words_per_hit: int,
) -> DataFrame:
    """Search every shard once per benchmark block. ``index_fn`` converts a task's batches to indexed shards."""

    def search_partition(
        batches: Iterator[pa.RecordBatch], phrases: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        for batch in index_fn(batches):
            for shard in zip(*batch.select(_INDEX_ARRAYS).columns):
                yield _search_shard(
                    [np.frombuffer(array.as_py(), np.int64) for array in shard],
                    phrases.value,
                )

    hits = []
    schema = f"doc_id long, n_words long, {SPANS_SCHEMA}, item_ids array<string>"
    with scratch(df.sparkSession) as materialize:
        for block in blocks:
            phrases = df.sparkSession.sparkContext.broadcast(
                _extract_phrases(collect_as_arrow(block), window)
            )
            hits.append(
                materialize(
                    df.mapInArrow(partial(search_partition, phrases=phrases), schema)
                )
            )
            phrases.unpersist()
        return materialize_table(
            _aggregate_hits(union_all(hits), words_per_hit), "contamination"
        )


def _aggregate_hits(hits: DataFrame, words_per_hit: int) -> DataFrame:
    agg_exprs = named_exprs(
        starts="sort_array(flatten(collect_list(spans.start)))",
        ends="sort_array(flatten(collect_list(spans.end)))",
        item_ids="sort_array(array_distinct(array_compact(flatten(collect_list(item_ids)))))",
    )
    return (
        hits.groupBy("doc_id", "n_words")
        .agg(*agg_exprs)
        .selectExpr("doc_id", "n_words", _MERGED_SPANS, "item_ids")
        .withColumn(
            "n_hit",
            expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withColumn(
            "contaminated", expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
    )


def _index_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    return map(_index_shard, split_batches_by_text_size(batches, shard_bytes))


def _index_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    codes, vocabulary, n_words = encode_words(shard, LETTERS_AND_DIGITS)
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    index = FMIndex.of(
        np.insert(codes + len(shard), np.cumsum(n_words), np.arange(len(shard)))
    )
    wavelet_tree = np.concatenate([level.words for level in index.levels])
    arrays = (
        shard["doc_id"].to_numpy(),
        n_words,
        vocabulary,
        wavelet_tree,
        index.sampled.words,
        index.positions,
    )
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in zip(_INDEX_ARRAYS, arrays)}
    )


def _extract_phrases(items: pa.Table, window: int) -> dict[str, np.ndarray]:
    texts = pa.record_batch({"text": items["text"].combine_chunks()})
    codes, vocabulary, n_words = encode_words(texts, LETTERS_AND_DIGITS)
    lengths = np.minimum(n_words, window)
    phrases_per_item = np.where(n_words > 0, n_words - lengths + 1, 0)
    return {
        "codes": codes,
        "vocabulary": vocabulary,
        "starts": concat_ranges(np.cumsum(n_words) - n_words, phrases_per_item),
        "lengths": np.repeat(lengths, phrases_per_item),
        "items": np.repeat(np.arange(len(items)), phrases_per_item),
        "item_ids": items["item_id"].to_numpy(),
    }


def _search_shard(
    arrays: list[np.ndarray], phrases: dict[str, np.ndarray]
) -> pa.RecordBatch:
    doc_ids, n_words, vocabulary, wavelet_tree, sampled_rows, sampled_positions = arrays
    doc_starts = np.append(0, np.cumsum(n_words + 1))
    levels = [
        BitVector(words)
        for words in wavelet_tree.view(np.uint64).reshape(-1, len(sampled_rows))
    ]
    index = FMIndex(
        doc_starts[-1],
        levels,
        BitVector(sampled_rows.view(np.uint64)),
        sampled_positions,
    )

    code_to_symbol = (
        pc.add(pc.index_in(phrases["vocabulary"], pa.array(vocabulary)), len(doc_ids))
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        code_to_symbol[phrases["codes"]], phrases["starts"], phrases["lengths"]
    )

    # Deduplicate phrases shared by several items so that each is located only once.
    matched = np.flatnonzero(counts)
    matched = matched[stable_argsort(first_rows[matched], phrases["lengths"][matched])]
    matched = matched[
        changes(
            first_rows[matched], phrases["lengths"][matched], phrases["items"][matched]
        )
    ]
    item_offsets, item_counts = find_runs(
        first_rows[matched], phrases["lengths"][matched]
    )
    distinct_phrases = matched[item_offsets]
    phrase_indices = np.repeat(
        np.arange(len(distinct_phrases)), counts[distinct_phrases]
    )
    positions = index.locate(
        concat_ranges(first_rows[distinct_phrases], counts[distinct_phrases])
    )

    starts, ends = merge_spans(
        positions, positions + phrases["lengths"][distinct_phrases][phrase_indices]
    )
    span_bounds = np.searchsorted(starts, doc_starts)
    doc_offsets = np.repeat(doc_starts[:-1], np.diff(span_bounds))

    doc_indices, phrase_indices = _distinct_pairs(
        np.searchsorted(doc_starts, positions, side="right") - 1, phrase_indices
    )
    item_indices = phrases["items"][
        matched[
            concat_ranges(item_offsets[phrase_indices], item_counts[phrase_indices])
        ]
    ]
    doc_indices, item_indices = _distinct_pairs(
        np.repeat(doc_indices, item_counts[phrase_indices]), item_indices
    )
    item_ids = pa.array(phrases["item_ids"][item_indices], pa.string())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": n_words,
            "spans": build_span_column(
                span_bounds, starts - doc_offsets, ends - doc_offsets
            ),
            "item_ids": to_list_array(
                np.searchsorted(doc_indices, np.arange(len(doc_ids) + 1)), item_ids
            ),
        }
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = stable_argsort(left, right)
    order = order[changes(left[order], right[order])]
    return left[order], right[order]
