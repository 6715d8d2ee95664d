"""Encode a corpus as blocks of word ids using a hash-partitioned vocabulary.

Words are split on ASCII whitespace, lower-cased (A-Z only) and identified by a 64-bit hash.
Frequent words get small ids, which makes n-grams cheap to shuffle and store.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from floortally.llm.arrays import (
    split_batches_by_text_size,
    mix,
    find_runs,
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
    ShuffleRouter,
    group_pages_by_partition,
    pack_columns,
    unpack_columns,
)
from floortally.llm.words import LOWER_CASED, encode_words

START, END, UNKNOWN, FIRST_WORD = range(4)
BLOCK_BYTES = 6 << 20

_BLOCK_SCHEMA = """block long, documents binary, codes binary, words binary,
    n_distinct long, n_tokens long, train_tokens long, train_documents long"""


@dataclass(frozen=True)
class Vocabulary:
    """Sorted training word hashes with their ids and counts, one page per partition. Document ends count as tokens."""

    pages: DataFrame
    parts: int
    n_words: int
    train_tokens: int
    train_documents: int


@dataclass(frozen=True)
class Corpus:
    """Encoded documents in blocks of about a million words. Use ``read_blocks`` to deserialize them in a task."""

    blocks: DataFrame
    vocabulary: Vocabulary
    n_tokens: int
    has_own_vocabulary: bool


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded block of documents.

    Each document has a serial number, id, word count and training flag. Each word has a block-local
    code, and each code maps to a vocabulary id and a training count.
    """

    serials: np.ndarray
    doc_ids: np.ndarray
    n_words: np.ndarray
    training: np.ndarray
    codes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for documents, codes, vocab_entries in zip(
            batch["documents"], batch["codes"], batch["meanings"]
        ):
            yield Block(
                *unpack_columns(documents),
                *unpack_columns(codes),
                *unpack_columns(vocab_entries),
            )


def encode(
    docs: DataFrame,
    training: Column | None = None,
    vocabulary: Vocabulary | None = None,
) -> Corpus:
    """Encode all documents, flagging those where ``training`` is true (by default, all) as the training set.

    The vocabulary is built from the training set unless one is given. Out-of-vocabulary words map to ``UNKNOWN``.
    """
    spark = docs.sparkSession
    has_own_vocabulary = vocabulary is None
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = select_id_and_text(
        deduplicate_by_id(docs),
        is_training.alias("training"),
        monotonically_increasing_id().alias("serial"),
    )
    with scratch(spark) as materialize:
        # Materialize the blocks so their serial numbers and contents stay stable across task retries.
        blocks = materialize(
            texts.mapInArrow(
                lambda batches: map(
                    _encode_block, split_batches_by_text_size(batches, BLOCK_BYTES)
                ),
                _BLOCK_SCHEMA,
            )
        )
        count_columns = ("n_distinct", "n_tokens", "train_tokens", "train_documents")
        n_distinct, n_tokens, *training_totals = blocks.selectExpr(
            *(f"nvl(sum({name}), 0)" for name in count_columns)
        ).first()
        router = ShuffleRouter(
            choose_partition_count(spark, n_distinct, RECORDS_PER_PARTITION)
        )
        if has_own_vocabulary:
            pages = materialize_table(_count_words(blocks, router), "vocabulary")
            n_words = pages.selectExpr("nvl(sum(n_words), 0)").first()[0]
            vocabulary = Vocabulary(pages, router.parts, n_words, *training_totals)
        encoded = blocks.select("block", "documents", "codes").join(
            _look_up_block_words(blocks, vocabulary, router), "block"
        )
        return Corpus(
            materialize_table(encoded, "encoded-corpus"),
            vocabulary,
            n_tokens,
            has_own_vocabulary,
        )


def score_unigram_baseline(corpus: Corpus, smoothing: float = 0.1) -> DataFrame:
    """Compute each document's log10 probability under a unigram model with additive ``smoothing``.

    Returns ``serial``, ``doc_id``, ``training``, ``n_tokens``, ``n_known`` and ``base_score``. The end
    of a document counts as a token, and all unknown words share one additional vocabulary entry.
    """
    vocabulary = corpus.vocabulary
    n_end_tokens = vocabulary.train_documents
    smoothed_total = vocabulary.train_tokens + smoothing * (
        vocabulary.n_words + (n_end_tokens > 0) + 1
    )
    end_score = np.log10((n_end_tokens + smoothing) / smoothed_total)

    def score_block(block: Block) -> pa.RecordBatch:
        doc_indices = np.repeat(np.arange(len(block.n_words)), block.n_words)

        def sum_by_document(values_by_code: np.ndarray) -> np.ndarray:
            return np.bincount(
                doc_indices, values_by_code.take(block.codes), len(block.n_words)
            )

        return pa.record_batch(
            {
                "serial": block.serials,
                "doc_id": block.doc_ids,
                "training": block.training > 0,
                "n_tokens": block.n_words + 1,
                "n_known": sum_by_document(block.counts > 0).astype(np.int64)
                + (n_end_tokens > 0),
                "base_score": sum_by_document(
                    np.log10((block.counts + smoothing) / smoothed_total)
                )
                + end_score,
            }
        )

    return corpus.blocks.mapInArrow(
        lambda batches: map(score_block, read_blocks(batches)),
        "serial long, doc_id long, training boolean, n_tokens long, n_known long, base_score double",
    )


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    codes, hashes, n_words = encode_words(batch, LOWER_CASED)
    serials = batch["serial"].to_numpy()
    training = batch["training"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        codes.compress(np.repeat(training, n_words)), minlength=len(hashes)
    )
    frequency_order = stable_argsort(counts.max(initial=0) - counts)
    row = {
        "block": serials[0],
        "documents": pack_columns(
            [serials, batch["doc_id"].to_numpy(), n_words, training]
        ),
        "codes": pack_columns([_ranks_from_order(frequency_order).take(codes)]),
        "words": pack_columns([hashes[frequency_order], counts[frequency_order]]),
        "n_distinct": len(hashes),
        "n_tokens": len(codes) + len(batch),
        "train_tokens": counts.sum() + training.sum(),
        "train_documents": training.sum(),
    }
    return pa.RecordBatch.from_pylist([row])


def _count_words(blocks: DataFrame, router: ShuffleRouter) -> DataFrame:
    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in (
            unpack_columns(words) for batch in batches for words in batch["words"]
        ):
            hashes = hashes[counts > 0]
            counts = counts[counts > 0]
            yield router.wrap(router.part_of(hashes), [hashes, counts])

    def build_page(packets: pa.Table) -> pa.Table:
        hashes, counts = router.unwrap(packets)
        order = np.argsort(hashes)
        partition_id = packets["part"][0].as_py()
        starts, _ = find_runs(hashes[order])
        totals = np.add.reduceat(counts[order], starts)
        ids = (
            FIRST_WORD
            + partition_id
            + router.parts * _ranks_from_order(stable_argsort(totals.max() - totals))
        )
        page = pack_columns([hashes[order[starts]], ids, totals])
        return pa.table(
            {"part": packets["part"][:1], "page": [page], "n_words": [len(starts)]}
        )

    packets = blocks.select("words").mapInArrow(emit_counts, PACKET_SCHEMA)
    return router.deliver(packets).applyInArrow(
        build_page, "part int, page binary, n_words long"
    )


def _look_up_block_words(
    blocks: DataFrame, vocabulary: Vocabulary, response_router: ShuffleRouter
) -> DataFrame:
    """Look up the vocabulary id and count of each distinct word, with one request per word per ``block``."""
    # Replicate the vocabulary pages if this corpus is larger than the one the vocabulary was built from.
    page_router = ShuffleRouter(vocabulary.parts)
    n_replicas = -(-response_router.parts // vocabulary.parts)
    request_router = ShuffleRouter(page_router.parts * n_replicas)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, words in (
            row
            for batch in batches
            for row in zip(batch["block"].to_numpy(), batch["words"])
        ):
            # Append a dummy request so that a block with no words still gets a response.
            hashes = np.append(unpack_columns(words)[0], block_id)
            block_ids = np.full(len(hashes), block_id)
            partition_ids = page_router.part_of(hashes) * n_replicas + ShuffleRouter(
                n_replicas
            ).part_of(mix(block_ids[:1]))
            yield request_router.wrap(
                partition_ids, [block_ids, np.arange(len(hashes)), hashes]
            )

    def resolve_requests(packets: pa.Table, page: pa.Table) -> pa.Table:
        if not len(packets):
            return packets
        block_ids, codes, hashes = request_router.unwrap(packets)
        ids = np.full(len(hashes), UNKNOWN)
        counts = np.zeros(len(hashes), np.int64)
        if len(page):
            vocab_hashes, vocab_ids, vocab_counts = unpack_columns(page["page"][0])
            rows = np.searchsorted(vocab_hashes[:-1], hashes)
            matched = np.flatnonzero(vocab_hashes[rows] == hashes)
            ids[matched], counts[matched] = (
                vocab_ids[rows[matched]],
                vocab_counts[rows[matched]],
            )
        return pa.table(
            response_router.wrap(
                response_router.part_of(mix(block_ids)), [block_ids, codes, ids, counts]
            )
        )

    def group_responses_by_block(packets: pa.Table) -> pa.Table:
        block_ids, codes, ids, counts = response_router.unwrap(packets)
        order = stable_argsort(block_ids, codes)
        starts, _ = find_runs(block_ids[order])
        vocab_entries = [
            pack_columns([ids[rows], counts[rows]])
            for rows in np.split(order, starts[1:])
        ]
        return pa.table({"block": block_ids[order[starts]], "meanings": vocab_entries})

    requests = request_router.deliver(
        blocks.select("block", "words").mapInArrow(emit_requests, PACKET_SCHEMA)
    )
    responses = requests.cogroup(
        group_pages_by_partition(vocabulary.pages, n_replicas)
    ).applyInArrow(resolve_requests, PACKET_SCHEMA)
    return response_router.deliver(responses).applyInArrow(
        group_responses_by_block, "block long, meanings binary"
    )


def _ranks_from_order(order: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks
