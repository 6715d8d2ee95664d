"""A Katz backoff language model whose tables are partitioned across the cluster.

An n-gram seen ``c`` times has the probability ``d(c) c / total(context)``, where ``d`` is the
Good-Turing discount. An unseen n-gram has the probability of its lower-order n-gram times its
context's backoff weight, which normalizes each context's probabilities to 1. The probability mass
left over from the unigrams goes to the unknown word. Nothing is pruned.

N-grams are partitioned by context. The exception is hot contexts, which are frequent enough to cause
skew: their n-grams are spread across all partitions. Only the list of hot contexts is collected and
broadcast. Each accounts for more than ``1 / max_crowds`` of all tokens, so the list has fewer than
``max_crowds`` entries at any corpus size.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, inline, posexplode

from floortally.llm.arrays import to_list_array, mix, stable_argsort
from floortally.llm.frames import (
    materialize_bucketed,
    collect_as_arrow,
    choose_partition_count,
    scratch,
    materialize_table,
)
from floortally.llm.lanes import Lanes
from floortally.llm.ngrams import (
    hash_contexts,
    counted,
    extend_hashes,
    find,
    hash_ngrams,
    context_start_mask,
    extract_ngrams,
    find_key_positions,
    to_lower_order,
)
from floortally.llm.parcels import (
    PACKET_SCHEMA,
    RECORDS_PER_PARTITION,
    Columns,
    ShuffleRouter,
    pack_columns,
    unpack_columns,
)
from floortally.llm.vocabulary import (
    START,
    UNKNOWN,
    Block,
    Corpus,
    Vocabulary,
    score_unigram_baseline,
    read_blocks,
)
from floortally.operators.joins import union_all

HOT_CONTEXTS_PER_PARTITION = 8
MAX_HOT_CONTEXTS = 2_000_000
# This many samples per partition of tokens estimate a hot partition's request count to within about 10%.
SAMPLES_PER_PARTITION = 100
# Log probabilities are summed as integer multiples of this unit, so sums do not depend on task order.
SCORE_UNIT = 2.0**-30

RequestRouter = Callable[[Columns, np.ndarray], pa.RecordBatch]

_COUNTS_SCHEMA = "ngrams binary, counts_of_counts array<long>"
_SUM_COLUMNS = ("total", "freed", "covered")
_RESPONSE_SCHEMA = f"{PACKET_SCHEMA}, is_charge boolean"
_PAGE_SCHEMA = """part int, ngrams binary, totals binary, backoff_weights binary,
    frequent array<struct<key: long, count: long, total: long>>"""


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning of the n-grams of one order. ``crowded`` holds the hot context keys, which span partitions."""

    route: ShuffleRouter
    crowded: Broadcast

    def part_of(self, ngrams: Columns) -> np.ndarray:
        keys = hash_contexts(ngrams)
        hot_rows = np.flatnonzero(find_key_positions(self.crowded.value, keys) >= 0)
        keys[hot_rows] = extend_hashes(keys[hot_rows], ngrams[-1][hot_rows])
        return self.route.part_of(keys)


@dataclass(frozen=True)
class NgramTable:
    """One order of a model, stored in a bucketed table with one page (a packed row) per partition.

    ``of_crowds`` holds the totals and backoff weights of the hot contexts. ``frequent`` holds the keys,
    counts and context totals of the n-grams that are the hot contexts of the next order.
    """

    pages: DataFrame
    layout: PartitionLayout
    discounts: np.ndarray
    of_crowds: Broadcast
    frequent: Broadcast


@dataclass(frozen=True)
class KatzModel:
    """The n-gram tables from unigrams upwards, and the vocabulary that other documents must be encoded with."""

    tables: list[NgramTable]
    vocabulary: Vocabulary


def fit_katz(
    corpus: Corpus,
    order: int = 3,
    max_discounted: int = 5,
    records_per_part: int = RECORDS_PER_PARTITION,
    max_crowds: int = MAX_HOT_CONTEXTS,
) -> KatzModel:
    """Fit a model on the corpus's training documents. Counts above ``max_discounted`` are not discounted.

    A context with no discounted n-grams has 1 added to its total, so that no text has zero probability.
    ``records_per_part`` and ``max_crowds`` control partitioning only and do not affect probabilities.
    The corpus must have its own vocabulary, since the tables hold no n-gram with an unknown word.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    if not corpus.has_own_vocabulary:
        raise ValueError(
            "a corpus that was encoded by another one's vocabulary can be scored, but not learnt from"
        )
    spark, tables = corpus.blocks.sparkSession, []
    router = ShuffleRouter(
        choose_partition_count(spark, corpus.n_tokens, records_per_part)
    )
    hot_threshold = corpus.n_tokens / min(
        router.parts * HOT_CONTEXTS_PER_PARTITION, max_crowds
    )
    for length in range(1, order + 1):
        lower_table = tables[-1] if tables else None
        start_keys = hash_contexts([np.array([START])] * length)
        hot_keys = (
            np.append(lower_table.frequent.value[0], start_keys)
            if lower_table
            else start_keys
        )
        layout = PartitionLayout(router, spark.sparkContext.broadcast(hot_keys))
        with scratch(spark) as materialize:
            counts_df = materialize(
                _count(corpus, length, router, lower_table, max_discounted)
            )
            counts_of_counts_df = (
                counts_df.select(posexplode("counts_of_counts"))
                .groupBy("pos")
                .sum("col")
            )
            discounts = good_turing_discounts(
                dict(counts_of_counts_df.collect()), max_discounted
            )
            tables.append(
                _estimate_table(
                    counts_df,
                    layout,
                    discounts,
                    lower_table.discounts if lower_table else np.ones(1),
                    hot_threshold,
                )
            )
    return KatzModel(tables, corpus.vocabulary)


def score_documents(
    model: KatzModel, corpus: Corpus, records_per_part: int = RECORDS_PER_PARTITION
) -> DataFrame:
    """Return the columns of ``score_unigram_baseline`` plus ``score``, each document's log10 probability.

    Each token, including the end token, is looked up in the highest-order table. If its n-gram is missing,
    the backoff weight is applied and the lookup falls back to the next lower order. A null or empty text
    consists of just the end token. If the model had no training data, every token is the unknown word,
    which then has probability 1, and all scores are 0.
    """
    spark = corpus.blocks.sparkSession
    score_router = ShuffleRouter(
        choose_partition_count(spark, corpus.n_tokens, records_per_part)
    )
    order = len(model.tables)
    lanes_by_order = plan_replication(model, corpus, records_per_part)
    request_routers = [None, *map(_make_request_router, model.tables, lanes_by_order)]
    route_to_highest_order = request_routers[-1]

    def build_requests(block: Block) -> pa.RecordBatch:
        return route_to_highest_order(
            extract_ngrams(block, order), np.repeat(block.serials, block.n_words + 1)
        )

    def sum_scores(packets: pa.Table) -> pa.Table:
        serials, score_units = score_router.unwrap(packets)
        (serials,), score_units = counted([serials], score_units)
        return pa.table({"serial": serials, "score": score_units * SCORE_UNIT})

    with scratch(spark) as materialize:
        requests_df, partial_score_dfs = (
            corpus.blocks.mapInArrow(
                lambda batches: map(build_requests, read_blocks(batches)), PACKET_SCHEMA
            ),
            [],
        )
        for table, lanes, route_to_lower_order in reversed(
            list(zip(model.tables, lanes_by_order, request_routers))
        ):
            cogrouped = lanes.route.deliver(requests_df).cogroup(
                lanes.copies(table.pages)
            )
            responses_df = materialize(
                cogrouped.applyInArrow(
                    _make_request_handler(table, route_to_lower_order, score_router),
                    _RESPONSE_SCHEMA,
                )
            )
            requests_df = responses_df.filter("NOT is_charge")
            partial_score_dfs.append(responses_df.filter("is_charge"))
        scores_df = score_router.deliver(union_all(partial_score_dfs)).applyInArrow(
            sum_scores, "serial long, score double"
        )
        return materialize_table(
            score_unigram_baseline(corpus).join(scores_df, "serial").drop("serial"),
            "scores",
        )


def plan_replication(
    model: KatzModel, corpus: Corpus, records_per_part: int = RECORDS_PER_PARTITION
) -> list[Lanes]:
    """Plan the page replicas that each of a model's tables needs to score a corpus. Scores are unaffected.

    All pages are replicated for a corpus that is larger than the model's own. Text that is common in the
    corpus but was not in training overloads a few pages, which are detected by sampling tokens and get
    extra replicas. Each receives more than ``1 / MAX_HOT_CONTEXTS`` of all tokens, which bounds their number.
    """
    spark = corpus.blocks.sparkSession
    num_partitions = model.tables[0].layout.route.parts
    partitioners = [_make_partitioner(table) for table in model.tables]

    def estimate_load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            ngrams = extract_ngrams(block, len(partitioners))
            num_ngrams = len(ngrams[0])
            sample_size = min(
                math.ceil(num_ngrams * SAMPLES_PER_PARTITION / records_per_part),
                num_ngrams,
            )
            sampled_rows = np.random.default_rng(block.serials[0]).choice(
                num_ngrams, sample_size, replace=False
            )
            ngrams = [column.take(sampled_rows) for column in ngrams]
            for context_length, assign_partitions in enumerate(partitioners):
                partition_ids, any_partition = assign_partitions(
                    [*ngrams[:context_length], ngrams[-1]]
                )
                loads = {
                    "context": np.full(sample_size, context_length),
                    "part": partition_ids,
                    "load": np.full(sample_size, num_ngrams / sample_size),
                }
                yield pa.record_batch(loads).filter(~any_partition)

    default_replicas = math.ceil(
        choose_partition_count(spark, corpus.n_tokens, records_per_part)
        / num_partitions
    )
    overloaded_df = (
        corpus.blocks.mapInArrow(estimate_load, "context long, part long, load double")
        .groupBy("context", "part")
        .agg(F.sum("load").alias("load"))
        .filter(
            col("load")
            > max(
                2 * default_replicas * records_per_part,
                corpus.n_tokens / MAX_HOT_CONTEXTS,
            )
        )
        .select("context", "part", ceil(col("load") / records_per_part).alias("width"))
    )
    context_lengths, hot_partitions, replica_counts = (
        column.to_numpy() for column in collect_as_arrow(overloaded_df)
    )
    table_masks = (
        context_lengths == context_length for context_length in range(len(partitioners))
    )
    return [
        Lanes.of(
            spark,
            num_partitions,
            default_replicas,
            hot_partitions[mask],
            replica_counts[mask],
        )
        for mask in table_masks
    ]


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], max_discounted: int
) -> np.ndarray:
    """Return Katz's discount for each count up to ``max_discounted + 1``, given how many n-grams have each count.

    Where the estimate is undefined or outside (0, 1], as in a tiny corpus, the count is not discounted.
    """
    counts = np.arange(max_discounted + 2)
    mass = counts * np.array(
        [float(counts_of_counts.get(count, 0)) for count in counts]
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        estimates = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate(
        [[1], np.where((estimates > 0) & (estimates <= 1), estimates, 1), [1]]
    )


def _count(
    corpus: Corpus,
    length: int,
    router: ShuffleRouter,
    lower_table: NgramTable | None,
    max_discounted: int,
) -> DataFrame:
    """Count each n-gram in the partition of its lower-order n-gram, and attach the latter's count and context total."""
    layout, frequent = (
        (lower_table.layout, lower_table.frequent) if lower_table else (None, None)
    )

    def emit_partial_counts(block: Block) -> pa.RecordBatch:
        ngrams = extract_ngrams(block, length, only_training=True)
        if layout:
            partition_ids = layout.part_of(to_lower_order(ngrams))
            # Frequent lower-order n-grams are broadcast, so their many extensions can be spread across partitions.
            hot_rows = np.flatnonzero(
                find_key_positions(
                    frequent.value[0], hash_ngrams(to_lower_order(ngrams))
                )
                >= 0
            )
            partition_ids[hot_rows] = router.part_of(
                hash_ngrams([column.take(hot_rows) for column in ngrams])
            )
        else:
            partition_ids = router.part_of(hash_ngrams(ngrams))
        (partition_ids, *ngrams), counts = counted([partition_ids, *ngrams])
        return router.wrap(partition_ids, [*ngrams, counts])

    def merge_counts(packets: pa.Table, lower_page: pa.Table | None) -> pa.Table:
        if not len(packets):
            return pa.table({"ngrams": [b""], "counts_of_counts": [[0]]})[:0]
        *ngrams, counts = router.unwrap(packets)
        ngrams, counts = counted(ngrams, counts)
        lower_counts = np.zeros_like(counts)
        lower_totals = np.ones_like(counts)
        if layout:
            lower_counts, lower_totals, _ = _look_up_ngrams(
                lower_page, frequent, to_lower_order(ngrams)
            )
        counts_of_counts = np.bincount(np.minimum(counts, max_discounted + 2))
        return pa.table(
            {
                "ngrams": [pack_columns([*ngrams, counts, lower_counts, lower_totals])],
                "counts_of_counts": [counts_of_counts],
            }
        )

    packets = router.deliver(
        corpus.blocks.mapInArrow(
            lambda batches: map(emit_partial_counts, read_blocks(batches)),
            PACKET_SCHEMA,
        )
    )
    if lower_table is None:
        return packets.applyInArrow(
            lambda group: merge_counts(group, None), _COUNTS_SCHEMA
        )
    return packets.cogroup(lower_table.pages.groupBy("part")).applyInArrow(
        merge_counts, _COUNTS_SCHEMA
    )


def _estimate_table(
    counts_df: DataFrame,
    layout: PartitionLayout,
    discounts: np.ndarray,
    lower_discounts: np.ndarray,
    hot_threshold: float,
) -> NgramTable:
    """Shuffle the n-gram counts by context, and compute each context's total and backoff weight."""
    spark = counts_df.sparkSession
    router = layout.route

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        return (
            unpack_columns(ngrams) for batch in batches for ngrams in batch["ngrams"]
        )

    def sum_by_context(
        context_ids: np.ndarray,
        ngram_counts: np.ndarray,
        lower_counts: np.ndarray,
        lower_totals: np.ndarray,
    ) -> Columns:
        freed = ngram_counts * (1 - discounts.take(ngram_counts, mode="clip"))
        covered = (
            lower_counts
            * lower_discounts.take(lower_counts, mode="clip")
            / lower_totals
        )
        return [
            np.bincount(context_ids, amounts).astype(float)
            for amounts in (ngram_counts, freed, covered)
        ]

    def sum_hot_contexts(columns: Columns) -> pa.RecordBatch:
        hot_indices = find_key_positions(
            layout.crowded.value, hash_contexts(columns[:-3])
        )
        sums = sum_by_context(
            *(
                column.compress(hot_indices >= 0)
                for column in (hot_indices, *columns[-3:])
            )
        )
        return pa.record_batch(
            [np.arange(len(sums[0])), *sums], names=["crowd", *_SUM_COLUMNS]
        ).filter(sums[0] > 0)

    def build_page(packets: pa.Table) -> pa.Table:
        columns = router.unwrap(packets)
        order = stable_argsort(*columns[:-3])
        columns = [column.take(order) for column in columns]
        ngrams = columns[:-3]
        ngram_counts = columns[-3]
        is_context_start = context_start_mask(columns[:-3])
        context_ids = np.cumsum(is_context_start) - 1
        keys = hash_contexts([column.compress(is_context_start) for column in ngrams])
        stats = _totals_and_weights(*sum_by_context(context_ids, *columns[-3:]))
        hot_positions = find_key_positions(layout.crowded.value, keys)
        stats[:, hot_positions >= 0] = hot_context_stats.value[
            :, hot_positions[hot_positions >= 0]
        ]
        totals = stats[0].astype(np.int64)
        weights = pa.array(stats[1].view(np.int64)).dictionary_encode()

        rows = np.flatnonzero(ngram_counts > hot_threshold)
        frequent = (
            extend_hashes(keys[context_ids[rows]], ngrams[-1][rows]).view(np.int64),
            ngram_counts[rows],
            totals[context_ids[rows]],
        )
        return pa.table(
            {
                "part": packets["part"][:1],
                "ngrams": [pack_columns([*ngrams, ngram_counts])],
                "totals": [pack_columns([totals])],
                "backoff_weights": [
                    pack_columns(
                        [weights.dictionary.to_numpy(), weights.indices.to_numpy()]
                    )
                ],
                "frequent": to_list_array(
                    [0, len(rows)],
                    pa.StructArray.from_arrays(frequent, ["key", "count", "total"]),
                ),
            }
        )

    counts_df = counts_df.select("ngrams")
    partial_sums_df = counts_df.mapInArrow(
        lambda batches: map(sum_hot_contexts, unpack_batches(batches)),
        "crowd long, total double, freed double, covered double",
    )
    hot_indices, *merged_sums = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("crowd").sum(*_SUM_COLUMNS).toArrow()
    )
    sums = np.zeros((len(_SUM_COLUMNS), len(layout.crowded.value)))
    sums[:, hot_indices] = merged_sums
    hot_context_stats = spark.sparkContext.broadcast(_totals_and_weights(*sums))

    packets = counts_df.mapInArrow(
        lambda batches: (
            router.wrap(layout.part_of(columns[:-3]), columns)
            for columns in unpack_batches(batches)
        ),
        PACKET_SCHEMA,
    )
    pages_df = materialize_bucketed(
        router.deliver(packets).applyInArrow(build_page, _PAGE_SCHEMA),
        "part",
        router.parts,
        "ngrams",
    )
    keys, *stats = (
        column.to_numpy() for column in pages_df.select(inline("frequent")).toArrow()
    )
    frequent = spark.sparkContext.broadcast((keys.view(np.uint64), *stats))
    return NgramTable(
        pages_df.drop("frequent"), layout, discounts, hot_context_stats, frequent
    )


def _totals_and_weights(
    totals: np.ndarray, freed: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    """Return each context's total and backoff weight.

    The weight redistributes the mass ``freed`` by discounting to unseen words, in proportion to their
    lower-order probabilities. ``covered`` is the lower-order probability mass of the observed words.
    """
    undiscounted = freed == 0
    return np.array(
        [
            totals + undiscounted,
            (freed + undiscounted)
            / (totals + undiscounted)
            / np.maximum(1 - covered, 1e-15),
        ]
    )


def _look_up_ngrams(
    page: pa.Table, frequent: Broadcast, ngrams: Columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's count, context total and backoff weight, defaulting to 0, 1 and 1 if not found."""
    if len(page):
        *stored_ngrams, counts = unpack_columns(page["ngrams"][0])
        context_ids, rows = find(stored_ngrams, ngrams)
        (totals,), (weights, codes) = unpack_columns(page["totals"][0]), unpack_columns(
            page["backoff_weights"][0]
        )
        counts = np.append(counts, 0).take(rows)
        totals = np.append(totals, 1).take(context_ids)
        weights = np.append(weights.view(float).take(codes), 1).take(context_ids)
    else:
        counts = np.zeros_like(ngrams[0])
        totals = np.ones_like(ngrams[0])
        weights = np.ones(len(ngrams[0]))
    frequent_keys, frequent_counts, frequent_totals = frequent.value
    frequent_positions = find_key_positions(frequent_keys, hash_ngrams(ngrams))
    rows = np.flatnonzero(frequent_positions >= 0)
    counts[rows], totals[rows] = (
        frequent_counts[frequent_positions[rows]],
        frequent_totals[frequent_positions[rows]],
    )
    return counts, totals, weights


def _make_partitioner(
    table: NgramTable,
) -> Callable[[Columns], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns each n-gram's partition, and whether any partition could serve its lookup."""
    layout, frequent = table.layout, table.frequent

    def assign_partitions(ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        # Any partition can serve the lookup for a frequent n-gram, for a context with an unknown word,
        # and for an unknown word after a hot context.
        any_partition = find_key_positions(frequent.value[0], hash_ngrams(ngrams)) >= 0
        unknown_rows = np.flatnonzero(ngrams[-1] == UNKNOWN)
        any_partition[unknown_rows] = (
            find_key_positions(
                layout.crowded.value,
                hash_contexts([words[unknown_rows] for words in ngrams]),
            )
            >= 0
        )
        return layout.part_of(ngrams), np.logical_or.reduce(
            [any_partition, *(words == UNKNOWN for words in ngrams[:-1])]
        )

    return assign_partitions


def _make_request_router(table: NgramTable, lanes: Lanes) -> RequestRouter:
    """Build a function that routes n-gram lookups to a table's page replicas, load-balancing those that need no page."""
    assign_partitions = _make_partitioner(table)

    def route_requests(ngrams: Columns, serials: np.ndarray) -> pa.RecordBatch:
        serial_hashes, (partition_ids, any_partition) = mix(serials), assign_partitions(
            ngrams
        )
        replica_ids = lanes.choose(partition_ids, serial_hashes)
        unpinned_rows = np.flatnonzero(any_partition)
        replica_ids[unpinned_rows] = lanes.route.part_of(
            serial_hashes.take(unpinned_rows)
        )
        order = stable_argsort(replica_ids, ngrams[0])
        return lanes.route.wrap(
            replica_ids.take(order),
            [column.take(order) for column in (*ngrams, serials)],
        )

    return route_requests


def _make_request_handler(
    table: NgramTable,
    route_to_lower_order: RequestRouter | None,
    score_router: ShuffleRouter,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a cogroup function that emits partial document scores and forwards unseen n-grams to the lower order."""
    discounts = table.discounts
    hot_keys = table.layout.crowded
    hot_context_stats = table.of_crowds
    frequent = table.frequent

    def handle_requests(packets: pa.Table, page: pa.Table) -> pa.Table:
        if not len(packets):
            return packets.append_column("is_charge", pa.array([], pa.bool_()))
        *ngrams, serials = ShuffleRouter.unwrap(packets)
        counts, totals, weights = _look_up_ngrams(page, frequent, ngrams)
        unseen_rows = np.flatnonzero(counts == 0)
        ngrams = [column.take(unseen_rows) for column in ngrams]
        hot_positions = find_key_positions(hot_keys.value, hash_contexts(ngrams))
        factors = counts * discounts.take(counts, mode="clip") / totals
        factors[unseen_rows] = np.where(
            hot_positions >= 0,
            hot_context_stats.value[1, hot_positions],
            weights[unseen_rows],
        )

        (scored_serials,), score_units = counted(
            [serials], np.rint(np.log10(factors) / SCORE_UNIT).astype(np.int64)
        )
        outputs = {
            True: score_router.wrap(
                score_router.part_of(mix(scored_serials >> 6)),
                [scored_serials, score_units],
            )
        }
        if route_to_lower_order:
            outputs[False] = route_to_lower_order(
                to_lower_order(ngrams), serials.take(unseen_rows)
            )
        return pa.Table.from_batches(
            [
                batch.append_column(
                    "is_charge", pa.repeat(is_partial_score, len(batch))
                )
                for is_partial_score, batch in outputs.items()
            ]
        )

    return handle_requests
