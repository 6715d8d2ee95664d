"""Jaccard similarity self-join of documents on their word shingle sets.

Documents with identical shingle sets are deduplicated first. Chosen Path search then groups the sets into
candidate clusters, and matches are counted exactly per tile (pair of blocks) without emitting the pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import (
    split_batches_by_text_size,
    mix,
    align_batches_to_groups,
)
from floortally.llm.chosen_path import ChosenPath, candidate_edges
from floortally.llm.frames import (
    Store,
    select_id_and_text,
    deduplicate_by_id,
    scratch,
    materialize_table,
    exclude_doc_ids,
)
from floortally.llm.large_clusters import split_clusters, mark_cores
from floortally.llm.shingles import (
    find_components,
    build_shingle_sets,
    jaccard_match_matrix,
    sketches,
)
from floortally.operators.graphs import connected_components
from floortally.operators.joins import broadcast_if_small, join_lookup

SETS_PER_BLOCK = 1000
# A set takes one extra slot in its block per this many shingles.
_SHINGLES_PER_SLOT = 1000

_FINGERPRINT = ["digest_high", "digest_low"]
_TILE = ["cluster", "left_block", "right_block"]


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPath = ChosenPath(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with its match count ``n_links`` and ``class_id``, the minimum id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``search.threshold``.
    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, so all null and blank texts are duplicates of each other.
    Every counted match is verified on the full sets; false negatives are bounded by the search's recall.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = select_id_and_text(deduplicate_by_id(docs))
    threshold = Fraction(search.threshold).limit_denominator(10**6)
    with scratch(docs.sparkSession) as store:
        doc_sketches = store(
            texts.mapInArrow(
                partial(_sketch, width=shingle_words),
                "doc_id long, digest_high long, digest_low long, size long, sketch binary",
            )
        )
        dedup_aggs = named_exprs(
            set_id="min(doc_id)",
            copies="count(*)",
            size="first(size)",
            sketch="first(sketch)",
        )
        sets = store(doc_sketches.groupBy(*_FINGERPRINT).agg(*dedup_aggs))
        clusters = connected_components(candidate_edges(sets, search, store)).toDF(
            "set_id", "cluster"
        )
        members = _with_texts(
            clusters.join(sets, "set_id"), texts, sets_per_block, store
        )
        links = _exact_links(members, shingle_words, threshold, store)

        set_classes = sets.join(links, "set_id", "left").selectExpr(
            *_FINGERPRINT,
            "coalesce(class_id, set_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        classes = join_lookup(doc_sketches, set_classes, _FINGERPRINT).select(
            "doc_id", "class_id", "n_links"
        )
        return materialize_table(classes, "similarity-classes")


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each similarity class, preserving all columns."""
    return exclude_doc_ids(docs, classes.filter("class_id <> doc_id"))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    # Sketching makes many passes over the data, so keep batches small enough for the CPU cache.
    for batch in split_batches_by_text_size(batches, 1 << 19):
        sets = build_shingle_sets(batch["text"], width)
        sizes, shingles = np.array(
            [len(shingle_set) for shingle_set in sets]
        ), np.concatenate(sets)
        starts = np.cumsum(sizes) - sizes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest_high": np.add.reduceat(shingles, starts).view(np.int64),
                "digest_low": np.add.reduceat(mix(shingles), starts).view(np.int64),
                "size": sizes,
                "sketch": pa.array(
                    [row.tobytes() for row in sketches(shingles, starts)], pa.binary()
                ),
            }
        )


def _with_texts(
    members: DataFrame, texts: DataFrame, sets_per_block: int, store: Store
) -> DataFrame:
    """Add each set's text, the fraction of a block it occupies (``room``), and whether its cluster is ``large``."""
    members = members.selectExpr(
        "cluster",
        "set_id",
        "copies",
        f"decimal(size DIV {_SHINGLES_PER_SLOT} + 1) / {sets_per_block} AS room",
    )
    members = store(
        join_lookup(
            members,
            members.groupBy("cluster").agg(*named_exprs(large="sum(room) > 1")),
            "cluster",
        )
    )
    return store(
        texts.toDF("set_id", "text").join(
            broadcast_if_small(members, members.count()), "set_id"
        )
    )


def _exact_links(
    members: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Return each ``set_id`` with its ``class_id`` and ``links``, the number of matching documents in other sets."""

    def compare(tiled: DataFrame) -> DataFrame:
        rows = tiled.select(*_TILE, "block", "set_id", "copies", "text")
        partitioned = rows.repartition(*_TILE).sortWithinPartitions(*_TILE, "block")
        schema = "set_id long, class_id long, links long"
        return partitioned.mapInArrow(
            partial(_compare_tiles, width=width, threshold=threshold), schema
        )

    small_clusters = members.filter("NOT large").withColumns(
        {name: lit(0) for name in ("block", *_TILE[1:])}
    )
    large_clusters = members.filter("large")
    if large_clusters.isEmpty():
        return compare(small_clusters)

    large_clusters = _with_cores(large_clusters, width, threshold, store)
    core_sets = large_clusters.filter("core")
    core_stats = core_sets.groupBy("cluster").agg(
        *named_exprs(class_id="min(set_id)", documents="sum(copies)")
    )
    core_links = join_lookup(core_sets, core_stats, "cluster").selectExpr(
        "set_id", "class_id", "documents - copies AS links"
    )
    partial_links = store(compare(_assign_tiles(large_clusters)).union(core_links))
    classes = connected_components(
        partial_links.selectExpr("class_id AS low", "set_id AS high").filter(
            "low < high"
        )
    )
    totals = partial_links.groupBy("set_id").agg(*named_exprs(links="sum(links)"))
    return compare(small_clusters).unionByName(
        totals.join(classes.toDF("set_id", "class_id"), "set_id")
    )


def _with_cores(
    members: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Mark each cluster's core. Split clusters with more than one block of non-core sets and recompute their cores."""
    marked = store(mark_cores(members, width, threshold))
    oversized = store(
        marked.filter("NOT core")
        .groupBy("cluster")
        .agg(*named_exprs(room="sum(room)"))
        .filter("room > 1")
    )
    n_oversized = oversized.count()
    if not n_oversized:
        return marked
    oversized = broadcast_if_small(oversized.select("cluster"), n_oversized)
    subclusters = split_clusters(
        marked.join(oversized, "cluster", "left_semi"), width, threshold, store
    )
    return marked.join(oversized, "cluster", "left_anti").unionByName(
        store(mark_cores(subclusters, width, threshold))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster into blocks, core blocks last, and pair every block with each non-core block."""
    block_counts = members.groupBy("cluster").agg(
        *named_exprs(
            outer_blocks="int(ceil(sum(IF(core, 0, room))))",
            core_blocks="int(ceil(sum(IF(core, room, 0))))",
        )
    )
    block_expr = "int(IF(core, outer_blocks + pmod(xxhash64(set_id), core_blocks), pmod(xxhash64(set_id), outer_blocks)))"
    return (
        join_lookup(
            members, block_counts.filter("outer_blocks > 0"), "cluster", "inner"
        )
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            "explode(sequence(0, outer_blocks + IF(core, 0, core_blocks) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile, each matched set's count of matching documents and the minimum id in its connected component."""
    for batch, tiles in align_batches_to_groups(batches, _TILE):
        ids, copies, blocks, left_blocks, right_blocks = (
            batch[name].to_numpy()
            for name in ("set_id", "copies", "block", "left_block", "right_block")
        )
        is_left = blocks == left_blocks
        is_right = blocks == right_blocks
        sets = build_shingle_sets(batch["text"], width)
        classes = ids.copy()
        links = np.zeros(len(batch), np.int64)
        for tile in tiles:
            size = tile.stop - tile.start
            left = slice(is_left[tile].sum())
            right = slice(size - is_right[tile].sum(), size)
            adjacency = np.zeros((size, size), bool)
            adjacency[left, right] = jaccard_match_matrix(
                sets[tile], left, right, threshold
            )
            adjacency[right, left] = adjacency[left, right].T
            np.fill_diagonal(adjacency, False)
            links[tile] = np.einsum("ij,j->i", adjacency, copies[tile])
            for component in find_components(adjacency):
                classes[tile][component] = ids[tile][component].min()
        yield pa.record_batch(
            {"set_id": ids, "class_id": classes, "links": links}
        ).filter(links > 0)
