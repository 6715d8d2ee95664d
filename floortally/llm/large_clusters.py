"""Prune pairwise comparisons in large candidate clusters without losing matches.

Both optimizations compare sets to a cluster *centre*: the shingles found in a majority of a small
sample of members. The choice of centre affects only performance, not results. Members are rows with
``cluster``, ``set_id`` and ``text`` columns.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, collect_list, row_number, xxhash64

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import split_batches_by_text_size
from floortally.llm.frames import Store
from floortally.llm.shingles import build_shingle_sets
from floortally.operators.graphs import connected_components
from floortally.operators.joins import broadcast_if_small, join_lookup

_SETS_PER_CENTRE = 9
_CENTRE_SENTINEL = np.uint64(0)


def mark_cores(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Mark a set as ``core`` if its Jaccard distance to the cluster centre is at most ``(1 - threshold) / 2``.

    By the triangle inequality, a cluster's core sets all match each other and need no pairwise comparison.
    """
    core_threshold = (1 + threshold) / 2

    @arrow_udf("boolean")
    def is_core(texts: pa.Array, centres: pa.Array) -> pa.Array:
        flags = []
        for shingles, centre in _sets_and_centres(texts, centres, width):
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            flags.append(
                overlap >= core_threshold * (len(shingles) + len(centre) - overlap)
            )
        return pa.array(flags, pa.bool_())

    return (
        _with_centres(members, width)
        .withColumn("core", is_core("text", "centre"))
        .drop("centre")
    )


def split_clusters(
    members: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Split clusters by prefix filtering, keeping matches together and dropping sets that cannot match.

    Texts that share only a template are candidate pairs, but their ``prefix_shingles`` do not
    overlap, so they are separated here in time linear in their size.
    """
    join_keys = ["shingle", "cluster"]
    schema = "cluster long, set_id long, shingle long, early boolean"
    emit_prefixes = partial(_emit_prefix_shingles, width=width, threshold=threshold)
    prefixes = store(_with_centres(members, width).mapInArrow(emit_prefixes, schema))
    shingle_stats = prefixes.groupBy(*join_keys).agg(
        *named_exprs(low="min(set_id)", may_link="count(*) > 1 AND bool_or(early)")
    )
    edges = join_lookup(
        prefixes, shingle_stats.filter("may_link"), join_keys, "inner"
    ).selectExpr("low", "set_id AS high")
    subclusters = connected_components(
        store(edges.filter("low < high").distinct())
    ).toDF("set_id", "cluster")
    return members.drop("cluster").join(
        broadcast_if_small(subclusters, subclusters.count()), "set_id"
    )


def prefix_shingles(
    shingles: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's probing prefix, with centre shingles ordered last, and a mask of its indexing prefix.

    The first shingle shared by two matching sets must be in both probing prefixes and in the smaller
    set's indexing prefix (the ``early`` column). A single sentinel represents all centre shingles.
    """
    size = len(shingles)
    ordered = np.append(
        np.setdiff1d(shingles, centre, assume_unique=True), _CENTRE_SENTINEL
    )
    prefix = ordered[: size - math.ceil(threshold * size) + 1]
    return prefix, np.arange(len(prefix)) <= size - math.ceil(
        2 * threshold / (1 + threshold) * size
    )


def _emit_prefix_shingles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        pairs = _sets_and_centres(batch["text"], batch["centre"], width)
        prefixes, indexing_masks = zip(
            *(
                prefix_shingles(shingles, centre, threshold)
                for shingles, centre in pairs
            )
        )
        parent_rows = np.repeat(
            np.arange(len(batch)), [len(prefix) for prefix in prefixes]
        )
        yield pa.record_batch(
            {
                "cluster": batch["cluster"].take(parent_rows),
                "set_id": batch["set_id"].take(parent_rows),
                "shingle": np.concatenate(prefixes).view(np.int64),
                "early": np.concatenate(indexing_masks),
            }
        )


def _with_centres(members: DataFrame, width: int) -> DataFrame:
    @arrow_udf("binary")
    def compute_centres(samples: pa.Array) -> pa.Array:
        centres = []
        for sample in samples:
            shingles, counts = np.unique(
                np.concatenate(build_shingle_sets(sample.values, width)),
                return_counts=True,
            )
            centres.append(shingles[2 * counts > len(sample)].tobytes())
        return pa.array(centres, pa.binary())

    sample_rank = row_number().over(
        Window.partitionBy("cluster").orderBy(xxhash64("set_id"))
    )
    samples = members.withColumn("drawn", sample_rank).filter(
        f"drawn <= {_SETS_PER_CENTRE}"
    )
    centres = samples.groupBy("cluster").agg(
        compute_centres(collect_list("text")).alias("centre")
    )
    return join_lookup(members, centres, "cluster")


def _sets_and_centres(
    texts: pa.Array, centres: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        build_shingle_sets(texts, width),
        (np.frombuffer(packed.as_py(), np.uint64) for packed in centres),
    )
