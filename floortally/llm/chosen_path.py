"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen) over MinHash sketches.

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` sketch positions on
average and, for each position, partitions its sets by their token there. A pair at the threshold thus
shares one child bucket on average, while dissimilar sets are quickly separated. Small buckets are compared
by brute force. Spark splits a bucket until it fits in one task, which then continues the search locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import mix, find_runs, align_batches_to_groups
from floortally.llm.frames import Store
from floortally.llm.shingles import SKETCH_SIZE, find_components
from floortally.operators.joins import union_all


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters. ``recall`` is the minimum probability of finding a pair exactly at ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.99
    brute_force_size: int = 64
    task_size: int = 20_000
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )

    def run_count(self) -> int:
        """Return the number of runs needed to reach ``recall`` even if every bucket is split to ``max_depth``."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        match_counts = np.arange(SKETCH_SIZE + 1)
        hit_probs = (match_counts >= self.min_agreement()).astype(float)
        for _ in range(self.max_depth):
            child_miss_probs = 1 - hit_probs * match_counts / SKETCH_SIZE
            hit_probs = 1 - child_miss_probs**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_probs
            )
        match_pmf = self._agreement_chances()
        return next(
            n_runs
            for n_runs in count(1)
            if match_pmf @ (1 - hit_probs) ** n_runs <= 1 - self.recall
        )

    def min_agreement(self) -> int:
        """Return how many sketch positions a candidate pair must match. Uses up to 1% of the false negative budget."""
        return int(
            (self._agreement_chances().cumsum() <= 0.01 * (1 - self.recall)).sum()
        )

    def children(
        self, paths: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign the sets in buckets ``paths`` to child buckets, returning row indices and child paths."""
        rows, child_paths = [], []
        for branch in range(math.ceil(1 / self.threshold)):
            hashes = mix(paths, branch)
            sampled_rows = np.flatnonzero(
                hashes / 2.0**64 <= 1 / self.threshold - branch
            )
            rows.append(sampled_rows)
            child_paths.append(
                mix(
                    hashes[sampled_rows]
                    + sketches[
                        sampled_rows, hashes[sampled_rows] % np.uint64(SKETCH_SIZE)
                    ]
                )
            )
        return np.concatenate(rows), np.concatenate(child_paths).view(np.int64)

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        match_counts = np.arange(SKETCH_SIZE + 1)
        coefficients = np.array(
            [math.comb(SKETCH_SIZE, k) for k in match_counts], float
        )
        return (
            coefficients
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_SIZE - match_counts)
        )


def candidate_edges(
    sets: DataFrame, search: ChosenPath, materialize: Store
) -> DataFrame:
    """Return edges (``low`` < ``high``) connecting the candidate pairs among rows of ``set_id`` and ``sketch``.

    Each candidate group is emitted as a star graph rather than all pairs. A large bucket that holds only
    near-duplicates or has reached ``max_depth`` is connected as one group, so no bucket is ever truncated.
    """
    sets = sets.select("set_id", "sketch")
    frontier, edges = sets, []
    for depth in range(1, search.max_depth + 1):
        members = materialize(
            frontier.mapInArrow(
                partial(_split_into_buckets, search=search), "path long, set_id long"
            )
        )
        buckets = materialize(_distinct_buckets(members, search))
        small_buckets, large_buckets = (
            buckets.filter(f"size {op} {search.task_size}") for op in ("<=", ">")
        )
        edges.append(
            members.join(small_buckets, "path", "left_semi")
            .join(sets, "set_id")
            .repartition("path")
            .sortWithinPartitions("path", "set_id")
            .mapInArrow(
                partial(_search_buckets, search=search, depth=depth),
                "low long, high long",
            )
        )
        if large_buckets.isEmpty():
            break
        large_bucket_members = materialize(
            members.join(large_buckets, "path").join(sets, "set_id")
        )
        buckets_to_split = materialize(
            _mixed_buckets(large_bucket_members, search).filter(
                lit(depth < search.max_depth)
            )
        )
        edges.append(
            large_bucket_members.join(buckets_to_split, "path", "left_anti").selectExpr(
                "low", "set_id AS high"
            )
        )
        frontier = large_bucket_members.join(buckets_to_split, "path", "left_semi")
    return materialize(union_all(edges).filter("low < high").distinct())


def _mixed_buckets(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Return the buckets in which some set does not form a candidate pair with the bucket's first set."""
    min_matches = search.min_agreement()

    @arrow_udf("boolean")
    def is_dissimilar(sketches: pa.Array, first_sketches: pa.Array) -> pa.Array:
        return pa.array(
            (_sketch_matrix(sketches) == _sketch_matrix(first_sketches)).sum(axis=1)
            < min_matches
        )

    first_sketch_df = members.filter("set_id = low").selectExpr(
        "path", "sketch AS first_sketch"
    )
    return (
        members.join(first_sketch_df, "path")
        .filter(is_dissimilar("sketch", "first_sketch"))
        .select("path")
        .distinct()
    )


def _distinct_buckets(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Return buckets with at least two sets. Small buckets often repeat across runs, so they are deduplicated."""
    return (
        members.groupBy("path")
        .agg(
            *named_exprs(
                size="count(*)",
                low="min(set_id)",
                high="max(set_id)",
                members="bit_xor(xxhash64(set_id))",
            )
        )
        .filter("low < high")
        .groupBy(
            "size",
            "low",
            "high",
            expr(f"IF(size <= {search.brute_force_size}, members, path)"),
        )
        .agg(*named_exprs(path="min(path)"))
        .select("path", "size", "low")
    )


def _split_into_buckets(
    batches: Iterator[pa.RecordBatch], search: ChosenPath
) -> Iterator[pa.RecordBatch]:
    roots = mix(np.arange(search.run_count()), search.seed)
    for batch in batches:
        sketches = _sketch_matrix(batch["sketch"])
        is_root = "path" not in batch.schema.names
        for paths in (
            (np.full(len(batch), root) for root in roots)
            if is_root
            else [batch["path"].to_numpy()]
        ):
            rows, child_paths = search.children(paths, sketches)
            yield pa.record_batch(
                {"path": child_paths, "set_id": batch["set_id"].take(rows)}
            )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], search: ChosenPath, depth: int
) -> Iterator[pa.RecordBatch]:
    min_matches = search.min_agreement()
    for batch, buckets in align_batches_to_groups(batches, ["path"]):
        set_ids = batch["set_id"].to_numpy()
        paths = batch["path"].to_numpy()
        sketches = _sketch_matrix(batch["sketch"])
        component_ids = set_ids.copy()
        for bucket in buckets:
            component_ids[bucket] = set_ids[bucket][
                _search_bucket(
                    sketches[bucket], paths[bucket.start], depth, search, min_matches
                )
            ]
        yield pa.record_batch({"low": component_ids, "high": set_ids}).filter(
            component_ids < set_ids
        )


def _search_bucket(
    sketches: np.ndarray, path: int, depth: int, search: ChosenPath, min_matches: int
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component of candidate pairs."""
    labels = np.arange(len(sketches))

    def merge_components(rows: np.ndarray) -> None:
        label_map = np.arange(len(labels))
        label_map[labels[rows]] = labels[rows].min()
        labels[:] = label_map[labels]

    def compare_sketches(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        return (sketches[rows, None] == sketches[other_rows]).sum(
            axis=2, dtype=np.uint8
        ) >= min_matches

    stack = [(labels.copy(), path, depth)]
    while stack:
        rows, path, depth = stack.pop()
        if (labels[rows] == labels[rows[0]]).all():
            continue
        if len(rows) <= search.brute_force_size:
            for component in find_components(
                compare_sketches(rows, rows) & ~np.eye(len(rows), dtype=bool)
            ):
                merge_components(rows[component])
        elif depth == search.max_depth:
            merge_components(rows)
        else:
            # Splitting never separates a cluster of near-duplicates, so merge it by comparing all rows with the first.
            merge_components(rows[compare_sketches(rows[:1], rows)[0]])
            sampled_indices, child_paths = search.children(
                np.full(len(rows), path), sketches[rows]
            )
            order = np.argsort(child_paths, kind="stable")
            for start, size in zip(*find_runs(child_paths[order])):
                if size > 1:
                    stack.append(
                        (
                            rows[sampled_indices[order[start : start + size]]],
                            child_paths[order[start]],
                            depth + 1,
                        )
                    )
    return labels


def _sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint32).reshape(
        -1, SKETCH_SIZE
    )
