"""Exact top-k maximum inner product search, using branch and bound over blocks of dimensions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from floortally.llm.arrays import to_list_array
from floortally.llm.frames import deduplicate_by_id, choose_partition_count

TILE_COMPONENTS = 1 << 21
DIMENSIONS_PER_BLOCK = 16

_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SQUARED_NORM = 0.99 * 2.0**63
# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_BOUND_MARGIN = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component ``x`` is quantised to ``floor(scale * x)``, so
    scores are exact integers. Ties go to the smaller id, and a query never matches its own id.
    Shorter vectors are zero-padded. Vectors are excluded if they are null, have a null or non-finite
    component, or have a norm so large that a score could overflow 64 bits. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest vector.

    Both sides are hash-partitioned by id into blocks of about ``tile_components`` values, so duplicate
    vectors cause no skew. Each task processes one block from each side, and nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_components = _prepare_vectors(queries)
    vectors, n_vector_components = _prepare_vectors(vectors)
    n_blocks = max(math.ceil(n_query_components / tile_components), 1)
    n_shards = choose_partition_count(
        vectors.sparkSession, n_vector_components, tile_components
    )

    tiled_queries = queries.withColumn(
        "block", _hash_partition_id(n_blocks)
    ).withColumn("shard", _explode_partition_ids(n_shards))
    tiled_vectors = vectors.withColumn(
        "block", _explode_partition_ids(n_blocks)
    ).withColumn("shard", _hash_partition_id(n_shards))
    tile_results = (
        tiled_queries.toDF("query_id", "query", "query_block", "query_shard")
        .groupBy("query_block", "query_shard")
        .cogroup(tiled_vectors.groupBy("block", "shard"))
        .applyInArrow(
            lambda query_table, vector_table: _search_tile(
                query_table, vector_table, k, scale
            ),
            "query_id long, vec_id array<long>, score array<long>",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        tile_results.select("query_id", inline(arrays_zip("vec_id", "score")))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


class VerticalShard:
    """Vectors in columnar layout, with each vector's suffix norm precomputed at every block boundary."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.remaining = _compute_suffix_norms(self.columns)
        self.longest = self.remaining[0].max(initial=0)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, highest score first."""
        candidates, scores = self.survivors(query, k)
        order = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[order]], scores[order].astype(np.int64)

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the candidates that remain after pruning.

        The remaining dimensions can add at most the product of the two suffix norms (Cauchy-Schwarz). The
        pruning threshold is the k-th highest full score among the vectors with the highest partial scores.
        """
        query_suffix_norms = _compute_suffix_norms(query[:, None])[:, 0]
        margin = _BOUND_MARGIN * query_suffix_norms[0] * self.longest
        candidates = np.arange(len(self.ids))
        selector = slice(None)
        scores = np.zeros(len(candidates), query.dtype)
        threshold = -np.inf
        for block, start in enumerate(range(0, len(query), DIMENSIONS_PER_BLOCK), 1):
            end = start + DIMENSIONS_PER_BLOCK
            scores += query[start:end] @ self.columns[start:end, selector]
            if len(candidates) <= 2 * k:
                continue
            top_indices = np.argpartition(scores, -2 * k)[-2 * k :]
            full_scores = (
                scores[top_indices]
                + query[end:] @ self.columns[end:, candidates[top_indices]]
            )
            threshold = max(threshold, np.partition(full_scores, -k)[-k] - margin)
            unpruned = np.flatnonzero(
                scores + query_suffix_norms[block] * self.remaining[block, selector]
                >= threshold
            )
            # Gathering scattered columns is slower than reading whole rows, so compact only once most are pruned.
            if len(unpruned) <= len(candidates) // 4:
                candidates = selector = candidates[unpruned]
                scores = scores[unpruned]
        meets_threshold = scores >= threshold
        return candidates[meets_threshold], scores[meets_threshold]


def _compute_suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``b`` holds each vector's L2 norm excluding its first ``b`` blocks."""
    block_squared_norms = np.add.reduceat(
        np.square(columns, dtype=float), range(0, len(columns), DIMENSIONS_PER_BLOCK)
    )
    return np.sqrt(
        np.vstack(
            [
                np.cumsum(block_squared_norms[::-1], axis=0)[::-1],
                np.zeros(columns.shape[1]),
            ]
        )
    )


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, k: int, scale: int
) -> pa.Table:
    embeddings = (
        query_table["query"].combine_chunks(),
        vector_table["embedding"].combine_chunks(),
    )
    width = max(
        column.value_lengths().to_numpy().max(initial=1) for column in embeddings
    )
    query_ids, queries = _quantise_embeddings(
        query_table["query_id"].to_numpy(), embeddings[0], width, scale
    )
    ids, vectors = _quantise_embeddings(
        vector_table["vec_id"].to_numpy(), embeddings[1], width, scale
    )
    if (
        max(
            np.square(matrix).sum(axis=1).max(initial=0)
            for matrix in (queries, vectors)
        )
        >= _FLOAT64_EXACT_LIMIT
    ):
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)

    shard = VerticalShard(ids, vectors)
    # Fetch k + 1 matches, since one of them may be the query itself.
    matches = np.zeros((2, len(queries), min(k + 1, len(ids))), np.int64)
    for i, query in enumerate(queries):
        matches[:, i] = shard.best(query, k + 1)
    non_self_mask = matches[0] != query_ids[:, None]
    offsets = np.append(0, np.cumsum(non_self_mask.sum(axis=1)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": to_list_array(offsets, matches[0][non_self_mask]),
            "score": to_list_array(offsets, matches[1][non_self_mask]),
        }
    )


def _quantise_embeddings(
    ids: np.ndarray, embeddings: pa.ListArray, width: int, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((len(ids), width))
    value_mask = np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = embeddings.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        matrix = np.floor(matrix * scale)
        # Null components are NaN at this point. Both NaN and infinity fail the comparison.
        is_valid = np.square(matrix).sum(axis=1) < _MAX_SQUARED_NORM
    return ids[is_valid], matrix[is_valid]


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate by id and drop null embeddings. Return the rows and their component count after padding."""
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding").filter("embedding IS NOT NULL")
    return df, df.selectExpr("count(*) * greatest(max(size(embedding)), 1)").first()[0]


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))
