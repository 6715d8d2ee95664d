import math

import numpy as np
import pytest

from floortally.llm.top_k import VerticalShard, top_inner_products

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict[int, list], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in sorted(vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = [
            (
                -sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("tile_components", [1 << 21, 1500])
def test_search_matches_brute_force(spark, tile_components):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(700, 40)).tolist(), -50)
    )
    vectors |= {700 + i: vectors[0] for i in range(200)}
    vectors |= {
        900: None,
        910: [1.0, None],
        920: [math.nan],
        921: [math.inf],
        930: [],
        940: [0.5, -0.0001],
    }
    vectors |= {
        950: [1e6 + 0.001, 0.001],
        951: [1e6 + 0.001, 0.003],
        952: [1e6 + 0.001, 0.004],
    }
    rows = [*vectors.items(), (1, vectors[1]), (None, vectors[2])]
    df = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(2)
        .selectExpr("*", "1 AS score", "2 AS shard", "3 AS query")
    )
    actual = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, k=5, tile_components=tile_components
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(vectors, 5)


def test_search_handles_fewer_than_k_vectors_and_empty_input(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], SCHEMA).coalesce(1)
    assert sorted(top_inner_products(df, df).collect()) == [
        (0, 1, 1, -(1024**2)),
        (1, 1, 0, -(1024**2)),
    ]
    assert (
        top_inner_products(df, df.limit(0)).count()
        == top_inner_products(df.limit(0), df).count()
        == 0
    )


def test_bounds_prune_most_vectors_before_last_block():
    vectors = np.floor(
        np.random.default_rng(1).normal(size=(5000, 64)) * np.geomspace(1000, 10, 64)
    )
    shard = VerticalShard(np.arange(5000), vectors)
    expected = np.argsort(-(vectors @ vectors[0]))
    # Corrupt the last dimension block of the bottom 90% of vectors so they rank highest unless pruned.
    shard.columns[48:, expected[500:]] = 1e9 * np.sign(vectors[0, 48:, None])
    assert shard.best(vectors[0], 10)[0].tolist() == expected[:10].tolist()
