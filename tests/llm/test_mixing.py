from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from floortally.llm.mixing import (
    Recipe,
    allocate_leaf_budgets,
    mix_sources,
    join_mixture_documents,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LEAVES = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 90),
    ("web", "de", "a", 300),
    ("books", None, None, 1000),
]


@pytest.mark.parametrize(
    "tokens, budgets",
    [
        (64, [8, 8, 16, 32]),
        (200, [10, 40, 50, 100]),
        (600, [10, 90, 200, 300]),
        (1001, [10, 90, 300, 601]),
        (5000, [10, 90, 300, 1000]),
    ],
    ids=[
        "enough",
        "sibling source helps",
        "sibling language helps",
        "other domain helps",
        "all run out",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, budgets):
    leaves = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens long"
    ).coalesce(1)
    actual = allocate_leaf_budgets(
        leaves, Recipe(tokens=tokens, max_epochs=1)
    ).collect()
    assert {tuple(row[:4]): row.budget for row in actual} == dict(zip(LEAVES, budgets))


def test_each_leaf_samples_in_seeded_epoch_order_until_budget_is_met(spread_out):
    sources = ["hot"] * 300 + ["small"] * 20 + ["banned"] * 5 + [None] * 80
    rows = [
        (doc_id, "word\n" * (1 + doc_id % 9), None, source)
        for doc_id, source in enumerate(sources)
    ]
    dirty_rows = [
        (500, None, None, "hot"),
        (501, " ", None, "hot"),
        (None, "word", None, "hot"),
        rows[0],
    ]
    docs = (
        spread_out.createDataFrame(rows + dirty_rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "'x' AS domain", "'y' AS draw")
    )
    recipe = Recipe(
        source_weights={"hot": 2, "banned": 0}, tokens=1000, max_epochs=3, seed=7
    )
    mixture = mix_sources(docs, recipe)
    sampled = defaultdict(set)
    for row in mixture.collect():
        sampled[row.source].add((row.epoch, row.doc_id))

    epochs = spread_out.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "explode(array(0L, 1L, 2L)) AS epoch"
    )
    remaining_budget = {"hot": 500, "small": 250, None: 250, "banned": 0}
    expected = defaultdict(set)
    for row in epochs.orderBy("epoch", xxhash64(lit(7), "epoch", "doc_id")).collect():
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= len(row.text.split())
            expected[row.source].add((row.epoch, row.doc_id))
    assert sampled == expected and {epoch for epoch, _ in sampled["small"]} == {0, 1, 2}
    mixed_df = join_mixture_documents(docs, mixture)
    assert mixed_df.columns == [*docs.columns, "epoch"] and mixed_df.count() == sum(
        map(len, sampled.values())
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "word " * 300_000, "en", "a")]],
    ids=["empty table", "longer than budget"],
)
def test_documents_are_not_truncated(spark, rows):
    mixture = mix_sources(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), Recipe(tokens=5)
    )
    assert [row.n_tokens for row in mixture.collect()] == [300_000] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Recipe(language_weights={"en": -1})
