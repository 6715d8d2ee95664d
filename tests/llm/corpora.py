"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Texts = dict[int, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "part",
    "spans",
    "score",
    "keep_bitmap",
    "lines",
    "class_id",
    "n_tokens",
    "a.b",
)


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "".join("eaétoinshr"[int(digit)] for digit in str(word_id)) * (1 + word_id % 3)
        for word_id in word_ids
    ]


def make_dirty_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a documents DataFrame with conflicting column names and extra rows that must not affect results.

    The extra rows are a null id, an exact duplicate, and a duplicate id with null text, which sorts lowest.
    """
    rows = list(texts.items())
    if rows:
        rows += [(None, rows[0][1]), rows[0], (rows[0][0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
