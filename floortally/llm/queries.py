"""Queries that run each operator with its production parameters on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
)

from floortally.llm.chosen_path import ChosenPath
from floortally.llm.decontamination import find_contamination
from floortally.llm.frames import select_id_and_text
from floortally.llm.jaccard_join import similarity_classes
from floortally.llm.katz import fit_katz, score_documents
from floortally.llm.lines import apply_line_bitmaps, keep_bitmaps
from floortally.llm.mixing import Recipe, mix_sources
from floortally.llm.pii import pseudonymize_pii
from floortally.llm.quality import QualityModel, fit_quality, score_quality
from floortally.llm.substrings import remove_repeated_spans
from floortally.llm.top_k import top_inner_products
from floortally.llm.vocabulary import encode

MIN_QUALITY = 0.3

SURROGATE_KEY_SETTING = "spark.floortally.surrogate.secret"
# For experimentation only: anyone who knows the key can verify guesses of the original values.
PUBLIC_SURROGATE_KEY = "not a secret"

TRAINING_RECIPE = Recipe(
    source_domains={
        "src1": "curated",
        "src2": "curated",
        "src3": "books",
        "src4": "books",
        "src5": "books",
    },
    domain_weights={"web": 65, "books": 20, "curated": 15},
    language_weights={"en": 10, "de": 3, "fr": 3, "es": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate selecting the one fold out of ``n_folds`` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def train_quality_model(docs: DataFrame, location: str) -> QualityModel:
    """Train the quality classifier on the labels table in ``location``, holding out 20% of the labels."""
    return fit_quality(
        docs, read_table(docs.sparkSession, location, "labels").filter(~held_out(5))
    )


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove duplicate 35-word spans. Return total and removed word counts and a hash of each remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    deduplicated = remove_repeated_spans(
        read_table(spark, location, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, using Jaccard similarity >= 0.8 on 5-word shingles."""
    docs = read_table(spark, location, "documents")
    return similarity_classes(docs, shingle_words=5, search=ChosenPath(threshold=0.8))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's benchmark overlap, in words and matched items, and a contamination flag."""
    docs = read_table(spark, location, "documents")
    return find_contamination(
        docs, read_table(spark, location, "benchmark"), window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus, plus a baseline."""
    corpus = encode(read_table(spark, location, "documents"), training=~held_out(10))
    return score_documents(fit_katz(corpus, order=3), corpus).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        f"{corpus.vocabulary.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, location, "documents")
    return score_quality(docs, train_quality_model(docs, location)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def best_inner_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = read_table(spark, location, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, scale=1024
    )


def shared_line_removal(spark: SparkSession, location: str) -> DataFrame:
    """Drop lines shared across documents. Return total and dropped line counts and a hash of each remaining text."""
    docs = select_id_and_text(read_table(spark, location, "documents"))
    line_count = (
        octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    ).cast("long")
    bitmaps = keep_bitmaps(docs, min_length=20, min_documents=3)
    deduplicated = apply_line_bitmaps(docs.withColumn("n_lines", line_count), bitmaps)
    return (
        deduplicated.selectExpr("doc_id", "n_lines", "sha2(text, 256) AS kept_sha256")
        .join(bitmaps, "doc_id", "left")
        .selectExpr(
            "doc_id", "n_lines", "coalesce(n_dropped, 0) AS n_dropped", "kept_sha256"
        )
    )


def surrogate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document with PII and secrets pseudonymized, along with the replacement spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    pseudonymized = pseudonymize_pii(
        read_table(spark, location, "documents"), key.encode()
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(surrogates)) AS n_replaced", "surrogates"
    )


def training_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per sample in a mixture that upweights curated sources and lower-resource languages."""
    return mix_sources(read_table(spark, location, "documents"), TRAINING_RECIPE)
