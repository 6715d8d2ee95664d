"""Training corpus pipeline: quality filtering, line and near-duplicate removal, decontamination and source mixing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from floortally.llm.decontamination import find_contamination
from floortally.llm.frames import scratch, materialize_table, exclude_doc_ids
from floortally.llm.jaccard_join import deduplicate_by_class, similarity_classes
from floortally.llm.lines import apply_line_bitmaps, keep_bitmaps
from floortally.llm.mixing import mix_sources, join_mixture_documents
from floortally.llm.quality import filter_by_quality
from floortally.llm.queries import (
    MIN_QUALITY,
    TRAINING_RECIPE,
    train_quality_model,
    read_table,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more documents and recompute ``n_chars``. Documents left empty are kept."""
    deduplicated_df = apply_line_bitmaps(docs, keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words form one cluster."""
    return deduplicate_by_class(docs, similarity_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, leaving the rest unchanged."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_doc_ids(docs, contamination_df.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents according to the training recipe. Documents with no words are excluded."""
    return join_mixture_documents(docs, mix_sources(docs, TRAINING_RECIPE))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    Every stage drops rows with a null id, deduplicates by id, passes other columns through
    regardless of their names, and returns empty output for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)
