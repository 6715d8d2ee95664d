"""Document quality classification with a small calibrated MLP over pooled random-indexing vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from floortally.functions.formulas import named_exprs
from floortally.llm.arrays import split_batches_by_text_size, to_list_array
from floortally.llm.frames import (
    collect_as_arrow,
    select_id_and_text,
    deduplicate_by_id,
    prefer_small_batches,
)
from floortally.llm.network import MLPClassifier, fit_mlp
from floortally.llm.random_indexing import (
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size broadcast table of word vectors and a classifier over the pooled vectors."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Depends only on the text; null is scored as empty."""
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_text_size([pa.record_batch({"text": texts})])
            scores = [
                network.probabilities(pool_word_vectors(batch["text"], vectors.value))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return predict_quality(coalesce(text, lit("")))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all documents and the classifier on at most ``max_training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, labels with no matching
    document and documents with conflicting labels are ignored, and duplicate labels count once. Rows are
    sampled by a seeded hash of the id. If either class is missing, all texts get the same score.
    """
    docs = deduplicate_by_id(docs)
    vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(label="avg(quality)"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(max_training_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            features = to_list_array(
                np.arange(len(batch) + 1) * NUM_FEATURES,
                pool_word_vectors(batch["text"], vectors.value).ravel(),
            )
            yield batch.select(["draw", "label"]).append_column("features", features)

    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    labelled_features = labelled_docs.mapInArrow(
        extract_features, "draw long, label double, features array<double>"
    )
    examples = collect_as_arrow(labelled_features).sort_by("draw")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy(), seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with a quality ``score`` between 0 and 1."""
    prefer_small_batches(docs.sparkSession)
    return deduplicate_by_id(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep documents scoring at least ``min_score``, preserving all columns. No text is shuffled."""
    prefer_small_batches(docs.sparkSession)
    return deduplicate_by_id(docs).filter(model.score(col("text")) >= min_score)
