import numpy as np
import pyarrow as pa
import pytest

from floortally.llm.network import fit_temperature, fit_mlp
from floortally.llm.quality import fit_quality, filter_by_quality, score_quality
from floortally.llm.queries import quality_scores, read_table
from floortally.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)
from floortally.llm.saving import load_quality, save_quality
from tests.llm.corpora import index_by_id, generate_words, make_dirty_documents

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(doc_id: int, n_words: int = 150) -> str:
    """Generate clean text for even IDs and deliberately corrupted text for odd IDs."""
    words = generate_words(doc_id, n_words)
    if doc_id % 4 == 1:
        words = [f"{word.upper()}###" for word in words]
    elif doc_id % 4 == 3:
        words = [word for word in words[: n_words // 15] for _ in range(15)]
    return " ".join(words)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    held_out_df = (
        quality_scores(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .filter("held_out")
    )
    accuracy, brier = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy >= 0.97 and brier <= 0.02


def test_scores_depend_only_on_text_for_dirty_input(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id) for doc_id in range(160)}
    texts |= {
        200: None,
        201: "",
        202: "word",
        203: texts[0],
        204: " ".join(generate_words(1, 150_000)),
    }
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (0, 1),
        (1, 1),
        (None, 0),
        (130, None),
        (999, 0),
    ]
    docs = make_dirty_documents(spark, texts)
    model = fit_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_training_rows=100
    )
    scores = {
        doc_id: row.score
        for doc_id, row in index_by_id(score_quality(docs, model)).items()
    }
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] >= 0.5) == (doc_id % 2 == 0) for doc_id in range(120, 160)
    )
    assert (scores[200], scores[203]) == pytest.approx((scores[201], scores[0]))
    save_quality(spark, model, f"{tmp_path}/model")
    filtered_df = filter_by_quality(docs, load_quality(spark, f"{tmp_path}/model"), 0.5)
    assert filtered_df.columns == docs.columns and set(index_by_id(filtered_df)) == {
        key for key, score in scores.items() if score >= 0.5
    }


@pytest.mark.parametrize(
    "texts, labels, score",
    [({}, [], None), ({1: "a b"}, [], 1 / 2), ({1: "a"}, [(1, 1)], 2 / 3)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, texts, labels, score
):
    docs = make_dirty_documents(spark, texts)
    scores = score_quality(
        docs, fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        [score] * len(texts)
    )


def test_words_in_same_context_get_similar_vectors(spark):
    pets, tools = (
        [f"{category}{i}" for i in range(10)] for category in ("pet", "tool")
    )
    sentences = [f"feed {pet} daily" for pet in pets] + [
        f"sharpen {tool} first" for tool in tools
    ]
    vectors = learn_word_vectors(
        spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    )
    pooled = pool_word_vectors(pa.array(pets + tools), vectors)[:, :DIMENSIONS]
    assert (pooled[:5] @ pooled[5:10].T).mean() > (
        pooled[:5] @ pooled[10:].T
    ).mean() + 0.5


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = fit_mlp(features[:1000], labels[:1000])
    assert ((model.probabilities(features[1000:]) > 0.5) == labels[1000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=len(logits)) < logits).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)
