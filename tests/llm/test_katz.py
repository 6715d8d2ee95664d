import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from floortally.llm.arrays import mix
from floortally.llm.katz import (
    fit_katz,
    good_turing_discounts,
    plan_replication,
    score_documents,
)
from floortally.llm.saving import load_katz, save_katz
from floortally.llm.vocabulary import encode
from tests.llm.corpora import index_by_id, generate_words, make_dirty_documents

START, END = "start", "end"

TEXTS = {
    **{
        doc_id: " ".join(generate_words(doc_id, 20 + 3 * doc_id, 3000))
        for doc_id in range(1, 60)
    },
    **{
        100
        + i: f"{generate_words(i, 1)[0]} Hot PAIR {generate_words(-i - 99, 1)[0]} " * 9
        for i in range(80)
    },
    201: None,
    202: "",
    205: None,
    206: "always together " * 20,
    210: "always apart and NEVER seen",
    215: " ".join(generate_words(0, 60_000, 3000)),
    **{301 + i: "one and the same" for i in range(3)},
}
TRAINING_TEXTS = [text for doc_id, text in TEXTS.items() if doc_id % 5]
# This corpus is dominated by unseen n-grams of in-vocabulary words.
SKEWED_TEXTS = {
    **{i: "together hot same " * 20 for i in range(300)},
    300: " ".join(generate_words(999, 400, 3000)),
    301: None,
}


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + (text or "").encode().lower().split() + [END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order, self.seen = order, defaultdict(dict)
        self.weight = cache(self._weight)
        for length in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
            counts_by_context = defaultdict(dict)
            discounts = good_turing_discounts(Counter(counts.values()), 5)
            for (*context, word), count in counts.items():
                counts_by_context[tuple(context)][word] = count
            for context, word_counts in counts_by_context.items():
                discounted = {
                    word: count * discounts[min(count, 6)]
                    for word, count in word_counts.items()
                }
                total = sum(word_counts.values()) + (discounted == word_counts)
                self.seen[context] = {
                    word: mass / total for word, mass in discounted.items()
                }

    def probability(self, context: tuple, word) -> float:
        if word in self.seen[context]:
            return self.seen[context][word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(text, self.order)
        )

    def _weight(self, context: tuple) -> float:
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen[context])
            if context
            else 0
        )
        return (1 - sum(self.seen[context].values())) / (1 - lower_order_mass)


@pytest.fixture(scope="module")
def corpus(spark):
    return encode(make_dirty_documents(spark, TEXTS), training=col("doc_id") % 5 != 0)


@pytest.fixture(scope="module")
def model(corpus):
    # Use small partitions so the most frequent words and the "hot pair" bigram span several of them.
    return fit_katz(corpus, order=3, records_per_part=4000)


@pytest.fixture(scope="module")
def flooded(spark, corpus):
    return encode(
        make_dirty_documents(spark, SKEWED_TEXTS), vocabulary=corpus.vocabulary
    )


def test_discounts_follow_good_turing_and_fall_back_to_no_discount():
    assert good_turing_discounts({1: 120, 2: 40, 3: 20}, 2) == pytest.approx(
        [1, 1 / 3, 1 / 2, 1]
    )
    assert (
        good_turing_discounts({1: 7}, 2).tolist()
        == good_turing_discounts({}, 2).tolist()
        == [1, 1, 1, 1]
    )


def test_scores_match_reference_model(corpus, model):
    assert all(len(table.frequent.value[0]) for table in model.tables[:2])
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    actual = index_by_id(score_documents(model, corpus))
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in ngrams(text, 1))
    assert (
        corpus.vocabulary.train_tokens == counts.total()
        and actual.keys() == TEXTS.keys()
    )
    for doc_id, text in TEXTS.items():
        token_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        unigram_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert actual[doc_id][1:4] == (
            doc_id % 5 != 0,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert actual[doc_id][4:] == pytest.approx(
            (unigram_score, reference.score(text)), rel=1e-8
        )


def test_hot_key_broadcast_limit_does_not_change_scores(corpus, model):
    capped_model = fit_katz(corpus, order=2, records_per_part=4000, max_crowds=20)
    assert len(capped_model.tables[0].frequent.value[0]) < min(
        len(model.tables[0].frequent.value[0]), 20
    )
    actual = index_by_id(score_documents(capped_model, corpus))
    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    assert [actual[doc_id].score for doc_id in TEXTS] == pytest.approx(
        [*map(reference.score, TEXTS.values())], rel=1e-8
    )


def test_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    words = [*reference.seen[()], "unknown"]
    for context in [
        (),
        (START, START),
        (b"hot", b"pair"),
        (b"together", b"always"),
        (b"new", b"aa"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_new_corpus_with_replicated_pages(spark, model, tmp_path):
    save_katz(model, str(tmp_path))
    model = load_katz(spark, str(tmp_path))
    texts = {
        1: " ".join(generate_words(999, 400, 3000)),
        2: "hot pair unheard",
        3: None,
    }
    new_corpus = encode(make_dirty_documents(spark, texts), vocabulary=model.vocabulary)
    actual = index_by_id(score_documents(model, new_corpus, records_per_part=12))
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    assert [actual[doc_id].score for doc_id in texts] == pytest.approx(
        [*map(reference.score, texts.values())], rel=1e-8
    )


def test_skewed_unseen_ngram_lookups_are_balanced_across_replicas(model, flooded):
    for plan in plan_replication(model, flooded, records_per_part=1000):
        hot_pages, _, _ = plan.busy.value
        partitions = plan.choose(
            np.repeat(hot_pages, 6000), mix(np.arange(6000 * len(hot_pages)))
        )
        assert (
            1 <= len(hot_pages) <= 3
            and np.bincount(partitions).max() < 1300
            and partitions.max() < plan.route.parts
        )


def test_hot_page_replication_does_not_change_scores(model, flooded):
    actual = index_by_id(score_documents(model, flooded, records_per_part=1000))
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    expected = [*map(reference.score, SKEWED_TEXTS.values())]
    assert [actual[doc_id].score for doc_id in SKEWED_TEXTS] == pytest.approx(
        expected, rel=1e-8
    )


def test_fit_rejects_corpus_with_external_vocabulary(flooded):
    with pytest.raises(ValueError, match="vocabulary"):
        fit_katz(flooded)


def test_scores_match_reference_when_all_ngrams_are_frequent(spark):
    texts = {1: "a b", 2: None}
    corpus = encode(make_dirty_documents(spark, texts))
    actual = index_by_id(score_documents(fit_katz(corpus, order=2), corpus))
    reference = ReferenceKatzModel([*texts.values()], 2)
    assert [actual[doc_id].score for doc_id in texts] == pytest.approx(
        [*map(reference.score, texts.values())]
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: "never learnt"}], ids=["empty table", "nothing to learn from"]
)
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, texts):
    corpus = encode(make_dirty_documents(spark, texts), training=lit(None))
    scores = score_documents(fit_katz(corpus, order=2), corpus)
    assert scores.collect() == [(doc_id, False, 3, 0, 0.0, 0.0) for doc_id in texts]
