import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from floortally.llm.chosen_path import ChosenPath
from floortally.llm.frames import scratch
from floortally.llm.jaccard_join import deduplicate_by_class, similarity_classes
from floortally.llm.large_clusters import split_clusters, prefix_shingles
from floortally.llm.shingles import SKETCH_SIZE
from tests.llm.corpora import Texts, index_by_id, generate_words, make_dirty_documents


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(words)
    )


def brute_force_clusters(texts: Texts) -> dict[int, tuple[int, int, int]]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(zip(*(tokens[i:] for i in range(5)))) or {tuple(tokens)}
        for doc_id, tokens in words.items()
    }
    classes, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted([classes[left], classes[right]])
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return {doc_id: (doc_id, classes[doc_id], link_counts[doc_id]) for doc_id in texts}


NUMBERED_WORDS = [f"w{i}" for i in range(200)]
TEXTS = {
    -3: "Two words",
    1: "two\nWORDS ",
    2: None,
    3: "",
    4: "",
    5: " ".join(NUMBERED_WORDS[:54]),
    6: " ".join(NUMBERED_WORDS[:44]),
    7: " ".join(NUMBERED_WORDS[100:154]),
    8: " ".join(NUMBERED_WORDS[100:143]),
    9: " ".join(generate_words(1, 40_000)),
    10: replace_random_words(generate_words(1, 40_000), 0, 300),
    **{
        100 + step: " ".join(generate_words(2, 400)[8 * step : 8 * step + 100])
        for step in range(12)
    },
    **{200 + i: " ".join(generate_words(3, 300)) for i in range(15)},
    **{
        300 + i: replace_random_words(generate_words(3, 300), i, 1 + i % 8)
        for i in range(50)
    },
    **{
        400 + i: " ".join(generate_words(4, 40) + generate_words(100 + i, 40))
        for i in range(30)
    },
}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "search": ChosenPath(brute_force_size=4, task_size=25, max_depth=2),
            "sets_per_block": 9,
        },
    ],
    ids=["in single tasks", "split over tasks"],
)
def test_classes_and_links_match_brute_force(spark, options):
    docs = make_dirty_documents(spark, TEXTS)
    expected = brute_force_clusters(TEXTS)
    classes = similarity_classes(docs, **options)
    assert index_by_id(classes) == expected
    assert [expected[doc_id][1:] for doc_id in (1, 4, 6, 8, 111)] == [
        (-3, 1),
        (2, 2),
        (5, 1),
        (8, 0),
        (100, 1),
    ]
    deduplicated = deduplicate_by_class(docs, classes)
    assert deduplicated.columns == docs.columns and set(index_by_id(deduplicated)) == {
        row[1] for row in expected.values()
    }


def test_texts_sharing_only_boilerplate_are_not_compared(spark):
    def fill_template(seed: int, length: int) -> str:
        return " ".join(NUMBERED_WORDS + [f"own{seed}x{i}" for i in range(length)])

    texts = {doc_id: fill_template(doc_id, 30 + doc_id) for doc_id in range(60)}
    texts |= {
        100: fill_template(5, 40),
        101: fill_template(5, 33),
        102: fill_template(50, 70),
    }
    members = spark.createDataFrame(
        texts.items(), "set_id long, text string"
    ).selectExpr("0L AS cluster", "*")
    with scratch(spark) as materialize:
        subclusters = (
            split_clusters(members.coalesce(2), 5, Fraction(4, 5), materialize)
            .select("set_id", "cluster")
            .collect()
        )
    expected = {
        doc_id: class_id
        for doc_id, class_id, n_links in brute_force_clusters(texts).values()
        if n_links
    }
    assert dict(subclusters) == expected == {5: 5, 100: 5, 101: 5, 50: 50, 102: 50}


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_prefix_shingle_for_any_centre(threshold):
    rng = np.random.default_rng(0)
    universe = np.arange(1, 13, dtype=np.uint64)
    for probabilities in rng.uniform([0.6, 0.6, 0], 1, (4000, 3)):
        left, right, centre = (
            universe[rng.random(len(universe)) < probability]
            for probability in probabilities
        )
        if len(np.intersect1d(left, right)) >= threshold * len(np.union1d(left, right)):
            smaller, larger = sorted([left, right], key=len)
            prefix, in_index_prefix = prefix_shingles(smaller, centre, threshold)
            assert np.isin(
                prefix[in_index_prefix], prefix_shingles(larger, centre, threshold)[0]
            ).any()


def test_run_count_meets_target_recall_at_threshold_and_max_depth():
    search = ChosenPath(recall=0.95)
    rng = np.random.default_rng(0)
    num_pairs = 3000
    # Each sketch is paired with an all-zero sketch, so the pair collides wherever the sketch is zero.
    sketches = (rng.random((num_pairs, SKETCH_SIZE)) > search.threshold).astype(
        np.uint32
    )
    pair_ids = np.repeat(np.arange(num_pairs), search.run_count())
    paths = rng.integers(2**62, size=len(pair_ids))
    for _ in range(search.max_depth):
        rows, children = search.children(paths, sketches[pair_ids])
        collides = (
            children == search.children(paths, np.zeros_like(sketches[pair_ids]))[1]
        )
        pair_ids = pair_ids[rows[collides]]
        paths = children[collides]
    is_match = (sketches[np.unique(pair_ids)] == 0).sum(
        axis=1
    ) >= search.min_agreement()
    assert is_match.sum() / num_pairs >= search.recall


def test_empty_table_has_no_classes(spark):
    result = similarity_classes(make_dirty_documents(spark, {}))
    assert (result.columns, result.count()) == (["doc_id", "class_id", "n_links"], 0)
