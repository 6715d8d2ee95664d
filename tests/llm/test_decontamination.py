import re

import pytest

from floortally.llm.decontamination import (
    build_index,
    find_contamination,
    remove_contamination,
    search_index,
)
from tests.llm.corpora import index_by_id, generate_words, make_dirty_documents

QUESTION = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[10:25]).upper()),
    (3, "Über-short item?"),
    (4, "?!"),
    (5, None),
    (6, "na " * 14),
    (None, "nameless"),
]
TEXTS = {
    0: "Intro: " + "\n".join(QUESTION) + ". The end",
    1: " ".join(QUESTION[:12]),
    2: " ".join(QUESTION[12:24]),
    3: " ".join(generate_words(1, 247) + QUESTION[:13]),
    4: " ".join(generate_words(1, 248) + QUESTION[:13]),
    5: "Über short_ITEM",
    6: "über short item",
    7: None,
    8: "",
    9: "na " * 500,
    10: " ".join(generate_words(2, 200_000) + ["nameless"] + QUESTION[5:20]),
    -11: "Über short_ITEM",
}


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        size = min(len(item), 13)
        ngrams = [item[start : start + size] for start in range(len(item) - size + 1)]
        for start in (start for start, word in enumerate(words) if word in item):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        matched_positions,
        sorted(map(str, item_ids - {None})),
        len(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize(
    "find",
    [
        pytest.param(find_contamination, id="at once"),
        pytest.param(
            lambda docs, items: find_contamination(docs, items, block_bytes=100),
            id="benchmark in blocks",
        ),
        pytest.param(
            lambda docs, items: search_index(build_index(docs, 300), items),
            id="index of tiny shards",
        ),
    ],
)
def test_contamination_matches_brute_force(spark, find):
    docs = make_dirty_documents(spark, TEXTS)
    findings = find(docs, benchmark(spark, BENCHMARK_ITEMS))
    actual = index_by_id(findings)
    assert {
        doc_id: (
            row.n_words,
            {pos for span in row.spans for pos in range(*span)},
            *row[3:],
        )
        for doc_id, row in actual.items()
    } == {doc_id: brute_force_contamination(text) for doc_id, text in TEXTS.items()}
    assert (
        actual[0].item_ids == ["10", "2"]
        and actual[3].contaminated
        and not actual[4].contaminated
    )
    cleaned = index_by_id(remove_contamination(docs, findings))
    assert (cleaned[0].text, cleaned[6].text) == ("Intro: . The end", TEXTS[6])


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_dirty_documents(spark, {}), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    findings = find_contamination(
        make_dirty_documents(spark, {1: "a b", 2: None}), benchmark(spark, [])
    )
    assert index_by_id(findings) == {
        1: (1, 2, [], [], 0, False),
        2: (2, 0, [], [], 0, False),
    }
