from collections import Counter

from floortally.llm.substrings import remove_repeated_spans
from tests.llm.corpora import Texts, index_by_id, generate_words, make_dirty_documents


def brute_force_substring_dedup(
    texts: Texts, window_size: int
) -> dict[int, list[bytes]]:
    words = {doc_id: (text or "").encode().split() for doc_id, text in texts.items()}
    ngrams = {
        doc_id: list(zip(*(doc_words[i:] for i in range(window_size))))
        for doc_id, doc_words in words.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    deduped_words = {}
    for doc_id, doc_ngrams in ngrams.items():
        removed = {
            start + i
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(window_size)
        }
        deduped_words[doc_id] = [
            word
            for position, word in enumerate(words[doc_id])
            if position not in removed
        ]
    return deduped_words


def test_substring_dedup_matches_brute_force(spread_out):
    passage = generate_words(0, 90)
    texts = {
        -5: " ".join(generate_words(1, 50) + passage + generate_words(2, 7)),
        2**62: "\t\n".join(generate_words(3, 3) + passage[10:45]),
        1: " ".join(["just", *passage[50:84], "short"]),
        2: " ".join(passage).upper(),
        3: " ".join(generate_words(4, 40) + ["between"] + generate_words(4, 40)),
        4: "la " * 35,
        5: "ho " * 36,
        6: "tick tock " * 30,
        7: None,
        8: "",
        9: " \n ",
        10: " ".join(generate_words(5, 150_000) + passage[40:]),
        11: " ".join(generate_words(6, 60)[:20]),
        12: " ".join(generate_words(6, 60)[20:40]),
        13: " ".join(generate_words(6, 60)),
        **{100 + i: " ".join(generate_words(7, 45)) for i in range(30)},
    }
    actual = index_by_id(remove_repeated_spans(make_dirty_documents(spread_out, texts)))
    expected = brute_force_substring_dedup(texts, 35)
    assert {
        doc_id: row.text.encode().split() for doc_id, row in actual.items()
    } == expected
    assert all(
        row.n_words - row.n_removed == len(expected[doc_id])
        for doc_id, row in actual.items()
    )
    assert [actual[doc_id].n_removed for doc_id in (2**62, 1, 2, 3, 4, 5, 13)] == [
        35,
        0,
        0,
        80,
        0,
        36,
        0,
    ]
    assert actual[3].text == " between " and actual[1].text == texts[1]


def test_substring_dedup_handles_empty_input(spark):
    result = remove_repeated_spans(make_dirty_documents(spark, {}))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "n_words", "n_removed"],
        0,
    )
