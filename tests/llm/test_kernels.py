"""The work inside tasks, against plain Python."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floortally.llm.arrays import (
    split_batches_by_text_size,
    merge_spans,
    mix,
    stable_argsort,
    align_batches_to_groups,
)
from floortally.llm.fm_index import FMIndex, suffix_array
from floortally.llm.ngrams import counted, find
from floortally.llm.parcels import pack_columns, unpack_columns
from floortally.llm.recompression import compute_window_cores
from floortally.llm.shingles import jaccard_match_matrix
from floortally.llm.words import LETTERS_AND_DIGITS, VERBATIM, Words, hash_spans

fast_settings = settings(max_examples=60, deadline=None, derandomize=True)
longs = st.integers(-(2**63), 2**63 - 1)


@fast_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**20, 2**40 + 1, 2**63 - 1])] * 3)))
def test_rows_of_any_width_are_sorted_stably(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert stable_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@fast_settings
@given(st.lists(longs), st.lists(longs))
def test_packed_columns_come_back_unchanged(one, other):
    parcels = [
        pa.scalar(pack_columns([np.array(v, np.int64), np.array(sorted(v), np.int64)]))
        for v in (one, other)
    ]
    assert [column.tolist() for column in unpack_columns(*parcels)] == [
        one + other,
        sorted(one) + sorted(other),
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_cover_the_same_and_do_not_touch(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    firsts, ends = merge_spans(starts, starts + lengths)
    assert {at for span in zip(firsts, ends) for at in range(*span)} == {
        s + i for s, n in spans for i in range(n)
    }
    assert (firsts[1:] > ends[:-1]).all()


@fast_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB\0é \n\v.\xa0", "x" * 7, "y" * 31])).map("".join),
        min_size=1,
    )
)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    for alphabet, words_of in (
        (VERBATIM, lambda text: text.encode().split()),
        (
            LETTERS_AND_DIGITS,
            lambda text: re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()),
        ),
    ):
        words = Words.of(pa.array(texts), alphabet)
        expected = [word for text in texts for word in words_of(text)]
        assert words.counts.tolist() == [len(words_of(text)) for text in texts]
        assert (
            len(set(zip(expected, words.hashes())))
            == len(set(expected))
            == len(set(words.hashes()))
        )


def test_spans_have_equal_hashes_exactly_if_they_are_equal():
    symbols = np.random.default_rng(0).integers(2, size=300)
    starts, ends = np.array(
        [(start, start + size) for start in range(290) for size in range(1, 11)]
    ).T
    contents = [tuple(symbols[s:e]) for s, e in zip(starts, ends)]
    hashes = hash_spans(mix(symbols), starts, ends)
    assert len(set(zip(contents, hashes))) == len(set(contents)) == len(set(hashes))


def test_batches_are_recut_without_losing_or_splitting_anything():
    batch = pa.record_batch(
        {
            "text": ["a" * size for size in (0, 5, 90, 3, 3, 0)],
            "key": [1, 1, 1, 1, 2, 3],
        }
    )
    pieces = list(split_batches_by_text_size([batch[:0], batch], 10))
    assert len(pieces) > 1 and pa.concat_batches(pieces) == batch
    groups = [
        whole[rows]["key"].to_pylist()
        for whole, slices in align_batches_to_groups(pieces, ["key"])
        for rows in slices
    ]
    assert groups == [[1, 1, 1, 1], [2], [3]]


def test_equal_windows_get_equal_cores_whatever_surrounds_them():
    draw = random.Random(1)
    for window, letters in ((1, 2), (4, 2), (12, 2), (12, 3), (35, 2), (35, 50)):
        motifs = [
            draw.choices(range(letters), k=draw.choice([1, 2, 3, 7, 45]))
            for _ in range(12)
        ]
        names = {}
        for _ in range(3):
            text = [
                word
                for _ in range(150)
                for word in draw.choice(motifs) * draw.choice([1, 1, 2, 20])
            ]
            cores = compute_window_cores(
                mix(np.array(text)),
                np.arange(len(text) - window + 1),
                window,
                max(window // 4, 1),
            )
            starts = [
                (name, first + step)
                for name, first, count in zip(*cores)
                for step in range(count)
            ]
            assert sorted(start for _, start in starts) == list(
                range(len(text) - window + 1)
            )
            assert all(
                names.setdefault(tuple(text[start : start + window]), name) == name
                for name, start in starts
            )


def test_cores_are_far_fewer_than_windows_and_rarely_shared_by_chance():
    cores = compute_window_cores(
        mix(np.random.default_rng(0).integers(50, size=20_034)),
        np.arange(20_000),
        35,
        8,
    )
    assert 0.99 * len(cores.name) < len(set(cores.name)) < 6000


@fast_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_index_finds_and_locates_every_occurrence(symbols, pattern):
    text = [*symbols, 3, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex.of(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@fast_settings
@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=3, max_size=6))
def test_similarity_is_exact_at_the_threshold(sets):
    found = jaccard_match_matrix(
        [np.array(sorted(members)) for members in sets],
        slice(2),
        slice(2, None),
        Fraction(4, 5),
    )
    assert found.tolist() == [
        [5 * len(one & other) >= 4 * len(one | other) for other in sets[2:]]
        for one in sets[:2]
    ]


@fast_settings
@given(*[st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=1)] * 2)
def test_ngrams_and_their_contexts_are_found(known, asked):
    grams, counts = counted(list(np.array(known).T))
    rows = sorted(set(known))
    contexts = sorted({gram[:2] for gram in known})
    assert counts.tolist() == [known.count(gram) for gram in rows]
    assert [column.tolist() for column in find(grams, list(np.array(asked).T))] == [
        [contexts.index(gram[:2]) if gram[:2] in contexts else -1 for gram in asked],
        [rows.index(gram) if gram in rows else -1 for gram in asked],
    ]
