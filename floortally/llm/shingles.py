"""Hashed word shingles, MinHash sketches and exact Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from floortally.llm.arrays import (
    split_batches_by_text_size,
    changes,
    mix,
    concat_ranges,
)
from floortally.llm.words import LOWER_CASED, Words, hash_spans

SKETCH_SIZE = 128

_PERMUTATIONS = mix(np.arange(SKETCH_SIZE)).astype(np.uint32) | np.uint32(1)
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``width`` words, even if empty, has one."""
    shingle_sets = []
    for batch in split_batches_by_text_size([pa.record_batch({"text": texts})]):
        words = Words.of(batch["text"], LOWER_CASED)
        widths = np.minimum(words.counts, width)
        shingle_counts = words.counts - widths + 1
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingles = hash_spans(
            words.hashes(), starts, starts + np.repeat(widths, shingle_counts)
        )
        for start, end in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
            doc_shingles = np.sort(shingles[start:end])
            shingle_sets.append(doc_shingles.compress(changes(doc_shingles)))
    return shingle_sets


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash sketch of each set. ``offsets`` gives the start of each set in ``shingles``."""
    hashes = shingles.astype(np.uint32)
    return np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in _PERMUTATIONS
        ]
    )


def jaccard_match_matrix(
    shingle_sets: list[np.ndarray], left: slice, right: slice, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the ``left``/``right`` set pairs with Jaccard similarity of at least ``threshold``.

    Intersection sizes come from multiplying binary incidence matrices over the shingles shared by some but not
    all sets. Shingles unique to one set are skipped, so the entry comparing a set with itself is not meaningful.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes)
    is_informative = (doc_freqs > 1) & (doc_freqs < len(shingle_sets))
    entries = np.flatnonzero(is_informative[codes])
    set_indices = set_indices[entries]
    columns = (np.cumsum(is_informative) - 1)[codes[entries]]

    intersection_sizes = np.full(
        (len(sizes[left]), len(sizes[right])), (doc_freqs == len(shingle_sets)).sum()
    )
    chunk_size = max(_MAX_MATRIX_CELLS // len(shingle_sets), 1)
    n_columns = is_informative.sum()
    for chunk_start in range(0, n_columns, chunk_size):
        chunk_entries = np.flatnonzero(
            (columns >= chunk_start) & (columns < chunk_start + chunk_size)
        )
        matrix = np.zeros(
            (len(shingle_sets), min(chunk_size, n_columns - chunk_start)), np.float32
        )
        matrix[set_indices[chunk_entries], columns[chunk_entries] - chunk_start] = 1
        intersection_sizes += (matrix[left] @ matrix[right].T).astype(np.int64)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def find_components(adjacency: np.ndarray) -> list[np.ndarray]:
    """Return the connected components of a symmetric adjacency matrix, excluding isolated nodes."""
    components, unvisited = [], adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        component = []
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            unvisited[frontier] = False
            component.extend(frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        if component:
            components.append(np.array(component))
    return components
