"""Columnar n-grams of word ids: the context columns, nearest word first, followed by the predicted word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floortally.llm.arrays import changes, mix, stable_argsort
from floortally.llm.parcels import Columns
from floortally.llm.vocabulary import END, START, Block


def extract_ngrams(
    block: Block, order: int, only_training: bool = False
) -> list[np.ndarray]:
    """Extract the n-gram ending at each word and at each document's ``END``, left-padding with ``START``."""
    codes, n_words = block.codes, block.n_words
    if only_training:
        codes = codes.compress(np.repeat(block.training > 0, n_words))
        n_words = n_words[block.training > 0]
    doc_ends = np.cumsum(n_words)
    columns = [np.insert(block.ids.take(codes), doc_ends, END)]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][doc_ends - n_words + np.arange(len(doc_ends))] = START
    return [*columns[1:], columns[0]]


def to_lower_order(ngrams: Columns) -> list[np.ndarray]:
    """Drop the most distant context word from each n-gram."""
    return [*ngrams[:-2], ngrams[-1]]


def hash_contexts(ngrams: Columns) -> np.ndarray:
    """Hash the context of each n-gram."""
    hashes = np.zeros(len(ngrams[0]), np.uint64)
    for column in reversed(ngrams[:-1]):
        hashes = extend_hashes(hashes, column)
    return hashes


def extend_hashes(context_hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Extend each context hash by one word. The result serves as both an n-gram hash and a next-order context hash."""
    return mix(context_hashes + word_ids.view(np.uint64))


def hash_ngrams(ngrams: Columns) -> np.ndarray:
    return extend_hashes(hash_contexts(ngrams), ngrams[-1])


def context_start_mask(ngrams: Columns) -> np.ndarray:
    """Return a mask marking the first n-gram of each context. The n-grams must be sorted."""
    return changes(np.zeros(len(ngrams[0]), bool), *ngrams[:-1])


def counted(
    columns: Columns, counts: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and their summed counts. ``counts`` defaults to 1 per row."""
    sort_order = stable_argsort(*columns)
    columns = [column.take(sort_order) for column in columns]
    last_indices = np.flatnonzero(np.roll(changes(*columns), -1))
    cumulative_counts = (
        last_indices + 1
        if counts is None
        else np.cumsum(counts.take(sort_order)).take(last_indices)
    )
    return [column.take(last_indices) for column in columns], np.diff(
        cumulative_counts, prepend=0
    )


def find(table: Columns, queries: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's context index and row index in a table of sorted, distinct n-grams, or -1 if missing.

    The columns are traversed as levels of a trie, with the queries sorted for cache locality.
    """
    sort_order = stable_argsort(*queries[:2])
    table_nodes = np.zeros(len(table[0]), np.int64)
    query_nodes = np.zeros(len(sort_order), np.int64)
    for table_words, query_words in zip(table, queries):
        context_nodes = query_nodes
        radix = max(table_words.max(), query_words.max(initial=0)) + 1
        table_keys = table_nodes * radix + table_words
        query_keys = query_nodes * radix + query_words.take(sort_order)
        is_new_key = changes(table_keys)
        table_nodes = np.cumsum(is_new_key) - 1
        table_keys = table_keys.compress(is_new_key)
        query_nodes = np.searchsorted(table_keys[:-1], query_keys)
        query_nodes[table_keys.take(query_nodes) != query_keys] = -1
    indices = np.empty((2, len(sort_order)), np.int64)
    indices[0, sort_order], indices[1, sort_order] = context_nodes, query_nodes
    return indices[0], indices[1]


def find_key_positions(lookup_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the small array ``lookup_keys``, or -1 if missing."""
    return pc.index_in(keys, pa.array(lookup_keys)).fill_null(-1).to_numpy()
