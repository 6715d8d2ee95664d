"""Recompression (Jeż): alternating rounds of run compression and pair compression.

Each new symbol is a hash of the symbols it replaces, and a per-round hash of the symbol determines
whether it is the left or right half of a pair. All tasks therefore label and pair symbols consistently
without a shared dictionary. Identical passages compress identically except near their boundaries.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from floortally.llm.arrays import changes, mix
from floortally.llm.words import hash_spans


class Cores(NamedTuple):
    """Ranges of ``count`` consecutive windows, starting at ``first``, that share the core hash ``name``."""

    name: np.ndarray
    first: np.ndarray
    count: np.ndarray


def compute_window_cores(
    word_hashes: np.ndarray, starts: np.ndarray, window: int, min_words: int
) -> Cores:
    """Compute a core hash for each window of word hashes. Identical windows always get the same hash.

    A window's interior consists of the symbols that cannot be affected by words outside the window.
    It shrinks as symbols merge in each round. The core is the last interior spanning at least ``min_words``.
    """
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    first_start, last_start, low, high = starts, starts, starts, starts + window - 1
    cores = [Cores(word_hashes[:0], starts[:0], starts[:0])]
    for round_number in count():
        if not len(first_start):
            break
        if round_number % 2:
            merge_mask, may_merge_left, may_merge_right = _find_pair_merges(
                symbols, round_number
            )
        else:
            merge_mask, may_merge_left, may_merge_right = _find_run_merges(
                symbols, word_hashes, offsets, round_number
            )
        is_group_start = np.append(True, ~merge_mask)
        group_bounds = np.append(np.flatnonzero(is_group_start), len(symbols))
        group_ids = np.cumsum(is_group_start) - 1
        new_offsets = offsets.take(group_bounds)
        # Drop a boundary symbol from the interior if it could merge with a symbol outside it.
        new_low, new_high = (group_ids + may_merge_left).take(low), (
            group_ids - may_merge_right
        ).take(high)

        is_too_short = (
            new_offsets.take(new_high + 1) - new_offsets.take(new_low) < min_words
        )
        if is_too_short.any():
            finished, active = np.flatnonzero(is_too_short), np.flatnonzero(
                ~is_too_short
            )
            core_hashes = hash_spans(
                symbols, low[finished], high[finished] + 1, round_number
            )
            cores.append(
                Cores(
                    core_hashes,
                    first_start[finished],
                    last_start[finished] - first_start[finished] + 1,
                )
            )
            first_start, last_start, new_low, new_high = (
                column.take(active)
                for column in (first_start, last_start, new_low, new_high)
            )

        # Merge adjacent windows with the same interior into one range for the remaining rounds.
        is_range_start = changes(new_low, new_high)
        range_starts = np.flatnonzero(is_range_start)
        first_start, last_start = first_start.take(range_starts), last_start.compress(
            np.roll(is_range_start, -1)
        )
        low = new_low.take(range_starts)
        high = new_high.take(range_starts)
        symbols = _relabel_symbols(symbols, group_bounds, round_number)
        offsets = new_offsets
    return Cores(*map(np.concatenate, zip(*cores)))


def _find_run_merges(
    symbols: np.ndarray, word_hashes: np.ndarray, offsets: np.ndarray, round_number: int
) -> tuple[np.ndarray, ...]:
    """Return masks of the symbols that continue a run, that may merge left, and that may merge right."""
    merge_mask = symbols[1:] == symbols[:-1]
    if round_number == 0:
        return merge_mask, np.True_, np.True_
    # After round 0, the words bordering an interior lie inside its window and can rule out most equal neighbours.
    first_words = word_hashes.take(offsets[:-1])
    last_words = word_hashes.take(offsets[1:] - 1)
    return merge_mask, ~changes(last_words), np.roll(~changes(first_words), -1)


def _find_pair_merges(symbols: np.ndarray, round_number: int) -> tuple[np.ndarray, ...]:
    """Return masks of the symbols that complete a pair, that may merge left, and that may merge right."""
    is_left = (symbols * (mix(np.ones(1), round_number) | np.uint64(1))).view(
        np.int64
    ) < 0
    return is_left[:-1] & ~is_left[1:], ~is_left, is_left


def _relabel_symbols(
    symbols: np.ndarray, group_bounds: np.ndarray, round_number: int
) -> np.ndarray:
    labels = symbols.take(group_bounds[:-1])
    lengths = np.diff(group_bounds)
    merged = np.flatnonzero(lengths > 1)
    labels[merged] = mix(
        mix(labels[merged] + lengths[merged].view(np.uint64), round_number)
        + symbols[group_bounds[merged] + 1]
    )
    return labels
