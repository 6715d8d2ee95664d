"""An FM-index (Ferragina and Manzini) over one shard's symbols. All query operations are vectorized."""

from dataclasses import dataclass

import numpy as np

from floortally.llm.arrays import changes, stable_argsort

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.ones_before = np.append(
            0, np.cumsum(np.bitwise_count(words), dtype=np.int64)
        )

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        return cls(np.packbits(padded, bitorder="little").view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


@dataclass(frozen=True)
class FMIndex:
    """The Burrows-Wheeler transform stored as a wavelet tree, plus a sampled suffix array.

    The tree is stored level by level, least significant bit first, with all left branches before all right
    ones. Its leaves are therefore in symbol order, so descending from row ``i`` along symbol ``c`` ends
    at the number of smaller symbols plus the rank of ``c`` before ``i``: the last-to-first (LF) mapping.
    """

    size: int
    levels: list[BitVector]
    sampled: BitVector
    positions: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "FMIndex":
        """Build an index over non-negative symbols. The last symbol must be unique."""
        suffixes = suffix_array(text)
        symbols = text.astype(np.int32).take(suffixes - 1)
        levels = []
        for level in range(max(int(text.max()).bit_length(), 1)):
            bits = (symbols & (1 << level)) != 0
            levels.append(BitVector.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        return cls(
            len(text), levels, BitVector.of(is_sampled), suffixes.compress(is_sampled)
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each span of ``symbols``, returning its first suffix array row and match count.

        A negative symbol matches nothing.
        """
        rows = np.tile([[0], [self.size]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step]
            interval = rows[:, active]
            for level, bits in enumerate(self.levels):
                interval = self._descend(bits, interval, symbol >> level & 1)
            rows[:, active] = interval * (symbol >= 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled row is reached."""
        text_positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled[rows]
            text_positions[pending[is_sampled]] = (
                self.positions[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for bits in self.levels:
                rows = self._descend(bits, rows, bits[rows])
        return text_positions

    def _descend(
        self, bits: BitVector, rows: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ranks = bits.rank(rows)
        return np.where(
            is_right, self.size - bits.ones_before[-1] + ranks, rows - ranks
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting only ties in each pass. The last symbol must be unique."""
    suffixes = np.arange(len(text))
    rank = text.astype(np.int64)
    tied_rows = suffixes.copy()
    tied_suffixes = suffixes.copy()
    prefix_len = 1
    while len(tied_suffixes):
        keys = rank.take(tied_suffixes), rank.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        order = stable_argsort(*keys)
        tied_suffixes = tied_suffixes.take(order)
        is_group_start = changes(*(key.take(order) for key in keys))
        suffixes[tied_rows] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied_rows = tied_rows.take(still_tied)
        tied_suffixes = tied_suffixes.take(still_tied)
        prefix_len = 2 * prefix_len
    return suffixes
