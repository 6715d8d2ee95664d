"""Vectorized word tokenization and hashing for text batches, avoiding per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from floortally.llm.arrays import (
    split_batches_by_text_size,
    mix,
    concat_ranges,
    get_utf8_buffers,
)

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8, "little"))
_LONG_WORD_BYTES = 32


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that normalize text and map word separators to spaces.
VERBATIM = _build_translation_table(WHITE_SPACE)
LOWER_CASED = VERBATIM.lower()
LETTERS_AND_DIGITS = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()


@dataclass(frozen=True)
class Words:
    """Flattened word offsets for a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(empty, texts, space)
        )
        data = np.frombuffer(
            b"".join([padded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] + 1,
            np.searchsorted(starts, offsets),
            offsets[:-1] + 1,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every sliding window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunk(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            unused_bits = (np.maximum(8 - lengths, 0) << 3).view(np.uint64)
            return (chunks[starts] ^ _EIGHT_SPACES) << unused_bits >> unused_bits

        lengths = self.ends - self.starts
        hashes = mix(read_chunk(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ read_chunk(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def encode_words(
    batch: pa.RecordBatch, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words in ``text``, returning indices, distinct word hashes and word counts per text."""
    hashes = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for sub_batch in split_batches_by_text_size([batch]):
        words = Words.of(sub_batch["text"], translation_table)
        hashes.append(words.hashes().view(np.int64))
        counts.append(words.counts)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        encoded.dictionary.to_numpy(),
        np.concatenate(counts),
    )


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each half-open span of symbols, using prefix sums."""
    base = int(mix(np.zeros(1), seed)[0]) & ~7 | 5

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols) + 1, factor, np.uint64))

    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * compute_powers(base)[:-1], out=prefix_sums[1:])
    return mix(
        (prefix_sums.take(ends) - prefix_sums.take(starts))
        * compute_powers(pow(base, -1, 2**64)).take(starts),
        seed,
    )
