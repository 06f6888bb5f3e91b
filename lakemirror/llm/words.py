"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np

WHITE_SPACE = " \t\n\v\f\r"
PUNCTUATION_AND_SPACE = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _HASH_MULTIPLIER + right)


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of 2**bits entries."""
    return (hashes >> (64 - bits)).view(np.int64)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words on `separators`, with ASCII letters lowercased.

    Word indices are global across the batch; text `i` spans `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: list[bytes], separators: str = WHITE_SPACE):
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        self.raw = b" ".join([b"", *texts, b" " * 8])
        self.folded = self.raw.translate(translation_table)
        is_word_byte = np.frombuffer(self.folded, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = word_boundaries[::2] + 1
        self.ends = word_boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if long_words.size:
            tail_counts = (lengths[long_words] - 1) // 8
            tail_starts = np.cumsum(tail_counts) - tail_counts
            word_idx = np.repeat(long_words, tail_counts)
            offsets = 8 * (
                np.arange(len(word_idx)) - np.repeat(tail_starts, tail_counts) + 1
            )
            tail_chunks = (
                chunks[self.starts[word_idx] + offsets]
                & _BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                combine_hashes(offsets.view(np.uint64), tail_chunks), tail_starts
            )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every shingle of `width` words. Shingles do not cross text boundaries."""
        num_windows = max(len(self.starts) - width + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + num_windows]
        start_indices = np.flatnonzero(
            self.owners[:num_windows]
            == self.owners[width - 1 : width - 1 + num_windows]
        )
        return start_indices, mix64(hashes[start_indices])

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one position, using 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words from `start` to `stop` (exclusive), joined by single spaces."""
        return b" ".join(self.folded[self.starts[start] : self.ends[stop - 1]].split())
