"""Sketches of shingle sets: one-permutation MinHash with optimal densification (Shrivastava, 2017), and bitmaps."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from lakemirror.llm.words import TokenizedTexts, combine_hashes, mix64

_EMPTY = np.iinfo(np.uint64).max
_BITMAP_BITS_PER_SHINGLE = 8
_MAX_BITMAP_BITS = 2**17


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent` percent. With the default bands, the false negative rate (no shared bucket) is 1 in 50,000 for a
    pair at exactly 75% similarity, and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    bins_per_band: int = 5

    def is_similar(self, size_sum, difference):
        """Check the Jaccard threshold given two sets' summed sizes and symmetric difference size. Accepts arrays."""
        return 100 * (size_sum - difference) >= self.min_percent * (
            size_sum + difference
        )

    def are_near_copies(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts are near duplicates, using exact Jaccard similarity on unhashed shingles."""
        if left_text == right_text:
            return bool(left_text.strip())
        left = self._shingle_set(left_text)
        right = self._shingle_set(right_text)
        size_sum = len(left) + len(right)
        return size_sum > 0 and self.is_similar(
            size_sum, size_sum - 2 * len(left & right)
        )

    def _shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes. A text shorter than a shingle counts as one."""
        words = TokenizedTexts(texts)
        starts, hashes = words.shingles(self.shingle_words)
        sets = [
            _deduplicate_hashes(chunk)
            for chunk in np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
        ]
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            sets[text_idx] = combine_hashes(
                np.arange(len(word_hashes), dtype=np.uint64), word_hashes
            ).sum(keepdims=True)
        return sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minimum hash in each bin, with empty bins filled by densification."""
        bins = self.bands * self.bins_per_band
        hashes = np.concatenate(shingle_sets)
        flat_indices = np.repeat(
            np.arange(len(shingle_sets)) * bins,
            [len(shingles) for shingles in shingle_sets],
        )
        flat_indices += ((hashes & 0xFFFFFFFF) * bins >> 32).view(np.int64)
        min_hashes = np.full(len(shingle_sets) * bins, _EMPTY)
        np.minimum.at(min_hashes, flat_indices, hashes)
        return _densify(min_hashes.reshape(-1, bins))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in signatures.reshape(-1, self.bands, self.bins_per_band).transpose(
            2, 0, 1
        ):
            keys = combine_hashes(keys, values)
        return keys.view(np.int64)


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return an order-independent 128-bit fingerprint of a shingle set."""
    return shingles.sum().tobytes() + mix64(shingles).sum().tobytes()


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = min(
        max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length()),
        _MAX_BITMAP_BITS,
    )
    flip_counts = np.bincount(
        (shingles & (n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def folded_bitmaps(bitmaps: list[bytes], width: int) -> np.ndarray:
    """XOR-fold each bitmap to `width` bytes, one per row. Rows for narrower bitmaps are left as zeros."""
    matrix = np.zeros((len(bitmaps), width // 8), np.uint64)
    for row, bitmap in zip(matrix, bitmaps, strict=True):
        if len(bitmap) >= width:
            np.bitwise_xor.reduce(
                np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8), out=row
            )
    return matrix


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
    return sorted_hashes[is_first]


def _densify(sparse: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own fixed pseudorandom probe sequence."""
    is_filled = sparse != _EMPTY
    dense = sparse.copy()
    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in _probe_order(sparse.shape[1]):
        if not rows.size:
            break
        probed_values = sparse[rows, probes[bins]]
        dense[rows, bins] = probed_values
        still_empty = probed_values == _EMPTY
        rows, bins = rows[still_empty], bins[still_empty]
    return dense


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Return a matrix whose entry `[i, j]` is the bin that bin `j` probes on attempt `i`."""
    return np.argsort(
        mix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0
    )
