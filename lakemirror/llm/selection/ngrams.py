"""N-gram counting and smoothed probability estimation for blocks of encoded documents."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakemirror.llm.words import combine_hashes, mix64

# Reserved token IDs. BOUNDARY ends each document and pads the context of its first words. An out-of-vocabulary word
# maps to REPEATED_UNKNOWN if it repeats the previous word, and otherwise to an ID for its trailing punctuation, if any.
BOUNDARY, REPEATED_UNKNOWN, UNKNOWN = 1, 2, 3
FIRST_WORD_ID = UNKNOWN + len(string.punctuation) + 1
UNKNOWN_BY_LAST_BYTE = np.array(
    [UNKNOWN + string.punctuation.find(chr(byte)) + 1 for byte in range(256)]
)
WORD_BITS = 21
MAX_ORDER = 63 // WORD_BITS

# Start of the hash-based ID range, used for the rare words of a large vocabulary and any n-grams that contain them.
FIRST_HASHED_ID = 2**62

_CODEC = pa.Codec("zstd", 1)


def hashes_to_token_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 2).view(np.int64) | FIRST_HASHED_ID


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers by dropping unused high bytes, then byte-shuffling and compressing the rest."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return (len(values) << 4 | width).to_bytes(5) + _CODEC.compress(
        byte_planes.tobytes(), asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    count, width = divmod(int.from_bytes(packed[:5]), 16)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = (
        np.frombuffer(_CODEC.decompress(packed[5:], count * width), np.uint8)
        .reshape(width, -1)
        .T
    )
    return values.view("<i8").ravel()


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for an n-gram model trained on `tokens` tokens from `documents` documents.

    Each order is interpolated with the next lower order, which contributes `prior` pseudocounts per context. The higher
    order's weight never exceeds `max_trust`. Unigrams are interpolated with a uniform distribution over `vocabulary`.
    """

    tokens: int
    documents: int
    vocabulary: int
    prior: float
    max_trust: float = 0.7


class NgramBlock:
    """Index of the distinct n-grams up to `order` in a block of documents, given their concatenated token IDs."""

    def __init__(self, tokens: np.ndarray, order: int):
        self.is_first = np.roll(tokens == BOUNDARY, 1)
        self.owners = np.cumsum(self.is_first, dtype=np.int32) - 1
        # For each order, the index into `keys` of the n-gram ending at each token.
        self.places: list[np.ndarray] = []
        keys_by_order = []
        keys = tokens
        padding = BOUNDARY
        for context_length in range(order):
            if context_length:
                prefix = np.where(self.is_first, padding, np.roll(keys, 1))
                keys = prefix << WORD_BITS | tokens
                to_hash = np.flatnonzero((prefix | tokens) >= FIRST_HASHED_ID)
                keys[to_hash] = hashes_to_token_ids(
                    combine_hashes(
                        prefix[to_hash].view(np.uint64), tokens[to_hash].view(np.uint64)
                    )
                )
                padding = padding << WORD_BITS | BOUNDARY
            unique_keys, indices = np.unique(keys, return_inverse=True)
            self.places.append(
                (indices + sum(map(len, keys_by_order))).astype(np.int32)
            )
            keys_by_order.append(unique_keys)
        self.keys = np.concatenate(keys_by_order)

    def by_shard(self, shards: int) -> dict[int, np.ndarray]:
        """Hash-partition `keys` across the count table's shards, returning each non-empty shard's sorted indices."""
        shard_ids = ((mix64(self.keys.view(np.uint64)) >> 32) * shards >> 32).astype(
            np.uint16
        )
        indices_by_shard = np.split(
            np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))[:-1]
        )
        return {
            shard: indices
            for shard, indices in enumerate(indices_by_shard)
            if indices.size
        }

    def counts(self, doc_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in the documents selected by `doc_mask`."""
        token_mask = doc_mask[self.owners]
        return sum(
            np.bincount(indices[token_mask], minlength=len(self.keys))
            for indices in self.places
        )

    def own_counts(self) -> list[np.ndarray]:
        """For each order, return the within-document count of the n-gram ending at each token."""
        counts_by_order = []
        for indices in self.places:
            doc_ngram_keys = self.owners.astype(np.int64) << 32 | indices
            _, inverse, counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts_by_order.append(counts.astype(np.int32)[inverse])
        return counts_by_order

    def losses(
        self,
        counts: np.ndarray,
        in_doc_counts: list[np.ndarray],
        in_model: np.ndarray,
        model: Smoothing,
    ) -> np.ndarray:
        """Return each document's mean loss in nats per token, using leave-one-out counts where `in_model` is true."""
        doc_lengths = np.bincount(self.owners)
        token_mask = in_model[self.owners]
        context_counts = (model.tokens - doc_lengths * in_model)[self.owners]
        probs, max_weight = 1 / model.vocabulary, 1.0
        for indices, local_counts in zip(self.places, in_doc_counts, strict=True):
            ngram_counts = counts[indices] - local_counts * token_mask
            probs = probs + max_weight * (ngram_counts - context_counts * probs) / (
                context_counts + model.prior
            )
            context_counts = np.roll(ngram_counts, 1)
            max_weight = model.max_trust
            context_counts[self.is_first] = model.documents - in_model
        return -np.bincount(self.owners, np.log(probs)) / doc_lengths
