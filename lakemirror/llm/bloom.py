"""A bounded-size Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned

# The filter uses 128 KiB to 32 MiB. More keys raise the false positive rate but never cause false negatives.
MIN_ADDRESS_BITS, MAX_ADDRESS_BITS = 14, 22
_HASH_BIT_OFFSETS = (0, 6, 12, 18, 24, 30)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Keys must be uniformly distributed hashes.

    Each key sets a few bits in a single 64-bit block, so a lookup needs only one memory access.
    """

    address_bits: int
    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        address_bits = min(
            max(df.count().bit_length() + 1, MIN_ADDRESS_BITS), MAX_ADDRESS_BITS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        block_masks = (
            df.groupBy(shiftrightunsigned(key, 64 - address_bits))
            .agg(expr(f"bit_or({bitmask_sql})"))
            .toArrow()
        )
        blocks = np.zeros(2**address_bits, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(address_bits, blocks.view(np.uint64))

    def matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        blocks = self.blocks[(hashes >> (64 - self.address_bits)).view(np.int64)]
        indices = np.flatnonzero(blocks)
        for offset in _HASH_BIT_OFFSETS:
            indices = indices[
                blocks[indices] >> (hashes[indices] >> offset & 63) & 1 == 1
            ]
        return indices
