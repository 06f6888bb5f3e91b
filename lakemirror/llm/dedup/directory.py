"""The directory of an extendible hash index, which maps key ranges to buckets."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple


class Bucket(NamedTuple):
    """The range of keys whose first `depth` bits equal `prefix`."""

    prefix: int
    depth: int

    def span(self, depth: int) -> range:
        """Return the range of `depth`-bit prefixes covered by this bucket."""
        return range(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


class HashDirectory:
    """A directory with one slot per `depth`-bit prefix. Adjacent slots share a bucket until it is split."""

    def __init__(self) -> None:
        self.depth = 0
        self.slots = [Bucket(0, 0)]

    @classmethod
    def fitting(
        cls, prefix_loads: Mapping[int, int], resolution: int, capacity: float
    ) -> HashDirectory:
        """Build a directory by splitting buckets that exceed `capacity`, given the load per `resolution`-bit prefix.

        A bucket that covers a single prefix is not split further, even if it exceeds `capacity`.
        """
        cumulative = list(
            accumulate(
                (prefix_loads.get(prefix, 0) for prefix in range(2**resolution)),
                initial=0,
            )
        )
        directory = cls()
        pending = directory.buckets
        while pending:
            bucket = pending.pop()
            span = bucket.span(resolution)
            if (
                bucket.depth < resolution
                and cumulative[span.stop] - cumulative[span.start] > capacity
            ):
                pending += directory.split(bucket)
        return directory

    @property
    def buckets(self) -> list[Bucket]:
        """The distinct buckets, in key order."""
        return list(dict.fromkeys(self.slots))

    def split(self, bucket: Bucket) -> list[Bucket]:
        """Split a bucket on the next bit, doubling the directory first if the bucket has only one slot."""
        if bucket.depth == self.depth:
            self.slots = [slot_bucket for slot_bucket in self.slots for _ in range(2)]
            self.depth += 1
        children = [
            Bucket(prefix, bucket.depth + 1) for prefix in bucket.span(bucket.depth + 1)
        ]
        for child in children:
            span = child.span(self.depth)
            self.slots[span.start : span.stop] = [child] * len(span)
        return children
