"""Distributed counting of repeated n-grams for hosts that are too large for a single suffix array.

Pages are parsed into compressed groups and shuffled only once. Each group partitions its counts into shards by the hash
of host and n-gram, and each shard returns the aggregated totals. Most n-grams occur in only one group, so the first
exchange shuffles just a prefix of each hash. If no other group has that prefix, the local count is final; the remaining
candidates are counted by full hash in a second exchange. Each group emits at most one row per shard, so an n-gram that
appears on every page cannot overload its shard as a hot key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from lakemirror.frames import shuffle_partitions
from lakemirror.llm.selection.ngrams import pack, unpack
from lakemirror.llm.tasks import map_rows
from lakemirror.llm.web.blocks import Block, parse_page
from lakemirror.llm.words import TokenizedTexts, combine_hashes

PAGE_OVERHEAD_BYTES = 1024
TOKENS_PER_SHARD = 1_000_000

# Rough estimate for HTML. Only used to size the exchanges; it does not affect the totals.
BYTES_PER_TOKEN = 8

# Extra prefix bits beyond those needed to index all n-grams. Limits the prefix collision rate to 1 in 16.
SPARE_BITS = 4

_HASH_BITS = 63


class Page(NamedTuple):
    """A parsed page, with the total page count of its host."""

    page_id: int | None
    url: str | None
    host: str
    host_pages: int
    blocks: list[Block]

    def tokens(self) -> bytes:
        return b" ".join(block.tokens() for block in self.blocks)


def build_groups_with_counts(
    pages_df: DataFrame, total_bytes: int, min_run: int, max_pages: int, max_bytes: int
) -> DataFrame:
    """Batch pages (`page_id`, `url`, `host`, `host_pages`, `text`) into one row per group, with n-gram totals."""
    estimated_tokens = total_bytes // BYTES_PER_TOKEN
    shards = max(
        estimated_tokens // TOKENS_PER_SHARD, shuffle_partitions(pages_df.sparkSession)
    )
    bits = min(estimated_tokens.bit_length() + SPARE_BITS, _HASH_BITS)
    # Sort deterministically so that a retried task builds the same groups.
    sorted_df = pages_df.sortWithinPartitions("host", "page_id", "url", "text")
    parsed_df = map_rows(
        sorted_df,
        partial(_parse_page_groups, max_pages, max_bytes),
        "group string, pages binary",
    )
    groups_df = parsed_df.repartition(shards, "group").withColumns(
        {"min_run": lit(min_run), "bits": lit(bits)}
    )
    prefix_totals_df = _with_totals(
        groups_df, "prefix_groups", _prefix_counts, bits, shards
    )
    return _with_totals(
        prefix_totals_df, "run_pages", _candidate_ngram_counts, _HASH_BITS, shards
    )


def map_with_shared_counts(
    groups_df: DataFrame,
    work: Callable[[list[Page], np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `work` with each group's pages and, per token, the maximum host-wide page count of any covering n-gram."""
    return map_rows(groups_df, partial(_apply_to_groups, work), schema)


def _with_totals(
    groups_df: DataFrame, output_col: str, count: Callable, bits: int, shards: int
) -> DataFrame:
    """Add `output_col` with per-key sums across groups. `count` returns a group's sorted `bits`-bit keys and counts."""
    schema = "group string, shard int, counts binary"
    counts_df = map_rows(
        groups_df, partial(_shard_counts, count, bits, shards), f"{schema}, gaps binary"
    )
    totals_df = map_rows(
        counts_df.repartitionById(shards, "shard").sortWithinPartitions("shard"),
        _sum_shard_counts,
        schema,
    )
    counts_by_shard = sort_array(collect_list(struct("shard", "counts")))["counts"]
    group_totals_df = (
        totals_df.repartition(shards, "group")
        .groupBy("group")
        .agg(counts_by_shard.alias(output_col))
    )
    return groups_df.join(group_totals_df.hint("shuffle_hash"), "group", "left")


def _parse_page_groups(
    max_pages: int, max_bytes: int, rows: Iterator
) -> Iterator[tuple]:
    group, group_bytes, group_index = [], 0, 0
    for row in rows:
        if group and (
            len(group) >= max_pages or group_bytes + len(row.text) > max_bytes
        ):
            yield _serialize_group(group, group_index)
            group = []
            group_bytes = 0
            group_index = group_index + 1
        group.append(
            Page(row.page_id, row.url, row.host, row.host_pages, parse_page(row.text))
        )
        group_bytes += len(row.text) + PAGE_OVERHEAD_BYTES
    if group:
        yield _serialize_group(group, group_index)


def _serialize_group(pages: list[Page], group_index: int) -> tuple[str, bytes]:
    """Return a group's ID and compressed pages. The digest in the ID prevents joining to totals of different pages."""
    content = json.dumps(pages, ensure_ascii=False).encode()
    payload = len(content).to_bytes(8) + pa.Codec("zstd", 3).compress(
        content, asbytes=True
    )
    return (
        f"{TaskContext.get().partitionId()}-{group_index}-{blake2b(payload, digest_size=8).hexdigest()}",
        payload,
    )


def _deserialize_group(payload: bytes) -> list[Page]:
    content = pa.decompress(
        payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True
    )
    return [
        Page(*fields, list(map(Block._make, blocks)))
        for *fields, blocks in json.loads(content)
    ]


class _NgramIndex:
    """A group's n-grams: token offsets (`starts`), sorted distinct `hashes`, and the inverse index (`which`)."""

    def __init__(self, group: tuple) -> None:
        self.group = group
        self.pages = _deserialize_group(group.pages)
        tokenized = TokenizedTexts([page.tokens() for page in self.pages])
        self.owners = tokenized.owners
        self.starts, ngram_hashes = tokenized.shingles(group.min_run)
        host_hashes = TokenizedTexts(
            [page.host.encode().hex().encode() for page in self.pages]
        ).hashes
        hashes = (
            combine_hashes(host_hashes[self.owners[self.starts]], ngram_hashes) >> 1
        ).view(np.int64)
        self.hashes, self.which = np.unique(hashes, return_inverse=True)
        self.prefixes = self.hashes >> (_HASH_BITS - group.bits)
        self.opens_prefix = np.diff(self.prefixes, prepend=-1) != 0

    def page_counts(self) -> np.ndarray:
        """Count the distinct pages in this group that contain each hash."""
        occurrences = np.sort(self.which << 32 | self.owners[self.starts])
        return np.bincount(occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32)

    def unsettled(self) -> np.ndarray:
        """Return a mask of the hashes whose prefix also occurs in another group."""
        return (
            _unpack_totals(self.group.prefix_groups)[np.cumsum(self.opens_prefix) - 1]
            > 1
        )


def _unpack_totals(packed_totals: list[bytes] | None) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(unpack, packed_totals or ())])


def _prefix_counts(runs: _NgramIndex) -> tuple[np.ndarray, np.ndarray]:
    prefixes = runs.prefixes[runs.opens_prefix]
    return prefixes, np.ones_like(prefixes)


def _candidate_ngram_counts(runs: _NgramIndex) -> tuple[np.ndarray, np.ndarray]:
    is_candidate = runs.unsettled()
    return runs.hashes[is_candidate], runs.page_counts()[is_candidate]


def _shard_counts(
    count: Callable, bits: int, shards: int, rows: Iterator
) -> Iterator[tuple]:
    for row in rows:
        keys, counts = count(_NgramIndex(row))
        # Keys are range-partitioned, so concatenating the totals in shard order preserves the order of `keys`.
        bounds = np.searchsorted(
            (keys << (_HASH_BITS - bits) >> 32) * shards >> 31, np.arange(shards + 1)
        )
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            shard_slice = slice(bounds[shard], bounds[shard + 1])
            yield row.group, shard, pack(counts[shard_slice]), pack(
                np.diff(keys[shard_slice], prepend=0)
            )


def _sum_shard_counts(rows: Iterator) -> Iterator[tuple]:
    for shard, row_iter in groupby(rows, attrgetter("shard")):
        shard_rows = list(row_iter)
        counts = [unpack(row.counts) for row in shard_rows]
        _, inverse = np.unique(
            np.concatenate([unpack(row.gaps).cumsum() for row in shard_rows]),
            return_inverse=True,
        )
        totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)[inverse]
        for row, group_totals in zip(
            shard_rows,
            np.split(totals, np.cumsum(list(map(len, counts)))[:-1]),
            strict=True,
        ):
            yield row.group, shard, pack(group_totals)


def _apply_to_groups(work: Callable, rows: Iterator) -> Iterator[tuple]:
    for row in rows:
        ngrams = _NgramIndex(row)
        counts = ngrams.page_counts()
        counts[ngrams.unsettled()] = _unpack_totals(row.run_pages)
        shared_counts = np.ones(len(ngrams.owners), np.int64)
        page_counts = counts[ngrams.which]
        for offset in range(row.min_run):
            shared_counts[ngrams.starts + offset] = np.maximum(
                shared_counts[ngrams.starts + offset], page_counts
            )
        yield from work(ngrams.pages, shared_counts)
