"""Format chat records as training text and audit the output with a round-trip parse."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct, to_json

from lakemirror.llm.chat.layouts import LAYOUTS, Layout, LayoutSelector, Turn
from lakemirror.llm.chat.template import parse, render, unescape
from lakemirror.llm.relational import join_narrow
from lakemirror.llm.tasks import map_rows
from lakemirror.storage.files import materialize

# Split conversations into parts of this many positions so that very long ones are distributed across tasks.
RECORDS_PER_PART = 1024

_FORMATTED_SCHEMA = """
    conv_id bigint, part bigint, piece int, is_split boolean, text string,
    loss_mask array<struct<start: bigint, end: bigint>>, layouts array<string>, rejected array<string>
"""
_AUDIT_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


def turns_to_records(turns: DataFrame) -> DataFrame:
    """Convert one row per turn (`conv_id`, `turn`, `role`, `text`) to records for `format_conversations`."""
    record = to_json(struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select(
        "conv_id", col("turn").alias("position"), record.alias("record")
    )


def format_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Apply the chat template to JSON records (`conv_id`, `position`, `record`) in any supported layout.

    Each record holds one or more turns and is ordered by `position` within its conversation. Returns one row per
    conversation with its `text`, the `loss_mask` over assistant text, the detected `layouts` and any `rejected`
    records (null, invalid JSON or unknown layout). Very long conversations span multiple rows, which should be
    concatenated in `part`, `piece` order; `is_split` marks conversations with multiple parts.

    Null roles and texts become empty strings, and text is never truncated. Null positions sort last, ties are broken
    by the JSON string, and duplicates are retained. Records with a null `conv_id` form a single conversation.
    """
    return _format_parts(_assign_parts(records), layouts)


def audit_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Format records, parse the training text back, and return counts and checksums for each conversation.

    `turns_sha256` hashes the role, newline, text and newline of each of the `n_turns` turns. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss mask, and `formatted_chars` is the total formatted length.
    """
    parts = _assign_parts(records)
    single_part, multi_part = (
        _format_parts(parts.filter(condition), layouts).drop("layouts", "rejected")
        for condition in ("NOT is_split", "is_split")
    )
    # Partial digests cannot be merged, so each split conversation is hashed in order within a single partition.
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_rows(single_part, _audit_partition, _AUDIT_SCHEMA).unionByName(
        map_rows(sorted_parts, _audit_partition, _AUDIT_SCHEMA)
    )


def _assign_parts(records: DataFrame) -> DataFrame:
    """Add each record's `part` number and an `is_split` flag for conversations with multiple parts."""
    parts = records.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(position) div {RECORDS_PER_PART}, {2**63 - 1}) AS part",
        "position",
        "record",
    ).withColumn("key", struct("conv_id"))
    split_keys = (
        parts.groupBy("key")
        .agg(expr("min(part) < max(part) AS is_split"))
        .filter("is_split")
    )
    return (
        join_narrow(parts, materialize(split_keys), "key", "left")
        .drop("key")
        .fillna({"is_split": False})
    )


def _format_parts(parts: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    sorted_parts = parts.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", asc_nulls_last("position"), "record"
    )
    return map_rows(
        sorted_parts, partial(_format_partition, layouts), _FORMATTED_SCHEMA
    )


def _format_partition(layouts: Sequence[Layout], rows: Iterator) -> Iterator[tuple]:
    selector = LayoutSelector(layouts)
    for (conv_id, part, is_split), part_rows in groupby(
        rows, attrgetter("conv_id", "part", "is_split")
    ):
        for piece, batch in enumerate(batched(part_rows, RECORDS_PER_PART)):
            parsed = [(row.record, *_read(selector, row.record)) for row in batch]
            text, mask = render(turn for _, _, turns in parsed for turn in turns)
            layout_names = sorted({name for _, name, _ in parsed if name})
            yield conv_id, part, piece, is_split, text, mask, layout_names, [
                record for record, name, _ in parsed if not name
            ]


def _read(selector: LayoutSelector, text: str | None) -> tuple[str | None, list[Turn]]:
    """Parse a JSON record and return its layout name and turns."""
    try:
        record = json.loads(text or "")
        layout = selector.select(record)
    except (ValueError, RecursionError):
        return None, []
    return (layout.name, layout.turns(record)) if layout else (None, [])


def _audit_partition(rows: Iterator) -> Iterator[tuple]:
    for conv_id, conversation_rows in groupby(rows, attrgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in conversation_rows:
            formatted_chars += len(row.text)
            for role, text in parse(row.text):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in row.loss_mask:
                text = unescape(row.text[span["start"] : span["end"]])
                loss_chars += len(text)
                loss_hash.update(text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
