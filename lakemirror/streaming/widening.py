"""Schema evolution: decide which payload fields become columns. All others stay in each version's `_overflow`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lower

from lakemirror.functions.payload import MAX_EXACT_IN_DOUBLE
from lakemirror.model import PLAIN_NAME, Table
from lakemirror.operators.evolution import infer_overflow_columns
from lakemirror.streaming.mirror_state import MirrorState

# A feed that encodes data in field names must not bloat a table. Further fields stay in `_overflow` unless declared.
MAX_GUESSED_COLUMNS = 256


def widen_schema(
    state: MirrorState, table: Table, changes: DataFrame, declared: Mapping[str, str]
) -> Table:
    """Return the table with columns for the new fields in `changes`, typed as `declared` or else by inference.

    A column inferred as bigint is widened to double in all stored versions when a fractional value arrives.
    """
    inferred = {
        field.name: field.type
        for field in table.fields
        if field.added and field.name not in declared
    }
    remaining_slots = MAX_GUESSED_COLUMNS - len(inferred)
    for name, first_lsn, type_ in _find_candidate_columns(
        table, changes, declared, inferred
    ):
        if name in inferred:
            table = _widen_to_double(state, table, name, first_lsn)
        elif name in declared or (
            remaining_slots > 0 and name.lower() not in map(str.lower, table.columns)
        ):
            remaining_slots -= name not in declared
            table = table.widened({name: declared.get(name, type_)})
            state.record_delta(
                table.name, name, "added", f"{table.types[name]} since lsn {first_lsn}"
            )
    return table


def _find_candidate_columns(
    table: Table,
    changes: DataFrame,
    declared: Mapping[str, str],
    inferred: Mapping[str, str],
) -> list[Row]:
    """Return fields that could add or widen a column: declared fields and type widenings first, then others by LSN."""
    name, existing = col("column_name"), [
        table.key,
        *(name for field in table.fields for name in field.member_names),
    ]
    bigint_columns = [column for column, type_ in inferred.items() if type_ == "bigint"]
    is_priority = name.isin(sorted(declared.keys() - existing)) | (
        name.isin(bigint_columns) & expr("type <=> 'double'")
    )
    # An all-null field has no type yet, and column names must differ by more than case.
    is_name_available = ~lower(name).isin(
        [column.lower() for column in [*existing, *declared]]
    )
    is_eligible = (
        col("type").isNotNull()
        & name.rlike(rf"^{PLAIN_NAME.pattern}\z")
        & is_name_available
    )
    candidates = (
        infer_overflow_columns(changes, table)
        .filter(is_priority | is_eligible)
        .orderBy(~is_priority, "first_lsn", name)
    )
    return candidates.limit(len(declared) + MAX_GUESSED_COLUMNS).collect()


def _widen_to_double(
    state: MirrorState, table: Table, name: str, first_lsn: int
) -> Table:
    """Cast a column to double, unless a stored value would lose precision."""
    stored = state.versions(table.name)
    if not stored.filter(
        ~col(name).between(-MAX_EXACT_IN_DOUBLE, MAX_EXACT_IN_DOUBLE)
    ).isEmpty():
        return table
    state.replace(table.name, stored.withColumn(name, col(name).cast("double")))
    state.record_delta(table.name, name, "widened", f"double since lsn {first_lsn}")
    return table.retyped(name, "double")
