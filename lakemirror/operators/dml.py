"""Set-based inserts, updates and deletes. Each returns new row versions to append and modifies nothing in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemirror.model import OUTBOX_FLOW, Table
from lakemirror.operators.changes import all_carried_sql


@dataclass(frozen=True)
class VersionMetadata:
    """SQL expressions for the LSN, transaction ID and commit time of each new version.

    `kept` lists the input columns to pass through to the output.
    """

    lsn: str | int
    txn_id: str | int
    committed_at: str
    kept: Sequence[str] = ()
    flow: str = OUTBOX_FLOW


def insert(
    rows: DataFrame, table: Table, stamp: VersionMetadata, **values: str | int
) -> DataFrame:
    """Build an insert per input row. Each column uses its SQL expression in `values`, or the matching input column."""
    return _versions(rows, table, "I", stamp, values)


def update(
    rows: DataFrame, table: Table, stamp: VersionMetadata, **assignments: str | int
) -> DataFrame:
    """Build a full new version of each given live row. Assignments are SQL expressions over the old row."""
    if table.key in assignments:
        raise ValueError("a key cannot be updated; delete the row and insert it again")
    return _versions(rows, table, "U", stamp, assignments)


def delete(rows: DataFrame, table: Table, stamp: VersionMetadata) -> DataFrame:
    """Build a key-only tombstone for each given live row."""
    return _versions(rows, table, "D", stamp, dict.fromkeys(table.field_names, "NULL"))


def _versions(
    rows: DataFrame,
    table: Table,
    op: str,
    stamp: VersionMetadata,
    values: dict[str, str | int],
) -> DataFrame:
    unknown_cols = values.keys() - set(table.columns)
    if unknown_cols:
        raise ValueError(
            f"table {table.name} has no column {', '.join(sorted(unknown_cols))}"
        )
    return rows.selectExpr(
        *(
            f"CAST({values.get(name, f'`{name}`')} AS {dtype}) AS `{name}`"
            for name, dtype in table.types.items()
        ),
        f"bigint({stamp.lsn}) AS _version",
        f"{op == 'D'} AS _is_deleted",
        f"'{op}' AS _op",
        f"bigint({stamp.txn_id}) AS _txn_id",
        f"'{stamp.flow}' AS _flow",
        f"{stamp.committed_at} AS _committed_at",
        f"IF({op == 'D'}, NULL, {all_carried_sql(table)}) AS _carried",
        *stamp.kept,
    )
