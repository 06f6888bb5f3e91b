"""Replication metadata for a mirror: tables, their columns, and the starting log sequence number (LSN)."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, replace

FIELD_TYPES = ("bigint", "int", "double", "boolean", "string", "timestamp")

# Names with a leading underscore are reserved for the mirror's metadata columns.
PLAIN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Flow names for changes made by the library itself: writes through the source's outbox, and direct mirror edits.
OUTBOX_FLOW = "local_writes"
EDIT_FLOW = "mirror_edits"


@dataclass(frozen=True)
class Field:
    """A non-key source column.

    A change without a valid value for a `required` field is rejected. An optional field defaults to null instead, or
    to the empty string if it is missing from the payload and `blank_if_absent` is set. `former_names` lists payload
    keys that still map to the field after a rename, newest first. `added` marks fields added from the change feed by
    schema evolution.
    """

    name: str
    type: str
    required: bool = True
    blank_if_absent: bool = False
    former_names: tuple[str, ...] = ()
    added: bool = False

    def __post_init__(self) -> None:
        for name in self.member_names:
            if not PLAIN_NAME.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain column name")
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"column {self.name} has type {self.type!r}; expected one of {', '.join(FIELD_TYPES)}"
            )

    @property
    def member_names(self) -> tuple[str, ...]:
        return (self.name, *self.former_names)


@dataclass(frozen=True)
class Table:
    """A source table with a 64-bit key. `source` is its name in the change feed and `name` its name in the mirror.

    For a table added to a running mirror, `start_lsn` is the LSN of that table's own snapshot.
    """

    name: str
    source: str
    key: str
    fields: tuple[Field, ...]
    start_lsn: int | None = None

    def __post_init__(self) -> None:
        if not PLAIN_NAME.fullmatch(self.name):
            raise ValueError(
                f"destination {self.name!r} must be a plain table name without a schema"
            )
        if not PLAIN_NAME.fullmatch(self.key):
            raise ValueError(f"{self.key!r} is not a plain column name")
        if len({column.lower() for column in self.columns}) < len(self.columns):
            raise ValueError(f"table {self.name} names a column twice")

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.field_names]

    @property
    def types(self) -> dict[str, str]:
        return {self.key: "bigint"} | {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {type_}" for name, type_ in self.types.items())

    def names_among(self, source_columns: Collection[str]) -> dict[str, str]:
        """Map each table column to its name in `source_columns`, omitting added columns missing from the source."""
        column_mapping = {self.key: self.key}
        for field in self.fields:
            matches = [name for name in field.member_names if name in source_columns]
            if matches or not field.added:
                column_mapping[field.name] = [*matches, field.name][0]
        return column_mapping

    def keeping(self, fields: Collection[str] | None) -> Table:
        """Return a copy with only the given fields, or with all fields if `fields` is None."""
        return replace(
            self,
            fields=tuple(
                field for field in self.fields if fields is None or field.name in fields
            ),
        )

    def retyped(self, name: str, type_: str) -> Table:
        fields = (
            replace(field, type=type_) if field.name == name else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def widened(self, column_types: dict[str, str]) -> Table:
        """Return a copy with the given columns appended. They are optional because older rows do not have them."""
        new_fields = (
            Field(name, type_, required=False, added=True)
            for name, type_ in column_types.items()
        )
        return replace(self, fields=(*self.fields, *new_fields))

    def renamed(self, old_name: str, new_name: str) -> Table:
        """Return a copy with one column renamed, replacing any optional column already called `new_name`.

        Changes may still refer to the column by `old_name`.
        """
        if old_name not in self.field_names:
            raise ValueError(f"table {self.name} has no column {old_name!r} to rename")
        fields = (
            (
                replace(
                    field,
                    name=new_name,
                    former_names=field.member_names,
                    blank_if_absent=False,
                )
                if field.name == old_name
                else field
            )
            for field in self.fields
            if field.name != new_name or field.required
        )
        return replace(self, fields=tuple(fields))


@dataclass(frozen=True)
class Publication:
    """The tables to replicate.

    The snapshot contains every change up to and including `snapshot_lsn`. Snapshot file names consist of
    `snapshot_prefix` followed by the destination table name.
    """

    tables: tuple[Table, ...]
    snapshot_lsn: int
    snapshot_prefix: str = ""

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.tables):
            raise ValueError("two source tables share a destination")
        if len({table.source for table in self.tables}) < len(self.tables):
            raise ValueError("a source table is listed twice")

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def __getitem__(self, name: str) -> Table:
        for table in self.tables:
            if table.name == name:
                return table
        raise KeyError(f"table {name} is not published")

    def start_lsn(self, name: str) -> int:
        """Return the LSN up to which the table's snapshot already includes all changes."""
        table_lsn = self[name].start_lsn
        return self.snapshot_lsn if table_lsn is None else table_lsn

    def copied_at(self, lsn: int) -> Publication:
        """Return a copy that reflects a new snapshot of all tables at `lsn`."""
        return replace(
            self,
            tables=tuple(replace(table, start_lsn=None) for table in self.tables),
            snapshot_lsn=lsn,
        )

    def only(self, *names: str) -> Publication:
        return replace(self, tables=tuple(self[name] for name in names))

    def with_table(self, updated: Table) -> Publication:
        """Return a copy in which `updated` replaces the table definition of the same name."""
        return replace(
            self,
            tables=tuple(
                updated if table.name == updated.name else table
                for table in self.tables
            ),
        )

    @classmethod
    def from_dict(cls, config: dict) -> Publication:
        """Deserialize a publication from its JSON representation, as produced by `dataclasses.asdict`."""

        def parse_field(spec: dict) -> Field:
            return Field(**spec | {"former_names": tuple(spec.get("former_names", ()))})

        tables = (
            Table(**spec | {"fields": tuple(map(parse_field, spec["fields"]))})
            for spec in config["tables"]
        )
        return cls(**config | {"tables": tuple(tables)})
