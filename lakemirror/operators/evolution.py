"""Schema evolution at the source, inferred from change payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, struct, to_json

from lakemirror.frames import literal_rows, union_all
from lakemirror.functions import payload, plain_payload
from lakemirror.model import Publication, Table
from lakemirror.operators.changes import decoded_column
from lakemirror.operators.ordered import as_of_join, following
from lakemirror.storage.files import materialize


def overflow(tables: Sequence[Table]) -> Column:
    """Return the rescued data of a validated change as a JSON object, or null if there is none.

    Rescued data covers payload fields that are not in the table schema and values that do not fit their optional
    column.
    """

    def overflow_sql(table: Table) -> str:
        # Only parse payloads that have enough commas to exceed the required fields and fail the plain-format check.
        num_required = sum(field.required for field in table.fields)
        may_have_extra_fields = (
            f"substring_index(payload, ',', {num_required}) <> payload"
        )
        needs_parsing = f"{may_have_extra_fields} AND NOT {plain_payload.is_plain_sql(table, unknown_members=False)}"
        return f"IF({needs_parsing}, {payload.rescued_data_json_sql(table)}, NULL)"

    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {overflow_sql(table)}" for table in tables
    )
    return expr(
        f"IF(reason IS NULL AND op <> 'D', CASE table_name {when_clauses} END, NULL)"
    )


def blanks_column(publication: Publication) -> str | None:
    """Build a SQL predicate for validated changes that omit a `blank_if_absent` column, or None if no table has one."""
    conditions = (
        f"table_name = '{table.name}' AND NOT array_contains({decoded_column(table, '_carried')}, '{field.name}')"
        for table in publication.tables
        for field in table.fields
        if field.blank_if_absent
    )
    return " OR ".join(conditions) or None


def infer_overflow_columns(changes: DataFrame, table: Table) -> DataFrame:
    """Return the `first_lsn` and inferred `type` of each `column_name` in the rescued data.

    Uses the most frequent type, widening bigint to double if any value is a double. The type is null if it cannot be
    inferred for any value.
    """
    values = changes.selectExpr(
        "lsn", f"explode({payload.rescued_data_sql(table)}) AS (column_name, member)"
    )
    typed = values.withColumn("type", payload.infer_column_type("member"))
    type_counts = typed.groupBy("column_name", "type").agg(
        expr("count(type) AS n"), expr("min(lsn) AS lsn")
    )
    mode_sql = "max_by(type, struct(n, type))"
    return type_counts.groupBy("column_name").agg(
        expr("min(lsn) AS first_lsn"),
        expr(
            f"IF({mode_sql} = 'bigint' AND bool_or(type = 'double'), 'double', {mode_sql}) AS type"
        ),
    )


def with_column_renamed(
    versions: DataFrame, table: Table, old: str, new: str
) -> DataFrame:
    """Rename a column across row versions, replacing its placeholder with null in versions that omitted it.

    If `new` has already been treated as an added column, its value takes precedence in versions that include it.
    """
    is_optional = any(
        field.name == old and not field.required for field in table.fields
    )
    value = (
        f"IF(array_contains(_carried, '{old}'), `{old}`, NULL)"
        if is_optional
        else f"`{old}`"
    )
    if new in table.columns:
        value = f"IF(array_contains(_carried, '{new}'), CAST(`{new}` AS {table.types[old]}), {value})"
    renamed = f"array_distinct(transform(_carried, carried -> IF(carried = '{old}', '{new}', carried)))"
    carried = renamed if is_optional else f"array_remove(_carried, '{new}')"
    return (
        versions.withColumns({old: expr(value), "_carried": expr(carried)})
        .drop(new)
        .withColumnRenamed(old, new)
    )


def schema_deltas(upserts: DataFrame, publication: Publication) -> DataFrame:
    """Detect added and dropped columns, given one row per insert or update with its column names in `carried`.

    A column is `added` at the first change that includes it, unless it is in the declared schema. It is `dropped` at
    the change after the last one that includes it, if there is such a change.
    """
    changes = materialize(upserts.select("table_name", "lsn", "commit_ts", "carried"))
    lsn_ranges = materialize(_get_column_lsn_ranges(changes, publication))
    added = lsn_ranges.filter("NOT declared").selectExpr(
        "*", "'added' AS delta", "first_change AS change"
    )
    dropped = _with_next_change(
        lsn_ranges.filter("NOT is_key AND lsn < table_lsn"), changes
    )
    deltas = union_all([added, dropped.selectExpr("*", "'dropped' AS delta")]).select(
        "table_name",
        "column_name",
        "delta",
        "change.lsn",
        "change.commit_ts",
        "carried_by",
    )
    return deltas.withColumn(
        "delta_info", to_json(struct("table_name", "column_name", "delta", "lsn"))
    )


def _get_column_lsn_ranges(changes: DataFrame, publication: Publication) -> DataFrame:
    """Return each declared or observed column's `first_change`, last `lsn` (0 if unseen) and its table's last LSN."""
    # Changes share only a few distinct column sets, so grouping first leaves very few rows to explode.
    column_sets = changes.groupBy("table_name", "carried").agg(
        expr(
            "struct(min(lsn) AS lsn, min_by(commit_ts, lsn) AS commit_ts) AS first_change"
        ),
        expr("max(lsn) AS lsn"),
        expr("count(*) AS carried_by"),
    )
    declared = literal_rows(
        changes.sparkSession,
        [
            (table.name, name, name == table.key)
            for table in publication.tables
            for name in table.columns
        ],
        "table_name string, column_name string, is_key boolean",
    )
    occurrences = union_all(
        [column_sets.withColumn("column_name", explode("carried")), declared]
    )
    lsn_ranges = occurrences.groupBy("table_name", "column_name").agg(
        expr("min(first_change) AS first_change"),
        expr("coalesce(max(lsn), 0) AS lsn"),
        expr("coalesce(sum(carried_by), 0) AS carried_by"),
        expr("count(is_key) > 0 AS declared"),
        expr("count_if(is_key) > 0 AS is_key"),
    )
    return lsn_ranges.join(
        _aggregate_per_table(changes, "max(lsn) AS table_lsn"), "table_name"
    )


def _with_next_change(columns: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `change`, the first change to each column's table after the column's `lsn`."""
    candidates = changes.join(
        _aggregate_per_table(columns, "min(lsn) AS earliest"), "table_name"
    ).filter("lsn > earliest")
    right = candidates.selectExpr("table_name", "lsn", "struct(lsn, commit_ts) AS mark")
    return as_of_join(
        columns,
        right,
        ["table_name"],
        "lsn",
        "column_name",
        outline=columns,
        change=following("mark"),
    )


def _aggregate_per_table(df: DataFrame, agg_sql: str) -> DataFrame:
    """Aggregate to one row per published table. The result is always small enough to broadcast."""
    return broadcast(df.groupBy("table_name").agg(expr(agg_sql)))
