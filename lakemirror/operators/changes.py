"""Convert between change feed rows and typed row versions. These narrow transformations also support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from lakemirror.functions import payload, plain_payload
from lakemirror.functions.scalars import matching_names_sql
from lakemirror.model import Publication, Table

# Metadata columns appended to each row version. `_version` is the change's LSN, or 0 for a snapshot row, which has no
# operation, transaction, flow or commit time. `_carried` lists the optional columns that the source sent.
VERSION_SCHEMA = """
    _version bigint, _is_deleted boolean,
    _op string, _txn_id bigint, _flow string, _committed_at timestamp, _carried array<string>"""


def destination(publication: Publication) -> Column:
    """Return a feed row's destination table, or null if its source table is not published. Names must match exactly."""
    sources = lit([table.source for table in publication.tables])
    return try_element_at(
        map_from_arrays(sources, lit(publication.names)), "source_table"
    )


def route_changes(feed_df: DataFrame, publication: Publication) -> DataFrame:
    """Filter the feed to post-snapshot changes of published tables and add the destination `table_name`."""
    is_published = col("source_table").isin(
        [table.source for table in publication.tables]
    )
    start_lsns = {
        table.source: publication.start_lsn(table.name) for table in publication.tables
    }
    min_start_lsn = min(start_lsns.values(), default=publication.snapshot_lsn)
    filtered_df = feed_df.filter(is_published).filter(f"lsn > {min_start_lsn}")
    for source, start_lsn in start_lsns.items():
        if start_lsn > min_start_lsn:
            filtered_df = filtered_df.filter(
                (col("source_table") != source) | (col("lsn") > start_lsn)
            )
    return filtered_df.withColumn("table_name", destination(publication))


def decoded_column(table: Table, name: str) -> str:
    """Return the name of the column that `validate_changes` outputs for the given table field."""
    return f"{table.name}__{name}"


def validate_changes(routed_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Decode and validate each change.

    Adds `reason`, which is null for a valid change and otherwise the first of `unknown_op`, `missing_key`,
    `bad_payload` and `bad_column` that applies. For `bad_column`, `column_name` is the first required column without a
    value of the expected type. Each field gets its own `decoded_column`, so Spark can prune the unused ones.
    """
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {plain_payload.is_plain_sql(table)}"
        for table in tables
    )
    flagged_df = routed_df.selectExpr(
        "*",
        f"(op IN ('I', 'U') AND CASE table_name {when_clauses} END) IS TRUE AS _plain",
    )
    parse_exprs = ", ".join(
        f"IF(table_name = '{table.name}', {payload.decode_sql(table)}, NULL) AS {_parsed_column(table)}"
        for table in tables
    )
    # A generator blocks predicate pushdown. With a projection, each pushed-down filter would re-parse the payload.
    parsed_df = flagged_df.selectExpr(
        "*",
        f"inline_outer(IF(NOT _plain AND op IN ('I', 'U'), array(struct({parse_exprs})), NULL))",
    )
    is_malformed = " AND ".join(f"{_parsed_column(table)} IS NULL" for table in tables)
    invalid_column = (
        f"coalesce({', '.join(f'{_parsed_column(table)}.unfit' for table in tables)})"
    )
    return parsed_df.selectExpr(
        *routed_df.columns,
        *(field_expr for table in tables for field_expr in _decoded_field_exprs(table)),
        f"IF(row_key IS NULL, NULL, {invalid_column}) AS column_name",
        f"""CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
                 WHEN row_key IS NULL THEN 'missing_key'
                 WHEN _plain OR op = 'D' THEN NULL
                 WHEN {is_malformed} THEN 'bad_payload'
                 WHEN {invalid_column} IS NOT NULL THEN 'bad_column' END AS reason""",
    )


def _parsed_column(table: Table) -> str:
    return f"_parsed_{table.name}"


def _decoded_field_exprs(table: Table) -> list[str]:
    presence_exprs = {
        field.name: plain_payload.has_field_sql(field)
        for field in table.fields
        if not field.required
    }
    plain_exprs = {
        field.name: plain_payload.value_sql(field) for field in table.fields
    } | {"_carried": matching_names_sql(presence_exprs)}
    is_plain = f"_plain AND table_name = '{table.name}'"
    return [
        f"IF({is_plain}, {value_expr}, {_parsed_column(table)}.row.`{name}`) AS {decoded_column(table, name)}"
        for name, value_expr in plain_exprs.items()
    ]


def get_valid_changes(feed_df: DataFrame, publication: Publication) -> DataFrame:
    """Return the valid, decoded changes to store in the mirror. Redelivered changes are not deduplicated."""
    return validate_changes(
        route_changes(feed_df, publication), publication.tables
    ).filter("reason IS NULL")


def to_versions(valid_df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Convert a table's valid changes to full row versions, plus `extra_cols`. Deletes become key-only tombstones."""
    return valid_df.selectExpr(
        f"row_key AS `{table.key}`",
        *(f"{decoded_column(table, name)} AS `{name}`" for name in table.field_names),
        "lsn AS _version",
        "op = 'D' AS _is_deleted",
        "op AS _op",
        "txn_id AS _txn_id",
        "flow_name AS _flow",
        "commit_ts AS _committed_at",
        f"{decoded_column(table, '_carried')} AS _carried",
        *extra_cols,
    )


def get_table_versions(
    feed_df: DataFrame, publication: Publication, table_name: str
) -> DataFrame:
    """Return one table's row versions from the change feed, including duplicates."""
    return to_versions(
        get_valid_changes(feed_df, publication.only(table_name)),
        publication[table_name],
    )


def all_carried_sql(table: Table) -> str:
    """Return the SQL expression for the `_carried` list of a row that has every optional column."""
    return matching_names_sql(
        {field.name: "true" for field in table.fields if not field.required}
    )


def snapshot_versions(snapshot_df: DataFrame, table: Table) -> DataFrame:
    """Convert snapshot rows to version 0, which every change supersedes. Missing columns are filled with null."""
    snapshot_cols = snapshot_df.columns
    return snapshot_df.selectExpr(
        *(
            f"`{name}`" if name in snapshot_cols else f"{type_}(NULL) AS `{name}`"
            for name, type_ in table.types.items()
        ),
        "0L AS _version",
        "false AS _is_deleted",
        "string(NULL) AS _op",
        "bigint(NULL) AS _txn_id",
        "string(NULL) AS _flow",
        "CAST(NULL AS timestamp) AS _committed_at",
        f"{all_carried_sql(table.keeping(snapshot_cols))} AS _carried",
    )


def to_feed(versions_df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Convert row versions back to change feed rows, with `extra_cols` appended."""
    encoded_df = versions_df.withColumns(
        {"source_table": lit(table.source), "_payload": payload.encode(table)}
    )
    return encoded_df.selectExpr(
        "_version AS lsn",
        "_txn_id AS txn_id",
        "_flow AS flow_name",
        "_committed_at AS commit_ts",
        "source_table",
        "_op AS op",
        f"`{table.key}` AS row_key",
        "IF(_is_deleted, NULL, _payload) AS payload",
        *extra_cols,
    )
