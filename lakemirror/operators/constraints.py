"""Database constraint checks that return the violating rows, since the mirror does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.functions import payload
from lakemirror.model import Publication
from lakemirror.operators.joins import lookup


def find_missing_values(
    routed_changes: DataFrame, publication: Publication
) -> DataFrame:
    """Find required columns that are `absent` or `null` in parseable inserts and updates, once per change."""

    def null_check_sql(name: str) -> str:
        value_sql = f"members['{name}']"
        return f"CASE WHEN {value_sql} IS NULL THEN 'absent' WHEN is_variant_null({value_sql}) THEN 'null' END"

    checks = " ".join(
        f"WHEN '{table.name}' THEN map('{table.key}', IF(row_key IS NULL, 'null', NULL)"
        + "".join(
            f", '{field.name}', {null_check_sql(field.name)}"
            for field in table.fields
            if field.required
        )
        + ")"
        for table in publication.tables
    )
    failures_sql = f"map_filter(CASE table_name {checks} END, (name, problem) -> problem IS NOT NULL)"
    parsed = routed_changes.filter("op IN ('I', 'U')").withColumn(
        "members", payload.members()
    )
    violations = parsed.selectExpr(
        "lsn",
        "table_name",
        "row_key",
        f"explode(IF(members IS NULL, NULL, {failures_sql})) AS (column_name, problem)",
    )
    return violations.select(
        "lsn", "column_name", "table_name", "row_key", "problem"
    ).distinct()


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and violated rule. `rules` maps a column to a SQL comparison, such as `>= 0`."""
    checks = ", ".join(
        f"'{column}', IF(NOT (`{column}` {condition}), string(`{column}`), NULL)"
        for column, condition in rules.items()
    )
    unpivoted = df.selectExpr(
        f"`{key}` AS row_key",
        f"stack({len(rules)}, {checks}) AS (column_name, bad_value)",
    )
    return unpivoted.filter("bad_value IS NOT NULL")


def find_duplicate_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column` with its row count and minimum and maximum key."""
    value_counts = df.groupBy(expr(f"string(`{column}`) AS shared_value")).agg(
        expr("count(*) AS row_count"),
        expr(f"min(`{key}`) AS first_key"),
        expr(f"max(`{key}`) AS last_key"),
    )
    return value_counts.filter("row_count > 1 AND shared_value IS NOT NULL")


def assert_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Return the input rows with a lazy assertion that the key and required columns are not null."""
    required_cols = [
        table.key,
        *(field.name for field in table.fields if field.required),
    ]
    not_null_sql = " AND ".join(f"`{name}` IS NOT NULL" for name in required_cols)
    return df.filter(
        f"assert_true({not_null_sql}, 'a required column of {table.name} is null') IS NULL"
    )


def assert_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the input rows with a lazy assertion that `key` is unique. Adds no shuffle if already grouped by key."""
    non_key_aggs = (
        expr(f"any_value(`{name}`) AS `{name}`") for name in df.columns if name != key
    )
    counted = df.groupBy(key).agg(expr("count(*) AS _rows"), *non_key_aggs)
    return counted.filter(
        f"assert_true(_rows = 1, 'several rows have {key} ' || `{key}`) IS NULL"
    ).select(*df.columns)


def find_orphans(
    children: DataFrame, key: str, latest_parents: DataFrame, parent_key: str
) -> DataFrame:
    """Find child rows whose parent is `deleted` or `unknown`, given the latest parent versions including tombstones."""
    joined = lookup(
        children.select(key, parent_key),
        latest_parents.select(parent_key, "_is_deleted"),
        parent_key,
        key,
    )
    return joined.filter("_is_deleted IS NOT FALSE").selectExpr(
        f"`{key}` AS row_key",
        f"'{parent_key}' AS column_name",
        f"`{parent_key}` AS parent_key",
        "IF(_is_deleted, 'deleted', 'unknown') AS parent_state",
    )
