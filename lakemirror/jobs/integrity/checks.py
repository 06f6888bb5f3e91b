"""Constraint checks. Each returns the violating rows, so an empty result means the check passed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import parallel_map, union_all
from lakemirror.model import Table
from lakemirror.operators.changes import decoded_column
from lakemirror.operators.constraints import (
    assert_unique,
    find_rule_violations,
    find_missing_values,
    find_orphans,
    find_duplicate_values,
)
from lakemirror.operators.versions import latest
from lakemirror.shop import FOREIGN_KEYS, SHOP, UNIQUE_COLUMNS, VALUE_RULES
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every required column that is missing or null in an incoming insert or update.

    Such changes are quarantined, and this identifies the columns responsible. An `absent` field suggests a schema
    change, and a `null` field suggests a relaxed constraint.
    """
    return find_missing_values(Source(spark, data_dir).routed(), SHOP)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live rows with a negative amount, a quantity below one, or an unknown status or payment method.

    The mirror stores these values as is, and gold includes them. Violations corrected by a later version are not
    reported.
    """
    checked_columns = {column for rules in VALUE_RULES.values() for column in rules}
    source = Source(spark, data_dir).decoded(*VALUE_RULES, fields=checked_columns)
    return union_all(
        _with_table_name(
            name, find_rule_violations(source.live(name), SHOP[name].key, rules)
        )
        for name, rules in VALUE_RULES.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate category names, emails and SKUs among live rows. Fail if a primary key has multiple live rows.

    Comparison is exact, so values that differ in case or whitespace are distinct. A duplicate usually means that a
    delete or update was lost.
    """
    source = Source(spark, data_dir).decoded(
        *UNIQUE_COLUMNS, fields=UNIQUE_COLUMNS.values()
    )

    def check_column(name: str, column: str) -> DataFrame:
        key = SHOP[name].key
        live_rows = assert_unique(source.live(name).select(key, column), key)
        return _with_table_name(
            name,
            find_duplicate_values(live_rows, key, column).selectExpr(
                f"'{column}' AS column_name", "*"
            ),
        )

    return union_all(
        check_column(name, column) for name, column in UNIQUE_COLUMNS.items()
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned live rows, whose parent was deleted or never existed.

    Gold's joins silently drop these rows or leave their parent columns blank. Only the direct parent is checked, and
    an order item can produce two violations.
    """
    fk_columns = {
        SHOP[parent].key: partial(_field_or_null, SHOP[parent].key)
        for _, parent in FOREIGN_KEYS
    }
    versions = Source(spark, data_dir).key_versions(repeats=True, **fk_columns)
    # Most tables are both child and parent, so deduplicate them all in a single pass.
    latest_rows = materialize(
        latest(versions, "table_name", "row_key").select(
            "table_name", "row_key", "_is_deleted", *fk_columns
        )
    )

    def check_relationship(relationship: tuple[str, str]) -> DataFrame:
        child, parent = relationship
        children = latest_rows.filter(f"table_name = '{child}' AND NOT _is_deleted")
        parents = latest_rows.filter(f"table_name = '{parent}'").selectExpr(
            f"row_key AS {SHOP[parent].key}", "_is_deleted"
        )
        return _with_table_name(
            child, find_orphans(children, "row_key", parents, SHOP[parent].key)
        )

    return union_all(parallel_map(spark, check_relationship, FOREIGN_KEYS))


def _field_or_null(name: str, table: Table) -> str:
    return decoded_column(table, name) if name in table.field_names else "bigint(NULL)"


def _with_table_name(name: str, violations: DataFrame) -> DataFrame:
    return violations.selectExpr(f"'{name}' AS table_name", "*")
