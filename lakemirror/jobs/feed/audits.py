"""Change feed audits: missing changes, partially applied transactions, and churn by column and key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lakemirror.functions.scalars import matching_names_sql
from lakemirror.functions.times import utc_day
from lakemirror.model import Table
from lakemirror.operators.changes import decoded_column
from lakemirror.operators.ordered import previous, running
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source

# HyperLogLog sketches with 2 ** 14 buckets take about 16 kB and have a standard error below 1%.
SKETCH_BITS = 14


def change_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes by finding inserts of existing rows and updates or deletes of nonexistent rows.

    Each change is compared with the previous version of its key. The mirror stores these changes like any other, so
    only this report reveals that an intermediate change never arrived.
    """
    source = Source(spark, data_dir)
    with_previous = running(
        source.key_versions(),
        by=["table_name", "row_key"],
        order=["_version"],
        outline=source.outline(),
        previous_version=previous("_version"),
        existed=previous("NOT _is_deleted"),
    )
    return with_previous.filter("(_op = 'I') = (existed IS TRUE)").selectExpr(
        "_version AS lsn",
        "table_name",
        "row_key",
        "decode(_op, 'I', 'insert_on_live', 'U', 'update_on_missing', 'D', 'delete_on_missing') AS fault",
        "previous_version",
    )


def torn_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partially applied transactions, in which some changes were accepted and others rejected.

    These are easy to miss: an order that lacks one of its items still looks valid. Each row lists the tables with
    accepted and rejected changes to show what needs repair.
    """
    changes = (
        Source(spark, data_dir)
        .validated()
        .selectExpr(
            "txn_id", "lsn", "commit_ts", "table_name", "reason IS NULL AS sound"
        )
    )

    def matching_tables_sql(condition: str) -> str:
        return matching_names_sql(
            {
                name: f"bool_or({condition} AND table_name = '{name}')"
                for name in sorted(SHOP.names)
            }
        )

    transactions = (
        changes.distinct()
        .groupBy("txn_id")
        .agg(
            F.expr("min(lsn) AS first_lsn"),
            F.expr("max(commit_ts) AS commit_ts"),
            F.expr("count_if(sound) AS accepted_changes"),
            F.expr("count_if(NOT sound) AS rejected_changes"),
            F.expr(f"{matching_tables_sql('sound')} AS accepted_tables"),
            F.expr(f"{matching_tables_sql('NOT sound')} AS rejected_tables"),
        )
    )
    return transactions.filter("accepted_changes > 0 AND rejected_changes > 0")


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that modify each column by comparing every update with the previous row version.

    The feed contains only full row images, so it does not identify changed columns. The comparison uses decoded
    values rather than raw payload text, and skips updates of nonexistent rows.
    """
    source = Source(spark, data_dir)

    def to_string_array_sql(table: Table) -> str:
        """Build SQL that casts a row to an array of strings, so all tables can be processed in one pass."""
        column_types = {
            decoded_column(table, field.name): field.type for field in table.fields
        }
        lossless_exprs = (
            f"unix_micros({column})" if type_ == "timestamp" else column
            for column, type_ in column_types.items()
        )
        return f"array({', '.join(f'string({expr})' for expr in lossless_exprs)})"

    versions = source.key_versions(row=to_string_array_sql).withColumn(
        "row", F.expr("IF(_is_deleted, array(), row)")
    )
    with_previous = running(
        versions,
        ["table_name", "row_key"],
        ["_version"],
        source.outline(),
        before=previous("row"),
    )
    column_map_args = ", ".join(
        f"'{table.name}', array{tuple(table.field_names)}" for table in SHOP.tables
    )
    column_changes = with_previous.filter("_op = 'U' AND size(before) > 0").selectExpr(
        "table_name",
        "row_key",
        "_version",
        f"explode(filter(map({column_map_args})[table_name], (name, n) -> NOT (row[n] <=> before[n]))) AS column_name",
    )
    return column_changes.groupBy("table_name", "column_name").agg(
        F.expr("count(*) AS updates"),
        F.expr("count(DISTINCT row_key) AS rows_touched"),
        F.expr("max(_version) AS last_lsn"),
    )


def changed_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct changed keys per table, to help decide when to compact.

    A high ratio of changes to keys means many superseded versions. Keys are counted with mergeable HyperLogLog
    sketches, so the cumulative estimate needs no second pass. `changes` is exact.
    """
    changes = Source(spark, data_dir).changes("table_name", "row_key", "commit_ts")
    daily_stats = changes.groupBy("table_name", utc_day("commit_ts").alias("day")).agg(
        F.expr("count(*) AS changes"),
        F.expr(f"hll_sketch_agg(row_key, {SKETCH_BITS}) AS keys"),
    )
    cumulative_sketch = (
        "hll_union_agg(keys) OVER (PARTITION BY table_name ORDER BY day)"
    )
    return daily_stats.selectExpr(
        "table_name",
        "day",
        "changes",
        "hll_sketch_estimate(keys) AS keys_estimate",
        f"hll_sketch_estimate({cumulative_sketch}) AS keys_to_date_estimate",
    )


def hot_keys(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Find keys that account for at least `percent` percent of their table's changes, using exact counts.

    A constantly updated row bloats the mirror and slows every consumer, and usually indicates a bug in the source
    application.
    """
    key_counts = (
        Source(spark, data_dir)
        .changes("table_name", "row_key")
        .groupBy("table_name", "row_key")
        .count()
    )
    table_totals = key_counts.groupBy("table_name").agg(
        F.expr("sum(count) AS table_changes")
    )
    # Safe to broadcast: there is at most one row per published table.
    hot_key_counts = key_counts.join(broadcast(table_totals), "table_name").filter(
        f"count * 100 >= table_changes * {percent}"
    )
    return hot_key_counts.selectExpr(
        "table_name", "row_key", "count AS changes_estimate", "table_changes"
    )
