"""Operators for versioned tables: for each key, the row with the highest `_version` is the current one."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from lakemirror.frames import union_all
from lakemirror.functions.times import instant
from lakemirror.model import EDIT_FLOW, OUTBOX_FLOW, Publication, Table
from lakemirror.operators.joins import (
    MAX_SALTED_KEYS,
    SAMPLE_ONE_IN,
    lookup_small_dimension,
)

# Tie-breaker for locally written versions: the source may reuse their version numbers, and then takes precedence.
_LOCAL_RANK_PENALTY = (
    f"CASE _flow WHEN '{EDIT_FLOW}' THEN 0.2 WHEN '{OUTBOX_FLOW}' THEN 0.1 ELSE 0 END"
)
SOURCE_PRIORITY_RANK = f"_version - {_LOCAL_RANK_PENALTY}"


def latest(versions: DataFrame, *key: str, order: str = "_version") -> DataFrame:
    """Return the latest version of each key, including tombstones. Supports streaming DataFrames.

    Rows with the same key and `order` are duplicates, so aggregating each column separately gives a consistent row.
    Unlike aggregating a struct, this allows column pruning, and it pre-aggregates hot keys before the shuffle.
    """
    agg_exprs = (
        expr(
            "max(_version) AS _version"
            if name == "_version"
            else f"max_by(`{name}`, {order}) AS `{name}`"
        )
        for name in versions.columns
        if name not in key
    )
    return versions.groupBy(*key).agg(*agg_exprs)


def latest_by_rank(
    versions: DataFrame, key: str, has_local_writes: bool = False
) -> DataFrame:
    """Window-based `latest` that shuffles the ordering value once per row instead of once per column. Batch only.

    Spark keeps only each task's top row per key before the shuffle, so hot keys are reduced here too.
    """
    order = (
        f"_version DESC, {_LOCAL_RANK_PENALTY}" if has_local_writes else "_version DESC"
    )
    ranked = versions.selectExpr(
        "*", f"row_number() OVER (PARTITION BY `{key}` ORDER BY {order}) AS _rank"
    )
    return ranked.filter("_rank = 1").drop("_rank")


def latest_by_range(
    versions: DataFrame, key: str, has_local_writes: bool = False
) -> DataFrame:
    """Range-partitioned `latest_by_rank`, so that sorting the result by key needs no second shuffle.

    To keep a hot key from skewing a partition, versions below its highest sampled version are dropped first, as they
    are already superseded. Sampling only affects how early rows are dropped; results are exact.
    """
    sampled = versions.filter(f"pmod(xxhash64(`{key}`, _version), {SAMPLE_ONE_IN}) = 0")
    stats = sampled.groupBy(col(key).alias("_hot")).agg(
        expr("count(*) AS _n"), expr("max(_version) AS _floor")
    )
    hot_keys = stats.filter("_n > 1").orderBy(desc("_n"), "_hot").limit(MAX_SALTED_KEYS)
    candidates = versions.join(
        broadcast(hot_keys), expr(f"`{key}` = _hot AND _version < _floor"), "left_anti"
    )
    return latest_by_rank(candidates.repartitionByRange(key), key, has_local_writes)


def live(versions: DataFrame, *key: str) -> DataFrame:
    """Return current, non-deleted rows. Filter on values only afterwards, or a superseded version may be selected."""
    return latest(versions, *key).filter("NOT _is_deleted")


def get_live_rows_as_of(
    versions: DataFrame, key: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the rows that were live just before each cutoff, tagged with a `cutoff` column, in a single pass."""
    cutoffs_sql = ", ".join(map(instant, cutoffs))
    later_cutoffs = f"filter(array({cutoffs_sql}), moment -> _committed_at IS NULL OR _committed_at < moment)"
    return live(
        versions.selectExpr("*", f"explode({later_cutoffs}) AS cutoff"), "cutoff", key
    )


def filter_versions_by_values(
    versions: DataFrame, key: str, values_df: DataFrame, repeats: bool = False
) -> DataFrame:
    """Return all versions, including superseded ones, that match `values_df`, a single column of distinct values.

    With few values this becomes a scan filter, so only matching rows are shuffled and deduplicated. Reduce the result
    to its latest versions only if the column is the key; otherwise it lacks later versions in which the value changed.
    For `repeats`, see `lookup_small_dimension`.
    """
    (column,) = values_df.columns
    return lookup_small_dimension(
        versions, values_df, column, f"{key}, _version", "left_semi", repeats
    )


class VersionedTables(ABC):
    """Published tables with their version history: a source, or a mirror at a point in time."""

    spark: SparkSession
    publication: Publication
    has_local_writes = False

    @abstractmethod
    def versions(self, name: str) -> DataFrame:
        """Return every version of every row, without duplicates."""

    def deliveries(self, name: str) -> DataFrame:
        """Return every version at least once, which can avoid a shuffle where duplicates are harmless."""
        return self.versions(name)

    @property
    def version_order(self) -> str:
        """The SQL expression that orders the versions of a key."""
        return SOURCE_PRIORITY_RANK if self.has_local_writes else "_version"

    def has(self, name: str) -> bool:
        return name in self.publication.names

    def latest(self, name: str) -> DataFrame:
        versions = self.deliveries(name)
        key = self.publication[name].key
        return (
            latest_by_rank(versions, key, has_local_writes=True)
            if self.has_local_writes
            else latest(versions, key)
        )

    def live(self, name: str) -> DataFrame:
        return self.latest(name).filter("NOT _is_deleted")

    def key_versions(self) -> DataFrame:
        """Return the version metadata of all tables, identified by `table_name` and `row_key`."""
        return union_all(
            select_version_keys(self.versions(table.name), table)
            for table in self.publication.tables
        )


def select_version_keys(
    versions: DataFrame, table: Table, *extra_exprs: str
) -> DataFrame:
    """Project versions to the key and metadata schema common to all tables, plus any SQL in `extra_exprs`."""
    key_exprs = (f"'{table.name}' AS table_name", f"`{table.key}` AS row_key")
    return versions.selectExpr(
        *key_exprs,
        "_version",
        "_is_deleted",
        "_op",
        "_flow",
        "_committed_at",
        *extra_exprs,
    )
