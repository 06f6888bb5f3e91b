"""The tables of a mirror as of one commit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, json_object_keys

from lakemirror.frames import union_all
from lakemirror.functions.times import now_micros
from lakemirror.model import Publication
from lakemirror.operators.changes import VERSION_SCHEMA, route_changes, validate_changes
from lakemirror.operators.joins import split_by_bloom_filter
from lakemirror.operators.repeats import CHANGE_ID, deduplicate_changes, with_origin
from lakemirror.operators.versions import (
    VersionedTables,
    latest_by_range,
    latest_by_rank,
)
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.storage.files import Location, materialize
from lakemirror.storage.store import StoreTransaction, TableNotFoundError, TableStore
from lakemirror.streaming.ranged import RangePartitionedTable

# Smaller batches span few files, so a full shuffle is cheap and distributes decoding across the cluster.
LARGE_BATCH_ROWS = 500_000

# Columns stored in addition to `VERSION_SCHEMA`: a JSON object of the payload fields that fit no column, and the
# time at which the version was first stored.
_STORAGE_COLUMNS = {"_overflow": "string(NULL)", "_synced_at": "current_timestamp()"}
_STORAGE_SCHEMA = "_overflow string, _synced_at timestamp"

# Internal tables. The hyphen prevents collisions with destination table names.
_QUARANTINE_TABLE = "log-quarantine"
_COUNTS_TABLE = "log-counts"
_OVERFLOW_TABLE = "log-overflow"
_POSITIONS_TABLE = "log-positions"
_STORED_TABLE = "log-stored"
_INTERNAL_SCHEMAS = {
    _QUARANTINE_TABLE: f"{FEED_SCHEMA}, table_name string, reason string, column_name string, deliveries bigint",
    _COUNTS_TABLE: """
        batch_id bigint, flow_name string, table_name string,
        inserts bigint, updates bigint, deletes bigint, blanked bigint, first_lsn bigint, last_lsn bigint""",
    _OVERFLOW_TABLE: """
        batch_id bigint, table_name string, column_name string,
        changes bigint, first_lsn bigint, recorded_at timestamp""",
    _POSITIONS_TABLE: "flow_name string, lsn bigint",
    _STORED_TABLE: "lsn bigint, is_local boolean",
}


class MirrorState(VersionedTables):
    """A consistent view of all tables, so a query never sees an order without the items from the same batch.

    Writes made through this object are not visible to other readers until `commit`.
    """

    def __init__(self, txn: StoreTransaction, default_publication: Publication) -> None:
        self.spark = txn.store.spark
        self.edition = txn
        stored_publication = txn.settings.get("publication")
        self.publication = (
            Publication.from_dict(stored_publication)
            if stored_publication
            else default_publication
        )
        self.has_local_writes = txn.settings.get("has_local_writes", False)
        self._stored_changes = RangePartitionedTable(txn, _STORED_TABLE, "lsn")

    @classmethod
    def empty(cls, store: TableStore, publication: Publication) -> MirrorState:
        """Create a new generation of empty tables. Committing it replaces everything in the store."""
        commit_no = store.open().number
        txn = StoreTransaction(store, commit_no, settings={"generation": commit_no + 1})
        for table in publication.tables:
            txn.declare(
                table.name, f"{table.schema}, {VERSION_SCHEMA}, {_STORAGE_SCHEMA}"
            )
        for name, schema in _INTERNAL_SCHEMAS.items():
            txn.declare(name, schema)
        return cls(txn, publication)

    def has(self, name: str) -> bool:
        return name in self.edition

    def require_tables(self) -> MirrorState:
        if missing := [name for name in self.publication.names if not self.has(name)]:
            raise TableNotFoundError(
                f"the destination lacks these tables: {', '.join(missing)}"
            )
        return self

    def versions(self, name: str) -> DataFrame:
        return self.edition.read(name)

    def latest(self, name: str) -> DataFrame:
        """Return the latest version of each key. The files are sorted by key, which makes ranking cheap."""
        return latest_by_rank(
            self.versions(name), self.publication[name].key, self.has_local_writes
        )

    def quarantine(self) -> DataFrame:
        """Return each invalid change as delivered, with its `reason` and its total `deliveries` across batches."""
        df = self.edition.read(_QUARANTINE_TABLE)
        return df.groupBy(*df.drop("deliveries").columns).agg(
            expr("sum(deliveries) AS deliveries")
        )

    def change_counts(self) -> DataFrame:
        """Return stored change counts per batch, flow and table.

        `blanked` counts changes that omitted a column and so set it to null.
        """
        return self.edition.read(_COUNTS_TABLE)

    def overflow_counts(self) -> DataFrame:
        """Return the number of changes with a payload field in `_overflow`, per batch, table and field."""
        return self.edition.read(_OVERFLOW_TABLE)

    def lag(self, feed: DataFrame) -> DataFrame:
        """Return the replication lag per flow: the highest LSN in `feed` minus the highest in completed batches."""
        combined = union_all(
            [
                feed.selectExpr("flow_name", "lsn AS arrived"),
                self.edition.read(_POSITIONS_TABLE),
            ]
        )
        positions = combined.groupBy("flow_name").agg(
            expr(
                f"greatest(max(arrived), {self.publication.snapshot_lsn}) AS latest_lsn_at_source"
            ),
            expr(
                f"greatest(max(lsn), {self.publication.snapshot_lsn}) AS latest_lsn_at_target"
            ),
        )
        return positions.selectExpr(
            "*", "latest_lsn_at_source - latest_lsn_at_target AS lsn_lag"
        )

    def unseen(self, feed: DataFrame, outline: DataFrame | None = None) -> DataFrame:
        """Return the deduplicated changes to published tables in `feed` that are not yet stored.

        `outline` is any DataFrame with the same `lsn` values that is cheaper to read.
        """
        routed = route_changes(feed, self.publication)
        stored_ids = self._stored_changes.matching(
            routed if outline is None else outline
        )
        return deduplicate_changes(routed).join(stored_ids, CHANGE_ID, "left_anti")

    def unseen_in_batch(
        self, feed: DataFrame, outline: DataFrame, folder: Location
    ) -> DataFrame:
        """Like `unseen`, but for a large batch only possible duplicates are shuffled.

        `outline` has the `lsn` of every feed row, including duplicates. Duplicate LSNs are written to the new `folder`.
        """
        if outline.count() < LARGE_BATCH_ROWS:
            return self.unseen(feed, outline)
        positions = union_all([outline, self._stored_changes.matching(outline)])
        duplicate_lsns = materialize(
            positions.groupBy("lsn").count().filter("count > 1").select("lsn"), folder
        )
        possible_duplicates, new_rows = split_by_bloom_filter(
            feed, duplicate_lsns, "lsn"
        )
        first_deliveries = with_origin(
            route_changes(new_rows, self.publication)
        ).selectExpr("*", "1L AS deliveries")
        return first_deliveries.unionByName(
            self.unseen(possible_duplicates, duplicate_lsns)
        )

    def backlog(self, feed: DataFrame) -> DataFrame:
        """Return the changes that syncing `feed` would store, filtering by LSN before any payloads are shuffled."""
        routed = route_changes(feed, self.publication)
        delivered_ids = with_origin(routed).select(*CHANGE_ID).distinct()
        missing_ids = materialize(
            delivered_ids.join(
                self._stored_changes.matching(routed), CHANGE_ID, "left_anti"
            )
        )
        candidates, _ = split_by_bloom_filter(routed, missing_ids, "lsn")
        pending = deduplicate_changes(candidates).join(
            missing_ids, CHANGE_ID, "left_semi"
        )
        return validate_changes(pending, self.publication.tables).filter(
            "reason IS NULL"
        )

    def append(self, name: str, versions: DataFrame) -> DataFrame:
        """Append versions to a table in one write, and return them as stored."""
        return self.edition.append(
            name,
            _with_storage_columns(versions).sortWithinPartitions(*self._order(name)),
        )

    def replace(self, name: str, versions: DataFrame) -> None:
        """Overwrite a table, globally sorted so that a lookup by key reads only one file."""
        self.edition.replace(
            name, _with_storage_columns(versions).orderBy(*self._order(name))
        )

    def compact(self, name: str) -> None:
        """Rewrite a table with only the latest version of each key."""
        self.replace(
            name,
            latest_by_range(
                self.versions(name), self.publication[name].key, self.has_local_writes
            ),
        )

    def remember(self, changes: DataFrame) -> None:
        """Record the IDs of stored changes, so duplicates are detected even after compaction drops the versions."""
        self._stored_changes.add(with_origin(changes).select(*CHANGE_ID))

    def advance(self, feed: DataFrame) -> None:
        """Record the highest LSN read from each flow."""
        self.edition.append(
            _POSITIONS_TABLE, feed.groupBy("flow_name").agg(expr("max(lsn) AS lsn"))
        )

    def set_aside(self, rejected: DataFrame) -> None:
        self.edition.append(
            _QUARANTINE_TABLE,
            rejected.select(*self.edition.schema(_QUARANTINE_TABLE).names),
        )

    def release(self, changes: DataFrame) -> None:
        """Remove changes from the quarantine table."""
        self.edition.replace(
            _QUARANTINE_TABLE,
            self.quarantine().join(changes, ["lsn", "flow_name"], "left_anti"),
        )

    def count_batch(self, accepted: DataFrame) -> None:
        counts = accepted.groupBy(self._batch_id(), "flow_name", "table_name").agg(
            expr("count_if(op = 'I') AS inserts"),
            expr("count_if(op = 'U') AS updates"),
            expr("count_if(op = 'D') AS deletes"),
            expr("count_if(blanks_column) AS blanked"),
            expr("min(lsn) AS first_lsn"),
            expr("max(lsn) AS last_lsn"),
        )
        self.edition.append(_COUNTS_TABLE, counts)

    def count_overflow(self, new_versions: Mapping[str, DataFrame]) -> None:
        if not new_versions:
            return
        overflow_fields = union_all(
            df.selectExpr(f"'{name}' AS table_name", "_version", "_overflow")
            for name, df in new_versions.items()
        ).withColumn("column_name", explode(json_object_keys("_overflow")))
        counts = overflow_fields.groupBy(
            self._batch_id(), "table_name", "column_name"
        ).agg(
            expr("count(*) AS changes"),
            expr("min(_version) AS first_lsn"),
            expr("now() AS recorded_at"),
        )
        self.edition.append(_OVERFLOW_TABLE, counts)

    def record_delta(self, name: str, column: str, delta: str, detail: str) -> None:
        entry = {
            "table_name": name,
            "column_name": column,
            "delta": delta,
            "detail": detail,
        }
        self.edition.record("delta", **entry, recorded_at=now_micros())

    def commit(self) -> MirrorState:
        self.edition.settings.update(
            publication=asdict(self.publication), has_local_writes=self.has_local_writes
        )
        self.edition.commit()
        return self

    def _order(self, name: str) -> tuple[str, str]:
        return self.publication[name].key, "_version"

    def _batch_id(self) -> Column:
        return expr(f"{self.edition.number + 1}L AS batch_id")


def _with_storage_columns(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        *(f"`{name}`" for name in versions.columns if name not in _STORAGE_COLUMNS),
        *(
            name if name in versions.columns else f"{default} AS {name}"
            for name, default in _STORAGE_COLUMNS.items()
        ),
    )
