"""The mirror: one append-only table of row versions per published table.

A batch of feed rows is routed, deduplicated against stored changes, decoded and staged as files. Each table is then
loaded from its staged files. A single atomic commit makes everything visible: the versions of every table, the
quarantined changes, the counts, any new columns, and the stream's position.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import parallel_map, run_concurrently, union_all
from lakemirror.functions.times import now_micros
from lakemirror.model import Publication, Table
from lakemirror.operators.changes import get_valid_changes, snapshot_versions
from lakemirror.operators.constraints import assert_not_null
from lakemirror.operators.evolution import with_column_renamed
from lakemirror.sources.snapshots import SnapshotSource
from lakemirror.storage.files import Location, materialize, temporary_folder
from lakemirror.storage.store import TableStore
from lakemirror.streaming.batches import Batch, process_available, start
from lakemirror.streaming.events import EventLog, MirrorPaused
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.streaming.staging import StagedBatch
from lakemirror.streaming.widening import widen_schema


class Mirror:
    """A mirror stored under `root`.

    `publication` defines a new mirror; an existing one uses its stored table definitions, including added columns.
    New columns in the feed are added automatically, typed by `column_types[table][column]` or else by inference.
    `pause_when` maps the current publication to a SQL predicate matching changes that must wait for a migration.
    """

    def __init__(
        self,
        root: Location,
        publication: Publication,
        column_types: Mapping[str, Mapping[str, str]] | None = None,
        pause_when: Callable[[Publication], str | None] | None = None,
    ) -> None:
        self.spark = root.spark
        self.store = TableStore(root)
        self.events = EventLog(root / "events")
        self._publication = publication
        self._column_types = column_types or {}
        self._pause_when = pause_when

    def read(self) -> MirrorState:
        return MirrorState(self.store.open(), self._publication)

    def exists(self) -> bool:
        return self.store.open().number > 0

    def checkpoint(self, stream_name: str = "feed") -> Location:
        """Return a stream's checkpoint location. After a full reload, the stream restarts from the feed's beginning."""
        return (
            self.store.root
            / "checkpoints"
            / f"{stream_name}-{self.store.open().settings['generation']}"
        )

    def create(self, snapshots: SnapshotSource | None = None) -> Mirror:
        """Create the mirror, optionally from an initial snapshot. No-op if it already exists."""
        if not self.exists():
            if snapshots:
                self.load_snapshot(snapshots)
            else:
                MirrorState.empty(self.store, self._publication).commit()
        return self

    def load(self, get_versions: Callable[[str], DataFrame]) -> MirrorState:
        """Rebuild all tables from `get_versions(name)` alongside the old ones, then switch readers over atomically."""
        state = MirrorState.empty(self.store, self._publication)
        parallel_map(
            self.spark,
            lambda name: state.replace(name, get_versions(name)),
            state.publication.names,
        )
        changes = state.key_versions().filter("_op IS NOT NULL")
        state.remember(changes.selectExpr("_version AS lsn", "_flow AS flow_name"))
        return state.commit()

    def load_snapshot(
        self, snapshots: SnapshotSource, feed: DataFrame | None = None
    ) -> MirrorState:
        """Like `load`, with a snapshot at the source's current LSN as version 0, plus any later changes in `feed`.

        Added or renamed tables and columns are preserved.
        """
        state = MirrorState.empty(
            self.store, self.read().publication.copied_at(snapshots.position())
        )
        parallel_map(
            self.spark,
            partial(_load_snapshot, state, snapshots),
            state.publication.tables,
        )
        if feed is not None:
            self._stage_and_load(state, feed)
        return state.commit()

    def add_table(
        self, table: Table, snapshots: SnapshotSource, feed: DataFrame
    ) -> MirrorState:
        """Add a table to the publication from a snapshot at the source's current LSN. No-op if already published.

        The stream may already have skipped the table's changes after that LSN, so those are backfilled from `feed`.
        """
        state = self.read()
        if table.name in state.publication.names:
            return state
        table = replace(table, start_lsn=snapshots.position())
        state.publication = replace(
            state.publication, tables=(*state.publication.tables, table)
        )
        _load_snapshot(state, snapshots, table)
        backfill = feed.filter(col("source_table") == table.source).filter(
            f"lsn > {table.start_lsn}"
        )
        self._stage_and_load(state, backfill, moves_positions=False)
        return state.commit()

    def follow(
        self, feed: DataFrame, interval_seconds: float | None = None
    ) -> MirrorState:
        """Sync a streaming feed from its checkpoint until all available data is processed."""
        with self.events.attempt():
            self.events.info("started")
            process_available(feed, self.checkpoint(), self.sync, interval_seconds)
            return self.read().require_tables()

    def start(self, feed: DataFrame, interval_seconds: float) -> StreamingQuery:
        """Sync a streaming feed once per interval until the returned query is stopped."""
        with self.events.attempt():
            self.events.info("started")
            return start(feed, self.checkpoint(), self.sync, interval_seconds)

    def sync(self, batch: Batch) -> MirrorState:
        """Store a batch of feed rows atomically, skipping changes that are already stored."""
        with self.events.attempt():
            self._pause_if_needed(batch)
            pending = self.prepare(batch)
            return pending.commit() if pending else self.read()

    def prepare(self, batch: Batch) -> MirrorState | None:
        """Stage and load a batch for the caller to `commit`. Return None if it is a replay of a committed batch."""
        state = self.read().require_tables()
        if not batch.claim(state.edition):
            return None
        self._stage_and_load(state, batch.rows)
        return state

    def compact(self) -> MirrorState:
        """Drop superseded versions. Tombstones are kept so a late-arriving older change cannot resurrect its row."""
        state = self.read()
        parallel_map(self.spark, state.compact, state.publication.names)
        return state.commit()

    def rename_column(
        self, table_name: str, old_name: str, new_name: str
    ) -> MirrorState:
        """Rename a column in all stored versions; later changes may use either name. No-op if already renamed."""
        state = self.read()
        table = state.publication[table_name]
        if any(
            field.name == new_name and old_name in field.former_names
            for field in table.fields
        ):
            return state
        state.publication = state.publication.with_table(
            table.renamed(old_name, new_name)
        )
        state.replace(
            table_name,
            with_column_renamed(state.versions(table_name), table, old_name, new_name),
        )
        state.record_delta(table_name, new_name, "renamed", f"was {old_name}")
        return state.commit()

    def retry_quarantined(self) -> MirrorState:
        """Reprocess quarantined changes that are now valid, for example after a required column is renamed."""
        state = self.read()
        quarantined = state.quarantine().drop(
            "table_name", "reason", "column_name", "deliveries"
        )
        valid_changes = get_valid_changes(quarantined, state.publication).select(
            *quarantined.columns
        )
        self._stage_and_load(state, valid_changes, moves_positions=False)
        state.release(valid_changes)
        return state.commit()

    def batch_log(self) -> DataFrame:
        """Return one row per committed batch in the `sync_batches` schema. `flow_name` is null if it mixes flows."""
        batch_times = self.store.log(
            "batch", "start_micros bigint, end_micros bigint"
        ).selectExpr(
            "commit_no AS batch_id",
            "timestamp_micros(start_micros) AS start_time",
            "timestamp_micros(end_micros) AS end_time",
        )
        batch_stats = (
            self.read()
            .change_counts()
            .groupBy("batch_id")
            .agg(
                expr(
                    "IF(min(flow_name) = max(flow_name), min(flow_name), NULL) AS flow_name"
                ),
                expr("sum(inserts + updates + deletes) AS rows_in_batch"),
                expr("min(first_lsn) AS start_lsn"),
                expr("max(last_lsn) AS end_lsn"),
            )
        )
        current_generation = batch_times.filter(
            f"batch_id >= {self.store.open().settings['generation']}"
        )
        return current_generation.join(batch_stats, "batch_id", "left").fillna(
            0, "rows_in_batch"
        )

    def schema_log(self) -> DataFrame:
        """Return one row per added, widened or renamed column, and per payload field stored in `_overflow`."""
        schema = "table_name string, column_name string, delta string, detail string, recorded_at bigint"
        deltas = self.store.log("delta", schema).withColumn(
            "recorded_at", timestamp_micros("recorded_at")
        )
        overflow_fields = (
            self.read()
            .overflow_counts()
            .groupBy("table_name", "column_name")
            .agg(
                expr("min(batch_id) AS commit_no"),
                expr("'overflow' AS delta"),
                expr(
                    "sum(changes) || ' values since lsn ' || min(first_lsn) AS detail"
                ),
                expr("min(recorded_at) AS recorded_at"),
            )
        )
        return union_all([deltas, overflow_fields])

    def _pause_if_needed(self, batch: Batch) -> None:
        """If a change needs a migration, commit the changes before it and raise `MirrorPaused`.

        The stream's position is not committed, so the batch is replayed.
        """
        publication = self.read().publication
        condition = self._pause_when and self._pause_when(publication)
        if not condition:
            return
        pause_lsn = (
            get_valid_changes(batch.rows, publication)
            .filter(condition)
            .agg(F.min("lsn"))
            .first()[0]
        )
        if pause_lsn is not None:
            self.prepare(Batch(batch.rows.filter(f"lsn < {pause_lsn}"))).commit()
            raise MirrorPaused(
                f"the change at lsn {pause_lsn} needs a migration: {condition}"
            )

    def _stage_and_load(
        self, state: MirrorState, feed: DataFrame, moves_positions: bool = True
    ) -> None:
        start_micros = now_micros()
        with temporary_folder(self.spark) as folder:
            # Every use of a micro-batch rereads all its columns, so steps that need no payloads share a projection.
            positions = materialize(feed.select("lsn", "flow_name"), folder / "outline")
            new_changes = state.unseen_in_batch(feed, positions, folder / "repeated")
            staged = StagedBatch.write(
                new_changes, state.publication, folder / "staged"
            )
            loads = [
                partial(self._load_table, state, staged, table)
                for table in state.publication.tables
            ]
            logs = (
                (state.remember, staged.accepted()),
                (state.count_batch, staged.accepted()),
                (state.set_aside, staged.rejected()),
                (state.advance, positions if moves_positions else None),
            )
            results = run_concurrently(
                self.spark,
                *loads,
                *(partial(write, df) for write, df in logs if df is not None),
            )
        loaded = results[: len(loads)]
        state.publication = replace(
            state.publication, tables=tuple(table for table, _ in loaded)
        )
        state.count_overflow(
            {table.name: versions for table, versions in loaded if versions is not None}
        )
        state.has_local_writes |= staged.has_local_writes()
        state.edition.record(
            "batch", start_micros=start_micros, end_micros=now_micros()
        )

    def _load_table(
        self, state: MirrorState, staged: StagedBatch, table: Table
    ) -> tuple[Table, DataFrame | None]:
        """Append a table's staged changes. Return its evolved definition, and the new versions if any may overflow."""
        if (overflow_changes := staged.overflowing(table.name)) is not None:
            table = widen_schema(
                state, table, overflow_changes, self._column_types.get(table.name, {})
            )
        versions = staged.versions(table)
        stored = None if versions is None else state.append(table.name, versions)
        return table, None if overflow_changes is None else stored


def _load_snapshot(state: MirrorState, snapshots: SnapshotSource, table: Table) -> None:
    state.replace(
        table.name,
        snapshot_versions(assert_not_null(snapshots.copy(table), table), table),
    )
