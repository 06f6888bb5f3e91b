"""Last-write-wins state per key, kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemirror.model import Publication
from lakemirror.operators.changes import get_table_versions
from lakemirror.operators.versions import latest
from lakemirror.storage.files import Location, materialize, temporary_folder
from lakemirror.storage.store import TableStore
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.upserts import UpsertTable


def follow_latest_state(
    feed: DataFrame, publication: Publication, table_name: str, root: Location
) -> DataFrame:
    """Process all available data in a streaming feed and return the latest version of each changed key of a table.

    Each batch emits only the keys it updated, which are appended to a table under `root`. The state is checkpointed
    there too, so a later call resumes from it. There is deliberately no watermark: however late a change arrives,
    it must be compared with its key's version, and evicting a tombstone would let it resurrect a deleted row.
    """
    table = publication[table_name]
    store = TableStore(root)
    versions = get_table_versions(feed, publication, table_name)
    state = latest(
        versions.select(*table.columns, "_version", "_is_deleted"), table.key
    )

    def write_batch(batch: Batch) -> None:
        # Replayed batches are written too, because reading the rows updates the state. The duplicates are harmless.
        txn = store.open()
        with temporary_folder(root.spark) as folder:
            UpsertTable(txn, table_name, table.key).add(materialize(batch.rows, folder))
        txn.commit()

    process_available(state, root / "checkpoint", write_batch, output_mode="update")
    read_txn = store.open()
    read_txn.declare(table_name, state.schema)
    return latest(UpsertTable(read_txn, table_name, table.key).read(), table.key)
