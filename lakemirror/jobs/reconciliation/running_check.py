"""Black-box health check for a running mirror: write probes to the source and poll until they are replicated."""

from __future__ import annotations

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import literal_rows, union_all
from lakemirror.jobs.reconciliation.mirror_check import PROBE_CATEGORY, PROBED_TABLES
from lakemirror.jobs.reconciliation.probes import probe_mirror, sync_and_decode
from lakemirror.sources.source import Source
from lakemirror.streaming.mirror import Mirror
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.warehouse import Warehouse

POLL_SECONDS = 2
DEADLINE_MS = 60_000

_SCHEMA = "probe string, row_key bigint, arrived boolean, mirror_rows bigint, deadline_ms bigint, waited_ms bigint"


class SentProbe(NamedTuple):
    """A probe's row key and the SQL predicate that the row's latest version satisfies once the write is replicated."""

    row_key: int
    shows: str


def check_running_mirror(
    warehouse: Warehouse, deadline_ms: int = DEADLINE_MS
) -> DataFrame:
    """Write an insert, an update and a delete to the source, and report whether they replicate before the deadline.

    The check does not trigger a sync, so it detects a follower that has failed silently. The probes modify source data.
    """
    probes = send_probes(warehouse.source.decoded(*PROBED_TABLES.values()))
    return await_probes(warehouse.mirror, probes, deadline_ms)


def verify_running_mirror(
    spark: SparkSession,
    data_dir: str,
    deadline_ms: int = DEADLINE_MS,
    sync_seconds: float = 1,
) -> DataFrame:
    """Verify that the health check passes while the follower runs, fails once it stops, and passes after a restart.

    Uses a separate mirror in a temporary directory and takes at least `deadline_ms`.
    """
    warehouse = Warehouse(spark, data_dir)
    source = sync_and_decode(warehouse, *PROBED_TABLES.values())
    with warehouse.following(sync_seconds):
        reports = {
            "running": await_probes(warehouse.mirror, send_probes(source), deadline_ms)
        }
    pending_probes = send_probes(source)
    reports["stopped"] = await_probes(warehouse.mirror, pending_probes, deadline_ms)
    with warehouse.following(sync_seconds):
        reports["restarted"] = await_probes(
            warehouse.mirror, pending_probes, deadline_ms
        )
    return union_all(
        report.selectExpr(f"'{phase}' AS phase", "*")
        for phase, report in reports.items()
    )


def send_probes(source: Source) -> dict[str, SentProbe]:
    """Insert a category, then cancel the first non-cancelled order and delete the last item if those rows exist."""
    category = f"{PROBE_CATEGORY}-{time.time_ns()}"
    predicates = {
        "categories": f"name = '{category}'",
        "orders": "status = 'cancelled'",
        "order_items": "_is_deleted",
    }
    written_keys = probe_mirror(source, category, cancel_where="status <> 'cancelled'")
    return {
        name: SentProbe(key, predicates[name]) for name, key in written_keys.items()
    }


def await_probes(
    mirror: Mirror, probes: Mapping[str, SentProbe], deadline_ms: int
) -> DataFrame:
    """Poll the mirror until all probes have arrived, or a poll started after the deadline still finds some missing."""
    start_time, last_seen_commit, arrived = time.monotonic(), None, set()
    while True:
        poll_time, state = time.monotonic(), mirror.read()
        if state.edition.number != last_seen_commit:
            last_seen_commit, arrived = state.edition.number, _find_arrived_probes(
                state, probes
            )
        waited_ms = int((poll_time - start_time) * 1000)
        if arrived == probes.keys() or waited_ms >= deadline_ms:
            break
        time.sleep(max(0.0, poll_time + POLL_SECONDS - time.monotonic()))

    def build_report_row(probe: str, name: str) -> tuple:
        row_key = probes[name].row_key if name in probes else None
        return (
            probe,
            row_key,
            name in arrived,
            state.live(name).count(),
            deadline_ms,
            waited_ms,
        )

    return literal_rows(
        mirror.spark,
        [build_report_row(probe, name) for probe, name in PROBED_TABLES.items()],
        _SCHEMA,
    )


def _find_arrived_probes(
    state: MirrorState, probes: Mapping[str, SentProbe]
) -> set[str]:
    """Return the tables whose probe has arrived. The key filter is pushed down to the scans, keeping polls cheap."""
    matches = (
        state.latest(name)
        .filter(f"`{state.publication[name].key}` = {key} AND {predicate}")
        .selectExpr(f"'{name}' AS name")
        for name, (key, predicate) in probes.items()
    )
    return {row.name for row in union_all(matches).collect()}
