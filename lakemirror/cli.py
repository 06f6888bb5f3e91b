"""Command-line interface: `python -m lakemirror <command> --data <inputs> --work <warehouse>`."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import time
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakemirror.jobs.catalog import all_jobs
from lakemirror.jobs.reconciliation.running_check import (
    DEADLINE_MS,
    check_running_mirror,
)
from lakemirror.model import Publication
from lakemirror.operators.evolution import blanks_column
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS, InvalidViewError
from lakemirror.plans.view_files import load_views
from lakemirror.plans.views import SHOP_VIEWS, View
from lakemirror.session import build_session
from lakemirror.shop import SHOP
from lakemirror.sources.database import Database
from lakemirror.sources.schemas import SchemaMismatchError
from lakemirror.storage.store import READER_GRACE_SECONDS, TableNotFoundError
from lakemirror.streaming.events import MirrorPaused
from lakemirror.warehouse import SYNC_INTERVAL_SECONDS, Warehouse

# The command exits with a non-zero status if any of these report columns contains false or null.
VERDICT_COLUMNS = ("passed", "matches", "within_deadline", "arrived")

_WAREHOUSE_COMMANDS = {
    "mirror": Warehouse.sync,
    "gold": Warehouse.deploy_gold,
    "status": Warehouse.status,
    "pause": Warehouse.pause,
    "resume": Warehouse.resume,
    "compact": Warehouse.compact,
    "resync": Warehouse.resync,
    "retry-quarantined": Warehouse.retry_quarantined,
}


def _docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakemirror", description="Mirror changing tables and keep gold over them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the snapshot, the change feed and the logs",
        )
        subparser.add_argument(
            "--work",
            required=uses_warehouse,
            help="folder for the mirror, gold and checkpoints",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if uses_warehouse:
            subparser.add_argument(
                "--config",
                type=Path,
                help="JSON file with a `publication`, `views` or a `database`",
            )
            subparser.add_argument(
                "--views", type=Path, help="folder of SQL files with further gold views"
            )
            subparser.add_argument(
                "--pause-on-missing-column",
                action="store_true",
                help="stop at a change that would blank a column",
            )
        return subparser

    for name, method in _WAREHOUSE_COMMANDS.items():
        add_command(name, _docstring_summary(method))
    rename_parser = add_command(
        "rename-column", _docstring_summary(Warehouse.rename_column)
    )
    for name in ("table", "old", "new"):
        rename_parser.add_argument(name)
    add_command("add-table", _docstring_summary(Warehouse.add_table)).add_argument(
        "table", help="a table of the configuration"
    )
    vacuum_parser = add_command("vacuum", _docstring_summary(Warehouse.vacuum))
    vacuum_parser.add_argument(
        "--grace-seconds", type=float, default=READER_GRACE_SECONDS
    )
    add_command("verify", _docstring_summary(check_running_mirror)).add_argument(
        "--deadline-ms", type=int, default=DEADLINE_MS
    )
    follow_parser = add_command(
        "follow", "Keep the mirror and gold up to date until interrupted."
    )
    follow_parser.add_argument(
        "--sync-seconds", type=float, default=SYNC_INTERVAL_SECONDS
    )
    follow_parser.add_argument(
        "--refresh-seconds", type=float, default=REFRESH_INTERVAL_SECONDS
    )
    add_command("sql", "Run Spark SQL over the mirror and gold.").add_argument("query")
    job_parser = add_command("job", "Run one of the shop's jobs.", uses_warehouse=False)
    job_parser.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    subparsers.add_parser("jobs", help="List the shop's jobs.")
    return parser


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    """Build a warehouse from the CLI arguments. For the default shop publication, the built-in views come first."""
    config = json.loads(arguments.config.read_text()) if arguments.config else {}
    publication = (
        Publication.from_dict(config["publication"])
        if "publication" in config
        else SHOP
    )
    views = SHOP_VIEWS if publication is SHOP else ()
    for view in config.get("views", ()):
        views += (
            View.from_sql(
                view["name"], tuple(view["key"]), tuple(view["inputs"]), view["sql"]
            ),
        )
    return Warehouse(
        spark,
        arguments.data,
        arguments.work,
        publication,
        views + (load_views(arguments.views) if arguments.views else ()),
        snapshots=(
            Database(spark, **config["database"]) if "database" in config else None
        ),
        pause_when=blanks_column if arguments.pause_on_missing_column else None,
    )


def _run_streams(
    warehouse: Warehouse, sync_seconds: float, refresh_seconds: float
) -> None:
    # Poll in Python instead of blocking in the JVM so that an interrupt stops the streams cleanly.
    with suppress(KeyboardInterrupt), warehouse.running(
        sync_seconds, refresh_seconds
    ) as streams:
        while all(stream.isActive for stream in streams):
            time.sleep(1)
        warehouse.spark.streams.awaitAnyTermination()


def _run_command(arguments: argparse.Namespace) -> object:
    spark = build_session(arguments.master)
    if arguments.command == "job":
        job = all_jobs()[arguments.name]
        accepts_work_dir = "work_dir" in inspect.signature(job).parameters
        return job(
            spark,
            arguments.data,
            **({"work_dir": arguments.work} if accepts_work_dir else {}),
        )
    warehouse = _build_warehouse(spark, arguments)
    if arguments.command == "add-table":
        return warehouse.add_table(warehouse.source.publication[arguments.table])
    if arguments.command == "vacuum":
        return warehouse.vacuum(arguments.grace_seconds)
    if arguments.command == "verify":
        return check_running_mirror(warehouse, arguments.deadline_ms)
    if arguments.command == "rename-column":
        return warehouse.rename_column(arguments.table, arguments.old, arguments.new)
    if arguments.command == "follow":
        return _run_streams(
            warehouse, arguments.sync_seconds, arguments.refresh_seconds
        )
    if arguments.command == "sql":
        warehouse.register_views()
        return spark.sql(arguments.query)
    return _WAREHOUSE_COMMANDS[arguments.command](warehouse)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:28}{_docstring_summary(job)}")
        return 0
    try:
        result = _run_command(arguments)
    except (
        InvalidViewError,
        MirrorPaused,
        TableNotFoundError,
        SchemaMismatchError,
    ) as error:
        print(f"lakemirror: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        return 0
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(100, truncate=80)
    failure_predicate = " OR ".join(
        f"{name} IS NOT TRUE"
        for name in VERDICT_COLUMNS
        if (name, "boolean") in result.dtypes
    )
    return int(
        bool(failure_predicate) and not result.filter(failure_predicate).isEmpty()
    )
