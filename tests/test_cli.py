"""Tests for the CLI, including custom tables outside the sample shop schema."""

import json

import pyarrow.parquet as pq
import pytest

from lakemirror import cli
from tests.datasets import change, write_dataset, write_table

CONFIG = {
    "publication": {
        "snapshot_lsn": 0,
        "snapshot_prefix": "copy_of_",
        "tables": [
            {
                "name": "meters",
                "source": "grid.meter",
                "key": "id",
                "fields": [{"name": "order", "type": "double"}],
            }
        ],
    },
    "views": [
        {
            "name": "load",
            "key": ["kw"],
            "inputs": ["meters"],
            "sql": "SELECT sum(`order`) AS kw FROM {meters}",
        }
    ],
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_mirrors_and_queries_custom_tables_and_views(tmp_path, capsys):
    write_table(
        tmp_path / "copy_of_meters.parquet",
        [(1, 1.5), (2, 7.0)],
        "id bigint, `order` double",
    )
    update = change(1, "orders", "U", 2) | {
        "source_table": "grid.meter",
        "payload": '{"order": 2}',
    }
    write_table(tmp_path / "change_feed.parquet", [update])
    (tmp_path / "config.json").write_text(json.dumps(CONFIG))
    path_args = [
        "--data",
        str(tmp_path),
        "--work",
        str(tmp_path / "work"),
        "--config",
        str(tmp_path / "config.json"),
    ]
    for command in ("mirror", "compact", "gold", "status"):
        assert cli.main([command, *path_args]) == 0
    assert "mirror/load" in capsys.readouterr().out
    query = "SELECT kw, (SELECT count(*) FROM meters_versions) AS versions FROM load"
    assert (
        cli.main(["sql", query, *path_args, "--output", str(tmp_path / "answer")]) == 0
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"kw": 3.5, "versions": 2}
    ]


def test_failed_check_returns_nonzero_exit_code(tmp_path):
    assert cli.main(["job", "verify_mirror", "--data", write_dataset(tmp_path)]) == 1


def test_lists_every_job_with_summary(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("customer_ltv ") for line in lines)
    assert all(line.endswith(".") for line in lines)
