"""Reference DuckDB queries for the expected output of some jobs, written for clarity rather than scale."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def expected_sql(job: Callable) -> str:
    """Load a job's reference query from `<job name>.sql`. The query reads views named after the corpus tables."""
    return files(__package__).joinpath(f"{job.__name__}.sql").read_text("utf-8")
