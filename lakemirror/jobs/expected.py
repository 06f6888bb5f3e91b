"""DuckDB reference queries that tests compare each job's output against, written for clarity rather than scale."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIVE_ROWS_SQL_PATH = Path(__file__).with_name("live_rows.sql")


def expected_sql(job: Callable) -> str | None:
    """Load a job's reference query from `<job name>.sql`, or return None if the file does not exist.

    The query reads views named after the input tables and omits non-deterministic columns, such as run times. Each
    `{name}` placeholder is replaced with the query of that job from the same directory.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return with_live_rows_ctes(
        re.sub(
            r"\{([a-z_]+)\}",
            lambda match: sql_path.with_stem(match[1]).read_text(),
            sql_path.read_text(),
        )
    )


def with_live_rows_ctes(query: str) -> str:
    """Wrap a query with the CTEs defined in `live_rows.sql`."""
    return f"{_LIVE_ROWS_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"
