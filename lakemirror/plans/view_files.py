"""Load gold view definitions from a directory of Spark SQL files.

`10_regional_load.sql` defines the view `regional_load`; the numeric prefix only sets the order. In the query,
`{meters}` is a placeholder for that table's live rows, and a `-- key: region, day` comment lists the sort columns.
"""

from __future__ import annotations

import re
from pathlib import Path

from lakemirror.model import PLAIN_NAME
from lakemirror.plans.gold import InvalidViewError
from lakemirror.plans.views import View

_FILE_NAME = re.compile(rf"(?:\d+[_-])?({PLAIN_NAME.pattern})\.sql")
_KEY = re.compile(r"^--\s*key:(.*\S)", re.MULTILINE)
_INPUT = re.compile(rf"(?<!\{{)\{{({PLAIN_NAME.pattern})\}}")


def load_views(directory: str | Path) -> tuple[View, ...]:
    """Load the views in a directory in file name order. A later file overrides an earlier view of the same name."""
    files = sorted(file for file in Path(directory).iterdir() if file.suffix == ".sql")
    return tuple({view.name: view for view in map(_read_view, files)}.values())


def _read_view(file: Path) -> View:
    query = file.read_text("utf-8")
    name = _FILE_NAME.fullmatch(file.name)
    key = _KEY.search(query)
    inputs = tuple(dict.fromkeys(_INPUT.findall(query)))
    if not (name and key and inputs):
        raise InvalidViewError(
            f"{file} needs a plain name, a '-- key:' line and at least one {{table}} to read"
        )
    return View.from_sql(
        name[1], tuple(column.strip() for column in key[1].split(",")), inputs, query
    )
