"""Job discovery for the CLI and for tests that cover every job."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakemirror import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in this package whose first parameters are `spark, data_dir`, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
