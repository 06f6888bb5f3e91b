"""Mirror database tables to Parquet using change data capture (CDC) and maintain gold tables on top of them."""

from lakemirror.model import Field, Publication, Table
from lakemirror.plans.views import View
from lakemirror.session import build_session
from lakemirror.sources.source import Source
from lakemirror.warehouse import Warehouse

__all__ = [
    "Field",
    "Publication",
    "Source",
    "Table",
    "View",
    "Warehouse",
    "build_session",
]
