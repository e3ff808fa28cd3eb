"""The data model: a single definition of each table's columns, defaults, keys and constraints."""

from callmetrics.model.spec import NOW, Field, ForeignKey, Key, RowRule, Table
from callmetrics.model.tables import TABLES, load_order, references_to

__all__ = [
    "NOW",
    "TABLES",
    "Field",
    "ForeignKey",
    "Key",
    "RowRule",
    "Table",
    "load_order",
    "references_to",
]
