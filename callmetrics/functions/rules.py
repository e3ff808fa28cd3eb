"""Column expressions for the data model's validation rules and keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from callmetrics.functions.text import normalize_text
from callmetrics.model import Key, RowRule, Table


def violates_any_rule(rules: Sequence[RowRule]) -> Column:
    """Return true if the row violates any of ``rules``, otherwise false or null."""
    return expr(" OR ".join(f"({rule.broken_when})" for rule in rules))


def first_violated_rule(rules: Sequence[RowRule]) -> Column:
    """Return the name of the first rule the row violates, or null if there is none."""
    cases = " ".join(f"WHEN {rule.broken_when} THEN '{rule.name}'" for rule in rules)
    return expr(f"CASE {cases} END")


def normalize_key_columns(table: Table, key: Key) -> dict[str, Column]:
    """Return the key's columns normalized for comparison, with names prefixed by the key name."""
    return {
        f"{key.name}_{name}": (
            normalize_text(name) if table.types[name] == "string" else expr(name)
        )
        for name in key.columns
    }


def row_key(table: Table) -> str:
    """Build SQL for a row's id in reports: its ``|``-delimited primary key, with nulls as ''."""
    key_parts = ", ".join(
        f"coalesce(CAST({name} AS STRING), '')" for name in table.primary_key.columns
    )
    return f"concat_ws('|', {key_parts})"


def serialize_key(table: Table, key: Key) -> Column:
    """Serialize a key to a normalized string, so simple and composite keys can share one column.

    Returns null if any key column is null.
    """
    first, *rest = (
        part.cast("string") for part in normalize_key_columns(table, key).values()
    )
    return concat(first, *(concat(lit("|"), part) for part in rest))
