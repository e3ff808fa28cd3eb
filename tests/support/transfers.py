"""Pure-Python reference implementations of control totals and diffs for model tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from callmetrics.model import TABLES
from tests.support.exports import Rows


def _to_summable(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return len(value) if isinstance(value, str) else value


def column_totals(tables: dict[str, Rows]):
    for name, rows in tables.items():
        for column in TABLES[name].columns:
            values = [row[column] for row in rows if row[column] is not None]
            counts = len(rows), len(rows) - len(values), len(set(values))
            yield name, column, *counts, sum(map(_to_summable, values))


def compute_weighted_delta(before: Rows, after: Rows) -> list[tuple]:
    weights = Counter(tuple(row.values()) for row in after)
    weights.subtract(tuple(row.values()) for row in before)
    return [(*row, weight) for row, weight in weights.items() if weight]


def find_changed_keys(old_tables: dict[str, Rows], new_tables: dict[str, Rows]):
    for name, table in TABLES.items():
        rows_by_key = defaultdict(lambda: ([], []))
        for side, snapshot in enumerate((old_tables, new_tables)):
            for row in snapshot[name]:
                parts = (
                    "" if row[c] is None else str(row[c])
                    for c in table.primary_key.columns
                )
                rows_by_key["|".join(parts)][side].append(row)
        for key, (old, new) in rows_by_key.items():
            if weights := [weight for *_, weight in compute_weighted_delta(old, new)]:
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                changed_columns = ",".join(
                    column
                    for column in table.columns
                    if Counter(row[column] for row in old)
                    != Counter(row[column] for row in new)
                )
                counts = sum(-w for w in weights if w < 0), sum(
                    w for w in weights if w > 0
                )
                yield name, key, change_type, *counts, (
                    changed_columns if change_type == "changed" else None
                )
