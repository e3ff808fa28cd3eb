"""Find rows that violate declared constraints.

Violations are reported as one row per raw row and violated rule, duplicates included, with four
string columns: ``table_name``, ``rule_name``, ``row_key`` and the offending ``value``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from callmetrics.functions.rules import (
    violates_any_rule,
    normalize_key_columns,
    row_key,
)
from callmetrics.model import TABLES, Key, RowRule, Table
from callmetrics.operators.frames import repeat_rows, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources import Tables
from callmetrics.sources.scratch import materialize


def find_row_rule_violations(
    df: DataFrame, table: Table, rules: Sequence[RowRule]
) -> DataFrame:
    """Check any number of row rules in one scan, without a shuffle."""
    stack_args = ", ".join(
        f"'{rule.name}', {rule.broken_when}, CAST({rule.column} AS STRING)"
        for rule in rules
    )
    violations = (
        df.filter(violates_any_rule(rules))
        .selectExpr(
            "*", f"stack({len(rules)}, {stack_args}) AS (rule_name, broken, value)"
        )
        .filter("broken")
    )
    return _select_violation_columns(violations, table, "rule_name", "value")


def find_duplicate_primary_keys(tables: Tables) -> DataFrame:
    """Report every row with a duplicate primary key, using the key's row count as the value.

    The report only needs each row's key, so the counts are not joined back to the source rows.
    """

    def find_duplicates(table: Table) -> DataFrame:
        key = table.primary_key
        key_counts = (
            tables[table.name]
            .select(*key.columns)
            .dropna()
            .groupBy(*key.columns)
            .count()
        )
        return _select_violation_columns(
            key_counts.filter("count > 1"), table, f"'{key.name}'", "count", "count"
        )

    return repeat_rows(
        union_by_name(*map(find_duplicates, TABLES.values())), "count"
    ).drop("count")


def find_duplicate_unique_keys(df: DataFrame, table: Table, key: Key) -> DataFrame:
    """Report every row whose normalized ``key`` is duplicated, with its raw key as the value."""
    key_columns = normalize_key_columns(table, key)
    keyed_df = df.withColumns(key_columns)
    duplicate_keys = keyed_df.groupBy(*key_columns).count().filter("count > 1")
    duplicate_rows = skew_safe_join(
        keyed_df, duplicate_keys, list(key_columns), "left_semi"
    )
    return _select_violation_columns(
        duplicate_rows,
        table,
        f"'{key.name}'",
        f"concat_ws('|', {', '.join(key.columns)})",
    )


def find_missing_parents(children: Tables, parents: Tables) -> DataFrame:
    """Return the ``parent`` table and ``parent_id`` of each unmatched foreign key in ``children``.

    Each table is scanned once. Only distinct ids are shuffled, all in a single aggregation.
    """
    child_names = [name for name in children if TABLES[name].foreign_keys]
    parent_names = sorted(
        {key.parent for name in child_names for key in TABLES[name].foreign_keys}
    )
    key_columns = ["parent", "parent_id"]
    referenced_ids = (
        _explode_foreign_keys(children[name], TABLES[name]).select(*key_columns)
        for name in child_names
    )
    existing_ids = (
        parents[name].selectExpr(f"'{name}'", "id", "1").toDF(*key_columns, "held")
        for name in parent_names
    )
    return (
        union_by_name(*referenced_ids, *existing_ids)
        .groupBy(*key_columns)
        .agg(count("held").alias("holders"))
        .filter("holders = 0")
        .select(*key_columns)
    )


def find_orphan_rows(tables: Tables) -> DataFrame:
    """Report rows with a non-null foreign key that matches no id in the parent table.

    The missing ids are materialized first, so the join needs no shuffle as long as they are few.
    """
    references = (
        _select_violation_columns(
            _explode_foreign_keys(tables[name], table),
            table,
            "rule",
            "parent_id",
            "parent",
            "parent_id",
        )
        for name, table in TABLES.items()
        if table.foreign_keys
    )
    missing_ids = materialize(find_missing_parents(tables, tables))
    return skew_safe_join(
        union_by_name(*references), missing_ids, missing_ids.columns, "inner"
    ).drop(*missing_ids.columns)


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Report violations of all named key and check constraints, each evaluated independently."""
    violations = [find_orphan_rows(tables), find_duplicate_primary_keys(tables)]
    for name, table in TABLES.items():
        violations += [
            find_duplicate_unique_keys(tables[name], table, key)
            for key in table.unique_keys
        ]
        if table.checks:
            violations.append(
                find_row_rule_violations(tables[name], table, table.checks)
            )
    return union_by_name(*violations)


def _explode_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per non-null foreign key, adding ``rule``, ``parent`` and ``parent_id``."""
    stack_args = [
        f"'{key.name}', '{key.parent}', {key.column}" for key in table.foreign_keys
    ]
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rule, parent, parent_id)"
    return df.selectExpr("*", stack_sql).filter("parent_id IS NOT NULL")


def _select_violation_columns(
    df: DataFrame, table: Table, rule_name_sql: str, value_sql: str, *extra_columns: str
) -> DataFrame:
    """Select the four report columns, given SQL for the rule name and the offending value."""
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{rule_name_sql} AS rule_name",
        f"{row_key(table)} AS row_key",
        f"CAST({value_sql} AS STRING) AS value",
        *extra_columns,
    )
