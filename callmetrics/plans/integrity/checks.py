"""Dataset-wide integrity checks, run by constraint type or as a full audit.

Individual checks return violations as ``table_name``, ``rule_name``, ``row_key`` and ``value``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from callmetrics.model import TABLES, RowRule, Table
from callmetrics.model.tables import AUDIO_CALL_PROVIDERS, MEMBERS, PROVIDERS, TIPS
from callmetrics.operators.frames import union_by_name
from callmetrics.plans.integrity.violations import (
    find_constraint_violations,
    find_row_rule_violations,
    find_orphan_rows,
    find_duplicate_primary_keys,
    find_duplicate_unique_keys,
)
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table


def _check_rows(
    tables: Tables, get_rules: Callable[[Table], Sequence[RowRule]]
) -> DataFrame:
    return union_by_name(
        *(
            find_row_rule_violations(tables[name], table, rules)
            for name, table in TABLES.items()
            if (rules := get_rules(table))
        )
    )


def _check_ranges(tables: Tables, *tables_to_check: Table) -> DataFrame:
    return union_by_name(
        *(
            find_row_rule_violations(tables[table.name], table, table.ranges)
            for table in tables_to_check
        )
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns, including columns that have a default."""
    return _check_rows(Dataset(spark, data_dir), lambda table: table.required_rules)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their declared character length, ignoring trailing spaces."""
    return _check_rows(Dataset(spark, data_dir), lambda table: table.width_rules)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status and type values that are not among the column's allowed values."""
    return _check_rows(Dataset(spark, data_dir), lambda table: table.domains)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative balances and VIP levels, ratings outside 0 to 5 and fees outside 0 to 100."""
    return _check_ranges(Dataset(spark, data_dir), MEMBERS, PROVIDERS)


def screen_tip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tips whose amount is null or outside 1 to 9,999 tokens."""
    return _check_ranges(Dataset(spark, data_dir), TIPS)


def screen_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call legs with a zero or negative billed duration. Null durations pass."""
    return _check_ranges(Dataset(spark, data_dir), AUDIO_CALL_PROVIDERS)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a duplicate primary key, each with the row count for that key."""
    return find_duplicate_primary_keys(Dataset(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails and tag names, and users with multiple member or provider rows."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        *(
            find_duplicate_unique_keys(dataset[name], table, key)
            for name, table in TABLES.items()
            for key in table.unique_keys
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned child rows across all foreign keys."""
    return find_orphan_rows(Dataset(spark, data_dir))


def summarize_violations(tables: Tables, violations: DataFrame) -> DataFrame:
    """Count rows checked and violations for each named constraint, including those that pass."""
    rules = union_by_name(
        *(
            tables[name]
            .selectExpr(f"'{name}' AS table_name", "count(*) AS rows_checked")
            .withColumn("rule_name", explode(lit(table.constraint_names)))
            for name, table in TABLES.items()
        )
    )
    return rules.join(
        violations.groupBy("rule_name").count(), "rule_name", "left"
    ).selectExpr(
        "rule_name",
        "table_name",
        "rows_checked",
        "coalesce(count, 0) AS violations",
        "count IS NULL AS passed",
    )


def integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all 51 named constraints and return violation counts per constraint.

    Writes every violation to the ``violations`` table.
    """
    dataset = Dataset(spark, data_dir)
    violations = find_constraint_violations(dataset)
    stored_violations = replace_table(
        violations, resolve_output_folder(spark, data_dir, output_dir), "violations"
    )
    return summarize_violations(dataset, stored_violations)
