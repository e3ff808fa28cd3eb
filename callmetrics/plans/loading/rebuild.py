"""Full refresh of the dataset, validating tables in dependency order (parents first)."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from callmetrics.functions.rules import first_violated_rule, normalize_key_columns
from callmetrics.model import Key, Table, load_order
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.integrity.violations import find_missing_parents
from callmetrics.plans.reports.publish import REPORTS, publish_views, refresh_views
from callmetrics.plans.reports.tables import count_rows
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.scratch import Workspace, workspace

# SQL aggregates over a validated table that reconcile its raw row count by outcome.
_ROW_COUNT_AGGREGATES = (
    "coalesce(sum(deliveries), 0) AS rows_read",
    "coalesce(sum(deliveries - 1), 0) AS copies",
    "count(broken_rule) AS rejected",
    "count(*) - count(broken_rule) AS loaded",
)


def validate_row_rules(
    raw_df: DataFrame, table: Table, missing_parents_df: DataFrame | None
) -> DataFrame:
    """Deduplicate rows, adding their count as ``deliveries`` and their first ``broken_rule``.

    Checks row rules and foreign keys, but not key uniqueness. ``missing_parents_df`` lists the
    referenced parents that do not exist. As long as it is small, only one shuffle is needed.
    """
    validated_df = (
        raw_df.groupBy(*table.columns)
        .agg(count("*").alias("deliveries"))
        .withColumn("broken_rule", first_violated_rule(table.row_rules))
    )
    for fk in table.foreign_keys:
        missing_ids_df = missing_parents_df.filter(
            f"parent = '{fk.parent}'"
        ).selectExpr(f"parent_id AS {fk.column}")
        validated_df = _reject_matching_rows(validated_df, missing_ids_df, fk.name)
    return validated_df


def validate_table(
    scratch: Workspace, raw_df: DataFrame, table: Table, parents: Tables
) -> DataFrame:
    """Return the distinct rows of ``raw_df`` with their ``deliveries`` count and ``broken_rule``.

    ``broken_rule`` is null for valid rows. ``parents`` holds the loaded parent tables, so rejections
    cascade to child rows. Among otherwise valid rows that share a key, the lowest id is kept, or
    the earliest row if the table has no assigned id.
    """
    missing_parents_df = None
    if table.foreign_keys:
        missing_parents_df = scratch.store(
            find_missing_parents({table.name: raw_df}, parents)
        )
    # Materialize once so that the uniqueness checks below read only the columns they need.
    checked_df = validate_row_rules(raw_df, table, missing_parents_df)
    validated_df = scratch.store(
        checked_df.withColumn("row_no", monotonically_increasing_id())
    )
    for key in table.keys:
        validated_df = _reject_duplicate_keys(scratch, validated_df, table, key)
    return validated_df.select(*table.columns, "deliveries", "broken_rule")


def validate_all(
    spark: SparkSession, scratch: Workspace, raw_tables: Tables
) -> dict[str, DataFrame]:
    """Run ``validate_table`` on every table, parents first."""
    validated_tables: dict[str, DataFrame] = {}
    for level in load_order():
        parents = {name: filter_valid_rows(df) for name, df in validated_tables.items()}
        results = run_concurrently(
            spark,
            lambda t: validate_table(scratch, raw_tables[t.name], t, parents),
            level,
        )
        validated_tables.update(zip((table.name for table in level), results))
    return validated_tables


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("broken_rule IS NULL").drop("deliveries", "broken_rule")


def write_quarantine(
    spark: SparkSession, validated_tables: Tables, folder: str
) -> None:
    """Write each table's rejected rows, with the rule they violate, to ``folder/quarantine``."""

    def write_rejected_rows(name: str) -> None:
        replace_table(
            validated_tables[name].filter("broken_rule IS NOT NULL"),
            f"{folder}/quarantine",
            name,
        )

    run_concurrently(spark, write_rejected_rows, validated_tables)


def _reject_matching_rows(
    df: DataFrame, violations_df: DataFrame, rule_name: str
) -> DataFrame:
    """Set ``broken_rule`` on still-valid rows that match ``violations_df``, which must be distinct."""
    flagged_df = skew_safe_join(
        df, violations_df.withColumn("blame", lit(rule_name)), violations_df.columns
    )
    return flagged_df.withColumn("broken_rule", coalesce("broken_rule", "blame")).drop(
        "blame"
    )


def _reject_duplicate_keys(
    scratch: Workspace, df: DataFrame, table: Table, key: Key
) -> DataFrame:
    """Reject all but one of the valid rows that share a value of ``key``."""
    key_cols = normalize_key_columns(table, key)
    valid_df = df.filter("broken_rule IS NULL").withColumns(key_cols)
    duplicate_keys_df = scratch.store(
        valid_df.groupBy(*key_cols).count().filter("count > 1").drop("count")
    )
    if duplicate_keys_df.isEmpty():
        return df

    # The rows are distinct, so comparing all columns breaks every tie deterministically.
    priority_sql = table.assigned_id or (
        "created_at" if "created_at" in table.columns else "0"
    )
    sort_key_sql = f"struct({priority_sql} AS seniority, {', '.join(table.columns)})"
    duplicates_df = skew_safe_join(
        valid_df, duplicate_keys_df, list(key_cols), "left_semi"
    )
    retained_df = duplicates_df.groupBy(*key_cols).agg(
        expr(f"min_by(row_no, {sort_key_sql}) AS row_no")
    )
    rejected_df = duplicates_df.select("row_no").join(
        retained_df, "row_no", "left_anti"
    )
    return _reject_matching_rows(df, scratch.store(rejected_df), key.name)


def rebuild(spark: SparkSession, raw_tables: Tables, folder: str) -> DataFrame:
    """Write the validated tables to ``folder`` and the rejected rows to ``folder/quarantine``.

    Returns per-table counts of raw rows read, dropped as exact duplicates, rejected and loaded.
    All tables are validated before any is overwritten, and a rerun overwrites them all again.
    """

    def load_table(name: str) -> dict[str, str | int]:
        # Collect metrics in the write tasks themselves, where Spark counts a retried task only once.
        observation = Observation()
        observed_df = validated_tables[name].observe(
            observation, *map(expr, _ROW_COUNT_AGGREGATES)
        )
        replace_table(filter_valid_rows(observed_df), folder, name)
        return {"table_name": name, **observation.get}

    with workspace(spark) as scratch:
        validated_tables = validate_all(spark, scratch, raw_tables)
        load_metrics = run_concurrently(spark, load_table, validated_tables)
        write_quarantine(spark, validated_tables, folder)
    refresh_views(spark, folder)
    return spark.createDataFrame(pa.Table.from_pylist(load_metrics))


def rebuild_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dataset with validated tables and return a row count reconciliation.

    Writes the 13 tables and, under ``quarantine``, each table's rejected rows and violated rules.
    """
    return rebuild(
        spark,
        Dataset(spark, data_dir),
        resolve_output_folder(spark, data_dir, output_dir),
    )


def build_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load every table, publish the reports, and return the row count of each.

    Writes the same output as ``rebuild_dataset``. Besides the four reports, it publishes the views
    ``calls`` and ``call_legs``, which have the computed ``duration_seconds`` and ``artist_earn``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    rebuild(spark, Dataset(spark, data_dir), folder)
    loaded_tables = Dataset(spark, folder)
    publish_views(spark, [folder])
    reports = {name: spark.table(name) for name in REPORTS}
    return union_by_name(
        count_rows(loaded_tables).selectExpr("name", "'table' AS kind", "row_count"),
        count_rows(reports).selectExpr("name", "'report' AS kind", "row_count"),
    )
