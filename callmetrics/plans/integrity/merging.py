"""Resolve unique key violations by merging duplicate rows without losing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from callmetrics.functions.rules import serialize_key
from callmetrics.functions.text import null_if_empty
from callmetrics.model import TABLES, Table, load_order
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join, bloom_prefilter
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.scratch import materialize

_ROW_KEY_COLUMNS = ["table_name", "old_id"]


def find_duplicates(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """For each table with a unique key, map every duplicate row's ``old_id`` to its ``new_id``.

    The new id is the lowest in the duplicate group. Parent tables are processed first, since
    merging two accounts can create duplicate role rows. Null and empty keys are never duplicates.
    """
    id_mappings: dict[str, DataFrame] = {}

    def build_id_mapping(table: Table) -> tuple[str, DataFrame]:
        (key,) = table.unique_keys
        key_value = null_if_empty(serialize_key(table, key)).alias("value")
        keyed_rows = (
            _remap_foreign_keys(tables[table.name], table, id_mappings)
            .select("id", key_value)
            .dropna()
        )
        key_groups = keyed_rows.groupBy("value").agg(
            F.min("id").alias("new_id"), count("*").alias("rows")
        )
        duplicates = skew_safe_join(
            keyed_rows, key_groups.filter("rows > 1"), "value", "inner"
        )
        return table.name, materialize(duplicates.selectExpr("id AS old_id", "new_id"))

    for dependency_level in load_order():
        id_mappings.update(
            run_concurrently(
                spark, build_id_mapping, (t for t in dependency_level if t.unique_keys)
            )
        )
    return id_mappings


def merge_duplicate_rows(df: DataFrame, table: Table, id_mappings: Tables) -> DataFrame:
    """Drop a table's merged duplicates and remap its foreign keys to the surviving ids."""
    if table.name == "members":
        df = _with_merged_balances(df, id_mappings["members"])
    if table.name in id_mappings:
        removed_ids = _filter_remapped_ids(id_mappings[table.name]).selectExpr(
            "old_id AS id"
        )
        df = skew_safe_join(df, removed_ids, "id", "left_anti")
    return _remap_foreign_keys(df, table, id_mappings).select(*table.columns)


def merge_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accounts, roles and tags with duplicate unique keys and remap all references to them.

    The row with the lowest id survives, and a surviving member gets the group's total token balance
    as a 64-bit integer. All other values are unchanged. Writes the 13 tables and ``merged_ids``.
    Returns every row of each duplicate group, with its reference counts before and after the merge.
    """
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    dataset = Dataset(spark, data_dir)
    id_mappings = find_duplicates(spark, dataset)

    def write_merged_table(table: Table) -> DataFrame:
        return replace_table(
            merge_duplicate_rows(dataset[table.name], table, id_mappings),
            output_folder,
            table.name,
        )

    merged_tables = dict(
        zip(TABLES, run_concurrently(spark, write_merged_table, TABLES.values()))
    )
    combined_mapping = union_by_name(
        *(
            ids.selectExpr(f"'{name}' AS table_name", "*")
            for name, ids in id_mappings.items()
        )
    )
    replace_table(_filter_remapped_ids(combined_mapping), output_folder, "merged_ids")
    refresh_views(spark, output_folder)

    references = union_by_name(
        _extract_foreign_key_values(dataset, "before"),
        _extract_foreign_key_values(merged_tables, "after"),
    )
    reference_counts = (
        bloom_prefilter(references, combined_mapping.select(*_ROW_KEY_COLUMNS))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            *(
                count(phase).alias(f"references_{phase}")
                for phase in ("before", "after")
            )
        )
    )
    balances = merged_tables["members"].selectExpr("'members'", "id", "token_balance")
    return (
        combined_mapping.join(reference_counts, _ROW_KEY_COLUMNS, "left")
        .fillna(0, ["references_before", "references_after"])
        .join(
            balances.toDF(*_ROW_KEY_COLUMNS, "token_balance"), _ROW_KEY_COLUMNS, "left"
        )
    )


def _filter_remapped_ids(id_mapping: DataFrame) -> DataFrame:
    return id_mapping.filter("old_id != new_id")


def _remap_foreign_keys(df: DataFrame, table: Table, id_mappings: Tables) -> DataFrame:
    for key in table.foreign_keys:
        if key.parent in id_mappings:
            remapped_ids = _filter_remapped_ids(id_mappings[key.parent]).toDF(
                key.column, "new_id"
            )
            joined_df = skew_safe_join(df, remapped_ids, key.column)
            df = joined_df.withColumn(key.column, coalesce("new_id", key.column)).drop(
                "new_id"
            )
    return df


def _with_merged_balances(members: DataFrame, id_mapping: DataFrame) -> DataFrame:
    merged_balances = (
        members.join(id_mapping.toDF("id", "new_id"), "id")
        .groupBy(col("new_id").alias("id"))
        .agg(F.sum("token_balance").alias("pooled"))
    )
    joined_df = skew_safe_join(members, merged_balances, "id")
    return joined_df.withColumn("token_balance", coalesce("pooled", "token_balance"))


def _extract_foreign_key_values(tables: Tables, phase: str) -> DataFrame:
    """Return all foreign key values that reference a table with a unique key, one scan per table."""

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        keys = [key for key in table.foreign_keys if TABLES[key.parent].unique_keys]
        stack_args = ", ".join(f"'{key.parent}', {key.column}" for key in keys)
        stack_expr = f"stack({len(keys)}, {stack_args}) AS (table_name, old_id)"
        return tables[table.name].selectExpr(stack_expr, f"true AS {phase}")

    return union_by_name(
        *(
            unpivot_foreign_keys(table)
            for table in TABLES.values()
            if table.foreign_keys
        )
    )
