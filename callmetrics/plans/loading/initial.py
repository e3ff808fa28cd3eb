"""Initial load of an empty dataset from exports, assigning new surrogate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from callmetrics.model import TABLES, Table, load_order
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.running import with_row_number
from callmetrics.plans.loading.rebuild import (
    write_quarantine,
    filter_valid_rows,
    validate_all,
)
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.scratch import workspace


def assign_new_ids(tables: Tables) -> DataFrame:
    """Map each ``table_name`` and ``exported_id`` to a ``new_id``, from 1 in exported id order."""
    exported_id_dfs = (
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{table.assigned_id} AS exported_id"
        )
        for name, table in TABLES.items()
        if table.assigned_id
    )
    return with_row_number(
        union_by_name(*exported_id_dfs), ["table_name"], ["exported_id"], "new_id"
    )


def remap_ids(df: DataFrame, table: Table, id_maps: Tables) -> DataFrame:
    """Replace the surrogate key and foreign keys in ``df`` with their new ids.

    The id columns are remapped separately so that the other columns are shuffled only once.
    """
    id_column_tables = _id_columns(table)
    exported_key_cols = {
        f"exported_{column}": col(column) for column in table.primary_key.columns
    }
    keys_df = df.select(*id_column_tables).withColumns(exported_key_cols)
    for column, table_name in id_column_tables.items():
        id_map_df = id_maps[table_name].selectExpr(f"exported_id AS {column}", "new_id")
        keys_df = (
            skew_safe_join(keys_df, id_map_df, column, "inner")
            .withColumn(column, col("new_id"))
            .drop("new_id")
        )
    payload_df = df.withColumns(exported_key_cols).drop(*id_column_tables)
    return payload_df.join(keys_df, list(exported_key_cols)).select(*table.columns)


def initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an empty dataset, assigning parent ids from 1 and remapping the child foreign keys.

    Loads the same rows as ``rebuild_dataset``. Writes the 13 tables, ``id_map`` and ``quarantine``,
    and returns each written row's exported key, new key and parent ids. The load is idempotent:
    the ids depend only on the exports, and all output is overwritten.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    with workspace(spark) as scratch:
        validated_tables = validate_all(spark, scratch, Dataset(spark, data_dir))
        valid_tables = {
            name: filter_valid_rows(df) for name, df in validated_tables.items()
        }
        write_quarantine(spark, validated_tables, folder)
        new_ids_df = assign_new_ids(valid_tables)

        def write_id_map(name: str) -> tuple[str, DataFrame]:
            id_map_df = new_ids_df.filter(f"table_name = '{name}'").drop("table_name")
            return name, replace_table(id_map_df, f"{folder}/id_map", name)

        def load_table(table: Table) -> DataFrame:
            written_df = replace_table(
                remap_ids(valid_tables[table.name], table, id_maps), folder, table.name
            )
            return _build_key_mapping(written_df, table, id_maps)

        id_table_names = [name for name, table in TABLES.items() if table.assigned_id]
        id_maps = dict(run_concurrently(spark, write_id_map, id_table_names))
        key_mappings = [
            union_by_name(*run_concurrently(spark, load_table, tables))
            for tables in load_order()
        ]
    refresh_views(spark, folder)
    return union_by_name(*key_mappings)


def _id_columns(table: Table) -> dict[str, str]:
    """Map each column that holds an assigned id to the table that assigns it."""
    surrogate_key = {table.assigned_id: table.name} if table.assigned_id else {}
    return {fk.column: fk.parent for fk in table.foreign_keys} | surrogate_key


def _build_key_mapping(
    written_df: DataFrame, table: Table, id_maps: Tables
) -> DataFrame:
    def concat_columns(columns: list[str]) -> Column:
        return concat_ws("|", *columns) if columns else lit(None).cast("string")

    key_columns = list(table.primary_key.columns)
    for column in key_columns:
        id_map_df = id_maps[_id_columns(table)[column]].toDF(f"source_{column}", column)
        written_df = skew_safe_join(written_df, id_map_df, column, "inner")
    return written_df.select(
        lit(table.name).alias("table_name"),
        concat_columns([f"source_{column}" for column in key_columns]).alias(
            "source_key"
        ),
        concat_columns(key_columns).alias("new_key"),
        concat_columns([fk.column for fk in table.foreign_keys]).alias("parent_ids"),
    )
