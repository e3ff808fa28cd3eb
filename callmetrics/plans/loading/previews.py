"""Dry runs of the individual insert load steps, so that submitters can preview the results."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from callmetrics.functions.cells import try_cast_sql
from callmetrics.model import TABLES
from callmetrics.plans.facts import DEFAULT_LOAD_TIME
from callmetrics.plans.loading.submissions import (
    default_text,
    highest_ids,
    filter_inserts,
    is_well_formed,
    with_new_ids,
)
from callmetrics.sources import Dataset

# Maps each output column to the declared types it holds, widest type first.
_VALUE_COLUMNS = {
    "int_value": ("bigint", "int"),
    "flag_value": ("boolean",),
    "decimal_value": ("decimal(5,2)", "decimal(3,2)"),
    "time_value": ("timestamp_ntz",),
}


def _build_column_metadata(spark: SparkSession, load_time: datetime) -> DataFrame:
    """Return one row per model column. At about 100 rows, it is small enough to broadcast."""
    records = [
        {
            "target_table": name,
            "column_name": field.name,
            "data_type": field.type,
            "assigned": field.assigned,
            "default_text": default_text(field, load_time),
        }
        for name, table in TABLES.items()
        for field in table.fields
    ]
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(records)))


def _select_well_formed_rows(inbound_df: DataFrame) -> DataFrame:
    return (
        inbound_df.filter(is_well_formed())
        .select("seq_no", "target_table", "column_names", "cells")
        .distinct()
    )


def convert_cells(inbound_df: DataFrame) -> DataFrame:
    """Explode well-formed rows into one row per non-string cell, cast into its type's value column.

    A null cell counts as converted. Range checks are not applied, so a rating of 5.01 converts.
    """
    value_exprs = [
        "CASE data_type "
        + " ".join(
            f"WHEN '{data_type}' THEN {try_cast_sql('cell', data_type)}"
            for data_type in data_types
        )
        + f" END AS {name}"
        for name, data_types in _VALUE_COLUMNS.items()
    ]
    has_value_sql = " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS)
    cell_columns = ["seq_no", "column_name", "target_table", "cell"]
    metadata_df = _build_column_metadata(inbound_df.sparkSession, DEFAULT_LOAD_TIME)
    return (
        _select_well_formed_rows(inbound_df)
        .selectExpr(
            "*", "inline(arrays_zip(column_names, cells)) AS (column_name, cell)"
        )
        .join(
            metadata_df.filter("data_type != 'string'"), ["target_table", "column_name"]
        )
        .selectExpr(*cell_columns, *value_exprs)
        .selectExpr(
            *cell_columns,
            f"cell IS NULL OR {has_value_sql} AS converted",
            *_VALUE_COLUMNS,
        )
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast submitted text to integers, booleans, decimals and timestamps, flagging failed casts."""
    return convert_cells(Dataset(spark, data_dir)["inbound_rows"])


def fill_default_cells(inbound_df: DataFrame, load_time: datetime) -> DataFrame:
    """Return one row per well-formed insert and column, with its text value and ``origin``.

    The ``origin`` is ``named`` (even for a null cell), ``default`` or ``absent``.
    """
    metadata_df = _build_column_metadata(inbound_df.sparkSession, load_time).filter(
        "NOT assigned"
    )
    return (
        _select_well_formed_rows(filter_inserts(inbound_df))
        .join(metadata_df, "target_table")
        .selectExpr(
            "*", "CAST(array_position(column_names, column_name) AS INT) AS position"
        )
        .selectExpr(
            "seq_no",
            "column_name",
            "target_table",
            "IF(position > 0, get(cells, position - 1), default_text) AS value",
            "CASE WHEN position > 0 THEN 'named' WHEN default_text IS NOT NULL THEN 'default'"
            " ELSE 'absent' END AS origin",
        )
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Fill the columns omitted from submitted rows with their defaults, preserving explicit nulls."""
    return fill_default_cells(Dataset(spark, data_dir)["inbound_rows"], load_time)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive new ids to all submitted inserts, valid or not, in submission order."""
    dataset = Dataset(spark, data_dir)
    inserts_df = (
        filter_inserts(dataset["inbound_rows"])
        .select("seq_no", "target_table")
        .distinct()
    )
    return with_new_ids(inserts_df, highest_ids(dataset), TABLES.values(), ["seq_no"])
