"""Row counts and column profiles for verifying a load."""

from pyspark.sql import DataFrame, SparkSession

from callmetrics.model import TABLES
from callmetrics.operators.frames import union_by_name
from callmetrics.sources import Dataset, Tables


def count_rows(tables: Tables) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table in a single query plan."""
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS name", "count(*) AS row_count")
            for name, df in tables.items()
        )
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and raw row count of each of the 13 tables, to verify a load."""
    dataset = Dataset(spark, data_dir)
    return count_rows({TABLES[name].label: df for name, df in dataset.items()}).toDF(
        "tbl", "rows"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the ordinal position, data type and null count of every column in a single scan."""
    stack_args = ", ".join(
        f"'{column}', {ordinal}, '{dtype}', count(*), count(*) - count({column})"
        for ordinal, (column, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.columns)}, {stack_args})"
        " AS (column_name, ordinal, data_type, row_count, null_count)",
    )


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type as read and the null count for every column of the 13 tables.

    Raises ``SchemaError`` if a declared column is missing or has a different type.
    """
    return union_by_name(
        *(profile_columns(df, name) for name, df in Dataset(spark, data_dir).items())
    )
