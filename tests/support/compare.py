"""Helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow; it scans faster than one built from Python objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table, or iterable of dicts or tuples to tuples, preserving order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    rows = (row.values() if isinstance(row, dict) else row for row in result)
    return [tuple(_round_if_float(value) for value in row) for row in rows]


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]};"
        f" {len(missing)} missing rows, such as {missing[:3]}"
    )
