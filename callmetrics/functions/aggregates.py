"""Aggregate expressions shared by the jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [sum_or_zero(column).alias(column) for column in columns]
