"""Helpers for combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, block: int = 100_000) -> DataFrame:
    """Repeat each row by its positive ``count_col``, spreading large counts across tasks."""
    return (
        df.withColumn(
            "_done", expr(f"explode(sequence(0L, {count_col} - 1, {block}L))")
        )
        .repartition(*df.columns, "_done")
        .withColumn(
            "_copy",
            expr(f"explode(sequence(1L, least({count_col} - _done, {block}L)))"),
        )
        .select(*df.columns)
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs do not wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
