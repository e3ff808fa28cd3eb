"""Top-k lists, ranks and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, negative, struct

from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.running import with_running_aggregates


def top_n_per_group(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def with_global_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add descending ranks over the whole table: 1 plus the number of rows with a greater value.

    ``rank_cols`` maps new column names to non-null columns of the same type. ``df`` is read twice.
    """
    histogram = (
        df.unpivot([], list(rank_cols.values()), "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("ties"))
        .withColumn("descending", negative("value"))
    )
    cumulative = with_running_aggregates(
        histogram, ["measure"], ["descending"], sums={"at_least": "ties"}
    )
    for rank_col, measure in rank_cols.items():
        rank_lookup = cumulative.filter(f"measure = '{measure}'").selectExpr(
            f"value AS {measure}", f"at_least - ties + 1 AS {rank_col}"
        )
        df = skew_safe_join(df, rank_lookup, measure).select(*df.columns, rank_col)
    return df


def with_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add ``reached``, the inclusive cumulative count within the group, and the group's ``size``.

    ``histogram`` has one row per group and value, with its count in ``count_col``. Null is a valid
    group key.
    """
    cumulative = with_running_aggregates(
        histogram, [group_col], [value_col], sums={"reached": count_col}
    )
    keyed = cumulative.withColumn("group", struct(group_col))
    group_sizes = keyed.groupBy("group").agg(F.sum(count_col).alias("size"))
    return skew_safe_join(keyed, group_sizes, "group").drop("group")


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a group's cumulative counts to the exact value at ``ceil(probability * size)``."""
    numerator, denominator = probability.as_integer_ratio()
    return expr(
        f"min({value_col}) FILTER (WHERE reached * {denominator} >= size * {numerator})"
    )
