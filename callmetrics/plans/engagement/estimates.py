"""Approximate dashboard metrics, computed by shuffling fixed-size sketches instead of rows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    to_date,
)

from callmetrics.functions.clock import month_start
from callmetrics.functions.text import normalize_text
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import build_activity_events
from callmetrics.sources import Dataset, Tables

ACTIVITY_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def estimate_active_users(tables: Tables) -> DataFrame:
    """Estimate distinct users over the trailing windows ending on each day with activity.

    Each event is added to one daily HyperLogLog sketch; longer windows union the daily sketches.
    """
    daily_sketches = (
        build_activity_events(tables)
        .groupBy(to_date("created_at").alias("active_on"))
        .agg(hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"))
    )
    window_estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days})) AS {name}"
        )
        for name, days in ACTIVITY_WINDOWS.items()
    )
    return (
        daily_sketches.withColumn(
            "age", explode(lit(list(range(max(ACTIVITY_WINDOWS.values())))))
        )
        .groupBy(date_add("active_on", "age").alias("day"))
        .agg(F.min("age").alias("quiet_days"), *window_estimates)
        .filter("quiet_days = 0")
        .drop("quiet_days")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 30-day active users."""
    return estimate_active_users(Dataset(spark, data_dir))


def estimate_leg_duration_quantiles(legs: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the exact count and approximate quantiles of positive leg durations per service type."""
    service_types = providers.select("id", normalize_text("service_type")).toDF(
        "provider_id", "service_type"
    )
    probabilities = list(DURATION_QUANTILES.values())
    return (
        skew_safe_join(
            legs.filter("duration_seconds > 0").distinct(),
            service_types,
            "provider_id",
            "inner",
        )
        .groupBy("service_type")
        .agg(
            count("*").alias("legs"),
            percentile_approx(
                "duration_seconds", probabilities, _QUANTILE_ACCURACY
            ).alias("found"),
        )
        .selectExpr(
            "service_type",
            "legs",
            *(
                f"found[{index}] AS {name}"
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 billed leg duration for each service type."""
    dataset = Dataset(spark, data_dir)
    return estimate_leg_duration_quantiles(
        dataset["audio_call_providers"], dataset["providers"]
    )


def estimate_heavy_hitter_rooms(messages: DataFrame, share: float) -> DataFrame:
    """Return every room with at least ``share`` of a month's raw rows, and none below half that.

    This measures traffic, so duplicates and deleted messages are included. A frequent-items sketch
    tracking ``m`` rooms has an error below ``3.5 / m`` of the month's rows. The sketch is sized for
    an error below ``share / 4``, and the cutoff is ``0.75 * share``.
    """
    cutoff_share = 0.75 * share
    top_k = ceil(2 / share)
    max_items_tracked = ceil(20 / share)
    return (
        messages.filter("room_id IS NOT NULL")
        .groupBy(month_start("created_at").alias("month"))
        .agg(
            count("*").alias("month_rows"),
            expr(f"approx_top_k(room_id, {top_k}, {max_items_tracked}) AS rooms"),
        )
        .selectExpr("month", "inline(rooms) AS (room_id, estimated_rows)", "month_rows")
        .filter(col("estimated_rows") >= col("month_rows") * cutoff_share)
    )


def approx_busiest_rooms(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the rooms with a large share of each month's message traffic, with estimated counts."""
    return estimate_heavy_hitter_rooms(Dataset(spark, data_dir)["room_messages"], share)
