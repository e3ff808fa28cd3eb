"""Forecast the number of call starts per hour."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from callmetrics.functions.aggregates import coalesce_zero
from callmetrics.functions.clock import timestamp_literal, time_bucket
from callmetrics.sources import Dataset
from callmetrics.sources.scratch import materialize

DEFAULT_FORECAST_START = datetime(2026, 6, 17)

_HOURS_PER_WEEK = 7 * 24

# The trend is fitted to the most recent weeks; daily and weekly seasonality use the full history.
_TREND_WEEKS = 8


def count_hourly_call_starts(calls: DataFrame, start: datetime) -> DataFrame:
    """Count distinct ``calls`` per clock ``hour``, indexed relative to the hour of ``start``."""
    hour_offset = time_bucket("start_time", 3600) - time_bucket("origin", 3600)
    return (
        calls.filter("start_time IS NOT NULL")
        .withColumn("origin", timestamp_literal(start))
        .groupBy(hour_offset.alias("hour"))
        .agg(count_distinct("id").alias("calls"))
    )


def forecast_hourly_calls(calls: DataFrame, start: datetime, weeks: int) -> DataFrame:
    """Return forecast and actual hourly call starts for ``weeks`` weeks from ``start``.

    ``start`` must be on the hour. Each forecast is the weekly total, from a linear trend over
    recent weeks, times the day-of-week and hour-of-day shares. Pooling the shares over the full
    history averages out the noise that a seasonal naive forecast (copying last week) would repeat.
    """
    hourly_counts = materialize(count_hourly_call_starts(calls, start))
    history = hourly_counts.filter("hour < 0")

    def sum_calls_by(bucket_sql: str) -> dict[int, int]:
        return dict(history.groupBy(expr(bucket_sql)).sum("calls").collect())

    # These collect at most 24, 7 and _TREND_WEEKS + 1 rows to the driver.
    hour_shares = _smoothed_shares(sum_calls_by("pmod(hour, 24)"), 24)
    day_shares = _smoothed_shares(
        sum_calls_by(f"pmod(hour, {_HOURS_PER_WEEK}) div 24"), 7
    )
    weekly_totals = _forecast_weekly_totals(
        sum_calls_by(f"greatest(floor(hour / {_HOURS_PER_WEEK}), {-_TREND_WEEKS - 1})"),
        weeks,
    )

    def lookup(values: list[float], index_sql: str) -> Column:
        return lit(values)[expr(f"int({index_sql})")]

    forecast = (
        lookup(weekly_totals, f"hour div {_HOURS_PER_WEEK}")
        * lookup(day_shares, f"hour % {_HOURS_PER_WEEK} div 24")
        * lookup(hour_shares, "hour % 24")
    )
    horizon = calls.sparkSession.range(weeks * _HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour"
    )
    return horizon.join(hourly_counts, "hour", "left").select(
        (timestamp_literal(start) + expr("hour * INTERVAL 1 HOUR")).alias("hour_start"),
        forecast.alias("forecast_calls"),
        coalesce_zero("calls").alias("actual_calls"),
    )


def _smoothed_shares(counts: dict[int, int], num_buckets: int) -> list[float]:
    """Return each bucket's share of the calls, with add-one smoothing so that no share is 0."""
    smoothed = [counts.get(bucket, 0) + 1 for bucket in range(num_buckets)]
    return [calls / sum(smoothed) for calls in smoothed]


def _forecast_weekly_totals(past_totals: dict[int, int], weeks: int) -> list[float]:
    """Extrapolate weekly totals from past totals keyed by week offset (-1, -2 and so on).

    The earliest entry is dropped unless it is the only one, because it is either a partial week or
    the sum of all older weeks.
    """
    recent_weeks = range(min(min(past_totals, default=-1) + 1, -1), 0)
    degree = 1 if len(recent_weeks) > 2 else 0
    coefficients = np.polyfit(
        recent_weeks, [past_totals.get(week, 0) for week in recent_weeks], degree
    )
    return np.polyval(coefficients, np.arange(weeks)).clip(min=0).tolist()


def forecast_call_demand(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_FORECAST_START,
    weeks: int = 2,
) -> DataFrame:
    """Forecast hourly call starts for provider capacity planning, alongside the actual counts."""
    return forecast_hourly_calls(Dataset(spark, data_dir)["audio_calls"], start, weeks)
