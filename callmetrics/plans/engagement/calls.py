"""Call outcome and concurrency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, negative, struct, to_date, when

from callmetrics.functions.aggregates import sum_columns
from callmetrics.functions.billing import call_duration_seconds
from callmetrics.functions.text import UNKNOWN, normalize_label, matches_any
from callmetrics.model.tables import AUDIO_CALLS
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.intervals import intervals_to_deltas, sweep_line
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.sources import Dataset


def count_call_outcomes(calls: DataFrame) -> DataFrame:
    """Aggregate status counts, missed-call rate, mean duration and returning payers by lead provider.

    The mean covers ended calls with both a start and an end time. A returning payer has at least
    two ended calls with the provider.
    """
    statuses = AUDIO_CALLS.allowed_values("status")
    status_by_column = {
        **{f"{status}_calls": status for status in statuses},
        "other_calls": UNKNOWN,
    }
    outcomes = deduplicate_by_id(
        calls.filter("provider_user_id IS NOT NULL"),
        "id",
        "provider_user_id",
        "owner_user_id",
        normalize_label("status", statuses).alias("outcome"),
        when(matches_any("status", "ended"), call_duration_seconds()).alias("seconds"),
    )
    per_payer = outcomes.groupBy("provider_user_id", "owner_user_id").agg(
        *(
            expr(f"count_if(outcome = '{status}') AS {name}")
            for name, status in status_by_column.items()
        ),
        count("*").alias("calls"),
        count("seconds").alias("timed_calls"),
        F.sum("seconds").alias("seconds"),
    )
    return per_payer.groupBy("provider_user_id").agg(
        *sum_columns(*status_by_column),
        expr("sum(missed_calls) / sum(calls) AS missed_share"),
        expr("try_divide(sum(seconds), sum(timed_calls)) AS mean_seconds"),
        expr(
            "count(owner_user_id) FILTER (WHERE ended_calls >= 2) AS returning_payers"
        ),
    )


def call_outcomes_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call outcomes, missed-call rate, mean duration and returning payers per lead provider."""
    return count_call_outcomes(Dataset(spark, data_dir)["audio_calls"])


def compute_daily_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute each day's active call count, peak concurrency and the time of the first peak."""
    intervals = deduplicate_by_id(
        calls.filter("end_time > start_time"), "id", "start_time", "end_time"
    )

    # Add a zero delta at each midnight a call spans, so open calls carry over into the next day.
    midnight_deltas = (
        calls.selectExpr(
            "to_date(start_time) AS first_day", "to_date(end_time) AS last_day"
        )
        .filter("last_day > first_day")
        .distinct()
        .selectExpr("explode(sequence(first_day + 1, last_day)) AS day")
        .selectExpr("CAST(day AS TIMESTAMP_NTZ) AS at", "0 AS change")
    )
    concurrency = sweep_line(
        union_by_name(
            intervals_to_deltas(intervals, [], "start_time", "end_time"),
            midnight_deltas,
        ),
        [],
    )
    is_midnight = "at = CAST(to_date(at) AS TIMESTAMP_NTZ)"
    return (
        concurrency.filter("load > 0")
        .groupBy(to_date("at").alias("day"))
        .agg(
            expr(f"sum(IF({is_midnight}, load, starts)) AS running_calls"),
            F.max("load").alias("peak_calls"),
            min_by("at", struct(negative("load"), "at")).alias("peak_at"),
        )
    )


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak of concurrent calls across the service, for capacity planning."""
    return compute_daily_peak_concurrency(Dataset(spark, data_dir)["audio_calls"])
