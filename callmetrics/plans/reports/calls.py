"""Reports on the two computed columns: call duration and flat-fee payout per call leg."""

from pyspark.sql import DataFrame, SparkSession

from callmetrics.plans.facts import deduplicate_by_id, with_artist_earn, with_duration
from callmetrics.sources import Dataset, Tables


def call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call row, including duplicates, with its duration in seconds."""
    calls_df = Dataset(spark, data_dir)["audio_calls"]
    return with_duration(calls_df.select("id", "status", "start_time", "end_time"))


def finished_calls_report(tables: Tables) -> DataFrame:
    """Return the timestamps and duration of each distinct call with an end time, in any status."""
    finished_df = tables["audio_calls"].filter("end_time IS NOT NULL")
    return with_duration(deduplicate_by_id(finished_df, "id", "start_time", "end_time"))


def finished_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated calls that have an end time, with their duration in seconds."""
    return finished_calls_report(Dataset(spark, data_dir))


def artist_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call leg row, including duplicates, with its payout after the flat 20% fee."""
    legs_df = Dataset(spark, data_dir)["audio_call_providers"]
    return with_artist_earn(
        legs_df.select(
            "audio_call_id", "provider_id", "price_tokens", "duration_seconds"
        )
    )
