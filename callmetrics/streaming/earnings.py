"""Incrementally update corrected provider earnings as legs and tips arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callmetrics.functions.aggregates import sum_columns
from callmetrics.functions.billing import MONEY_TYPE, gross_tokens
from callmetrics.operators.frames import union_by_name
from callmetrics.plans.reports.providers import earnings_columns
from callmetrics.sources.parts import UpsertTable
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream


def earnings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of running earnings for each known provider with a leg or a tip."""
    schema = (
        "provider_id bigint, total_calls bigint, total_call_minutes bigint,"
        f" total_call_earnings {MONEY_TYPE}, total_tips_received bigint, grand_total_earnings {MONEY_TYPE}"
    )
    return UpsertTable(spark, f"{folder}/earnings", schema, ["provider_id"])


def aggregate_running_earnings(
    legs_df: DataFrame, tips_df: DataFrame, providers_df: DataFrame
) -> DataFrame:
    """Compute the corrected earnings report as a streaming aggregation.

    The state holds whole seconds and tokens; minutes and fees are derived from it on every update.
    """
    # Streaming does not support distinct counts, so emit one event per distinct provider and call.
    events_df = union_by_name(
        deduplicate_stream(legs_df).select(
            "provider_id",
            col("duration_seconds").alias("seconds"),
            gross_tokens().alias("gross_tokens"),
        ),
        deduplicate_stream(legs_df.select("provider_id", "audio_call_id")).selectExpr(
            "provider_id", "1 AS calls"
        ),
        deduplicate_stream(
            tips_df.select("id", "provider_id", "tip_amount_tokens"), "id"
        ).selectExpr("provider_id", "tip_amount_tokens AS tip_tokens"),
    )
    return (
        events_df.groupBy("provider_id")
        .agg(*sum_columns("calls", "seconds", "gross_tokens", "tip_tokens"))
        .join(
            providers_df.selectExpr("id AS provider_id", "platform_fee_percentage"),
            "provider_id",
        )
        .select("provider_id", *earnings_columns(fanout=False))
    )


def stream_provider_earnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each provider's corrected earnings as legs and tips arrive.

    Writes ``earnings``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    table = earnings_table(spark, job.folder)
    earnings_df = aggregate_running_earnings(
        job.arriving("audio_call_providers"),
        job.arriving("tips"),
        job.fixed["providers"],
    )
    job.run(earnings_df, "update", table.upsert)
    return table.read()
