"""Validate tips as they arrive and alert on tipping bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from callmetrics.functions.billing import is_valid_tip_amount
from callmetrics.functions.rules import violates_any_rule
from callmetrics.model.tables import MAX_TIP_TOKENS, TIPS
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import with_existence_flags
from callmetrics.sources import Tables
from callmetrics.sources.dataset import declared_schema
from callmetrics.sources.parts import AppendTable, UpsertTable
from callmetrics.sources.scratch import Snapshots
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream

BURST_TIP_THRESHOLD = 5


def tip_ledger_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of accepted tips."""
    return AppendTable(spark, f"{folder}/ledger", declared_schema("tips"))


def tip_quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of rejected tips, with the rejection reason in ``verdict``."""
    return AppendTable(
        spark, f"{folder}/quarantine", f"{declared_schema('tips')}, verdict string"
    )


def burst_alerts_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of burst alerts, keyed by sender and ten-minute window."""
    schema = (
        "sender_user_id bigint, window_start timestamp_ntz, tip_count bigint, tokens bigint,"
        " providers_tipped bigint"
    )
    return UpsertTable(
        spark, f"{folder}/alerts", schema, ["sender_user_id", "window_start"]
    )


def validate_tips(tips_df: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each tip fails, or ``accepted``."""
    flagged_df = with_existence_flags(
        tips_df,
        has_provider=tables["providers"].selectExpr("id AS provider_id"),
        has_sender=tables["users"].selectExpr("id AS sender_user_id"),
    )
    verdict = (
        when(violates_any_rule(TIPS.required_rules), "missing_value")
        .when(~is_valid_tip_amount(), "bad_amount")
        .when(violates_any_rule(TIPS.domains), "bad_type")
        .when(~col("has_provider"), "unknown_provider")
        .when(~col("has_sender"), "unknown_sender")
        .otherwise("accepted")
    )
    return flagged_df.select(*TIPS.columns, verdict.alias("verdict"))


def stream_tip_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate and validate tips, appending valid ones to the ledger and quarantining the rest.

    Writes ``ledger`` and ``quarantine``, and returns every tip processed so far with its verdict.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    ledger_table = tip_ledger_table(spark, job.folder)
    quarantine_table = tip_quarantine_table(spark, job.folder)
    staging = Snapshots(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = staging.save(validate_tips(staging.save(batch_df), job.fixed))
        ledger_table.write(
            validated_df.filter("verdict = 'accepted'").drop("verdict"), batch_id
        )
        quarantine_table.write(validated_df.filter("verdict != 'accepted'"), batch_id)

    job.run(deduplicate_stream(job.arriving("tips"), "id"), "append", process_batch)
    return union_by_name(
        ledger_table.read().withColumn("verdict", lit("accepted")),
        quarantine_table.read(),
    ).select("id", "provider_id", "sender_user_id", "tip_amount_tokens", "verdict")


def find_bursts(tips_df: DataFrame) -> DataFrame:
    """Return running totals for each sender and window with too many valid tips or tokens.

    Uses ten-minute windows that slide every five minutes. Totals only increase, so an alert is
    never retracted.
    """
    valid_tips_df = tips_df.filter(is_valid_tip_amount()).filter(
        "sender_user_id IS NOT NULL"
    )

    def assign_windows(df: DataFrame, column: str) -> DataFrame:
        window = F.window("created_at", "10 minutes", "5 minutes")
        return df.select("sender_user_id", window.start.alias("window_start"), column)

    # Streaming does not support distinct counts, so emit one event per sender, window and provider.
    distinct_tips_df = deduplicate_stream(
        valid_tips_df.drop("provider_id", "tip_type"), "id"
    )
    distinct_providers_df = deduplicate_stream(
        assign_windows(valid_tips_df, "provider_id")
    )
    return (
        union_by_name(
            assign_windows(distinct_tips_df, "tip_amount_tokens"), distinct_providers_df
        )
        .groupBy("sender_user_id", "window_start")
        .agg(
            count("tip_amount_tokens").alias("tip_count"),
            F.sum("tip_amount_tokens").alias("tokens"),
            count("provider_id").alias("providers_tipped"),
        )
        .filter(f"tip_count >= {BURST_TIP_THRESHOLD} OR tokens > {MAX_TIP_TOKENS}")
    )


def stream_tip_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert on senders who, within ten minutes, tip too often or total over the single-tip limit.

    Writes ``alerts``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    alerts_table = burst_alerts_table(spark, job.folder)
    job.run(find_bursts(job.arriving("tips")), "update", alerts_table.upsert)
    return alerts_table.read()
