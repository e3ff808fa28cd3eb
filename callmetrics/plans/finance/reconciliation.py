"""Reconciliation of denormalized values whose consistency no constraint enforces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from callmetrics.functions.aggregates import sum_or_zero
from callmetrics.functions.billing import gross_tokens
from callmetrics.functions.clock import seconds_between
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.plans.reports.providers import aggregate_tip_totals
from callmetrics.sources import Dataset


def reconcile_call_costs(calls: DataFrame, legs: DataFrame) -> DataFrame:
    """Return calls whose stored cost differs from their leg total or their revenue split.

    The differences are ``leg_gap`` and ``split_gap`` respectively. Null totals are treated as 0.
    """
    total_columns = [
        "total_cost_tokens",
        "artist_earnings_total",
        "platform_earnings_total",
    ]
    leg_totals = (
        legs.distinct()
        .groupBy(col("audio_call_id").alias("id"))
        .agg(count("*").alias("legs"), F.sum(gross_tokens()).alias("leg_cost"))
    )
    return (
        calls.select("id", *total_columns)
        .dropDuplicates(["id"])
        .join(leg_totals, "id", "left")
        .fillna(0, ["legs", "leg_cost", *total_columns])
        .withColumn("stored_cost", col("total_cost_tokens").cast("bigint"))
        .selectExpr(
            "id AS call_id",
            "legs",
            "stored_cost",
            "leg_cost",
            "stored_cost - leg_cost AS leg_gap",
            "stored_cost - artist_earnings_total - platform_earnings_total AS split_gap",
        )
        .filter("leg_gap != 0 OR split_gap != 0")
    )


def call_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls whose stored cost does not match their leg total or their revenue split."""
    dataset = Dataset(spark, data_dir)
    return reconcile_call_costs(dataset["audio_calls"], dataset["audio_call_providers"])


def reconcile_leg_times(legs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return legs whose billed and elapsed seconds differ, or that extend outside their call.

    A null timestamp or an unmatched call does not itself count as a mismatch.
    """
    call_intervals = deduplicate_by_id(
        calls, "id", "start_time", "end_time"
    ).withColumnRenamed("id", "audio_call_id")
    return (
        skew_safe_join(legs.distinct(), call_intervals, "audio_call_id")
        .select(
            "audio_call_id",
            "provider_id",
            "joined_at",
            col("duration_seconds").alias("billed_seconds"),
            seconds_between("joined_at", "left_at").alias("clock_seconds"),
            expr(
                "(joined_at < start_time OR left_at > end_time) IS TRUE AS outside_call"
            ),
        )
        .filter("outside_call OR billed_seconds != clock_seconds")
    )


def leg_time_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report legs whose timestamps mismatch the billed duration or fall outside their call."""
    dataset = Dataset(spark, data_dir)
    return reconcile_leg_times(dataset["audio_call_providers"], dataset["audio_calls"])


def reconcile_room_tips(room_providers: DataFrame, tips: DataFrame) -> DataFrame:
    """Return provider ids, including orphaned ones, whose roster and ledger tip totals differ."""
    roster_totals = (
        room_providers.distinct()
        .groupBy("provider_id")
        .agg(sum_or_zero("tip_amount").alias("roster"))
    )
    ledger_totals = aggregate_tip_totals(tips, "provider_id").selectExpr(
        "provider_id", "tip_tokens AS ledger"
    )
    return (
        roster_totals.join(ledger_totals, "provider_id", "full")
        .selectExpr(
            "provider_id",
            "coalesce(roster, 0) AS roster_tokens",
            "coalesce(ledger, 0) AS ledger_tokens",
            "coalesce(roster, 0) - coalesce(ledger, 0) AS gap",
            "CASE WHEN ledger IS NULL THEN 'roster' WHEN roster IS NULL THEN 'ledger'"
            " ELSE 'both' END AS found_in",
        )
        .filter("provider_id IS NOT NULL AND gap != 0")
    )


def room_tip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report providers whose tip totals on the room rosters do not match the tip ledger."""
    dataset = Dataset(spark, data_dir)
    return reconcile_room_tips(dataset["room_providers"], dataset["tips"])
