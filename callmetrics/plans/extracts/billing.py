"""Drill-down extracts for the earnings report, covering each step from billed seconds to payout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from callmetrics.functions.aggregates import coalesce_zero
from callmetrics.functions.billing import (
    MONEY_TYPE,
    deduct_provider_fee,
    call_duration_seconds,
    gross_tokens,
    to_whole_minutes,
)
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import deduplicate_by_id, with_artist_earn
from callmetrics.plans.reports.fanout import fanout_factor
from callmetrics.plans.reports.providers import (
    aggregate_leg_totals,
    with_revenue_totals,
)
from callmetrics.sources import Dataset, Tables


def legs_with_computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct leg's billed seconds and flat-fee payout, with its call's duration."""
    dataset = Dataset(spark, data_dir)
    call_durations = deduplicate_by_id(
        dataset["audio_calls"], "id", call_duration_seconds()
    ).toDF("audio_call_id", "call_seconds")
    legs = with_artist_earn(dataset["audio_call_providers"].distinct())
    return skew_safe_join(legs, call_durations, "audio_call_id").select(
        "audio_call_id",
        "provider_id",
        "duration_seconds",
        "artist_earn",
        "call_seconds",
    )


def leg_gross_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw leg row's minutes and tokens before fees, both truncated toward zero."""
    return Dataset(spark, data_dir)["audio_call_providers"].select(
        "audio_call_id",
        "provider_id",
        to_whole_minutes(col("duration_seconds")).alias("minutes"),
        gross_tokens().alias("gross_tokens"),
    )


def _provider_fees(tables: Tables) -> DataFrame:
    return tables["providers"].selectExpr(
        "id AS provider_id", "platform_fee_percentage"
    )


def leg_net_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross tokens and exact net tokens after fees for each distinct leg of a known provider."""
    dataset = Dataset(spark, data_dir)
    legs = dataset["audio_call_providers"].distinct()
    return skew_safe_join(legs, _provider_fees(dataset), "provider_id", "inner").select(
        "audio_call_id",
        "provider_id",
        gross_tokens().alias("gross_tokens"),
        deduct_provider_fee(gross_tokens()).cast(MONEY_TYPE).alias("net_tokens"),
    )


def leg_whole_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's net earnings and its payout, truncated toward zero to whole tokens."""
    return leg_net_tokens(spark, data_dir).selectExpr(
        "audio_call_id",
        "provider_id",
        "net_tokens",
        "bigint(net_tokens) AS whole_tokens",
    )


def billed_seconds_by_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed seconds over each call's distinct legs; null if no leg has a duration."""
    legs = Dataset(spark, data_dir)["audio_call_providers"].distinct()
    return legs.groupBy("audio_call_id").agg(
        F.sum("duration_seconds").alias("billed_seconds")
    )


def provider_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct legs, calls, billed seconds and gross tokens per provider, known or not."""
    return aggregate_leg_totals(Dataset(spark, data_dir)["audio_call_providers"])


def provider_net_call_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee percentage and total net leg earnings for each known provider with legs."""
    dataset = Dataset(spark, data_dir)
    net_tokens = (
        coalesce_zero(deduct_provider_fee(col("gross_tokens")))
        .cast(MONEY_TYPE)
        .alias("net_tokens")
    )
    return (
        aggregate_leg_totals(dataset["audio_call_providers"])
        .join(_provider_fees(dataset), "provider_id")
        .select("provider_id", "platform_fee_percentage", net_tokens)
    )


def provider_fanout_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's legs, tips and the rows the legacy report's fan-out join would produce."""
    dataset = Dataset(spark, data_dir)
    joined_row_count = fanout_factor("legs", fanout=True) * fanout_factor(
        "tips", fanout=True
    )
    revenue_totals = with_revenue_totals(
        dataset["providers"], dataset["audio_call_providers"], dataset["tips"]
    )
    return revenue_totals.select(
        "provider_id", "legs", "tips", joined_row_count.alias("joined_rows")
    )
