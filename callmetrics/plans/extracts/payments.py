"""Drill-down extracts of calls and tips for the spend reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, when

from callmetrics.functions.aggregates import coalesce_zero
from callmetrics.functions.billing import is_valid_tip_amount
from callmetrics.functions.text import matches_any
from callmetrics.model.tables import TIPS
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import (
    DEFAULT_LOAD_TIME,
    call_activity_events,
    deduplicate_by_id,
    tip_activity_events,
)
from callmetrics.plans.loading.submissions import (
    filter_inserts,
    names,
    parse_submissions,
    with_defaults,
)
from callmetrics.plans.reports.members import aggregate_payer_totals
from callmetrics.plans.reports.providers import aggregate_tip_totals
from callmetrics.sources import Dataset

_CALL_BALANCES = """
    WITH paid AS (
        SELECT owner_user_id AS user_id, sum(total_cost_tokens) AS tokens
        FROM {calls} GROUP BY owner_user_id
    ), earned AS (
        SELECT provider_user_id AS user_id, sum(artist_earnings_total) AS tokens
        FROM {calls} GROUP BY provider_user_id
    )
    SELECT user_id,
           coalesce(paid.tokens, 0) AS tokens_paid,
           coalesce(earned.tokens, 0) AS tokens_earned
    FROM paid FULL JOIN earned USING (user_id)
    WHERE user_id IS NOT NULL
"""


def payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw call and tip rows that have a payer, including duplicates."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        call_activity_events(dataset["audio_calls"]),
        tip_activity_events(dataset["tips"]),
    )


def call_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens each user paid for calls and earned from calls."""
    balance_columns = [
        "owner_user_id",
        "provider_user_id",
        "total_cost_tokens",
        "artist_earnings_total",
    ]
    calls = deduplicate_by_id(
        Dataset(spark, data_dir)["audio_calls"], "id", *balance_columns
    )
    return spark.sql(_CALL_BALANCES, calls=calls)


def payers_with_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's call count, call spend and owned room count, including non-members."""
    dataset = Dataset(spark, data_dir)
    room_counts = (
        dataset["rooms"].groupBy("owner_user_id").count().toDF("user_id", "rooms_owned")
    )
    payers = aggregate_payer_totals(dataset["audio_calls"]).filter(
        "user_id IS NOT NULL"
    )
    return payers.join(room_counts, "user_id", "left").fillna(0, ["rooms_owned"])


def member_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and distinct tip sent, with nulls for members who sent none."""
    dataset = Dataset(spark, data_dir)
    members = dataset["members"].select("user_id").dropna().distinct()
    sent_tips = dataset["tips"].selectExpr(
        "sender_user_id AS user_id", "id AS tip_id", "tip_amount_tokens"
    )
    # Union a semi join and an anti join: an outer join cannot split a skewed sender across tasks.
    return union_by_name(
        skew_safe_join(sent_tips.distinct(), members, "user_id", "left_semi"),
        members.join(sent_tips.select("user_id").distinct(), "user_id", "left_anti"),
    )


def provider_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's distinct tip count and token total, or zeros if they have no tips."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset["providers"]
        .selectExpr("id AS provider_id")
        .join(
            aggregate_tip_totals(dataset["tips"], "provider_id"), "provider_id", "left"
        )
        .withColumns({name: coalesce_zero(name) for name in ("tips", "tip_tokens")})
    )


def tippers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tip senders, sorted by total tokens tipped in descending order."""
    tips = Dataset(spark, data_dir)["tips"].filter("sender_user_id IS NOT NULL")
    return aggregate_tip_totals(tips, "sender_user_id").orderBy(
        desc("tip_tokens"), "sender_user_id"
    )


def tip_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each tip row's amount as valid (1) or invalid (0), and return the amount if valid."""
    return Dataset(spark, data_dir)["tips"].select(
        "id",
        when(is_valid_tip_amount(), 1).otherwise(0).alias("is_valid"),
        when(is_valid_tip_amount(), col("tip_amount_tokens")).alias("valid_tokens"),
    )


def gifts_and_large_tips(
    spark: SparkSession, data_dir: str, min_tokens: int = 1000
) -> DataFrame:
    """Return the distinct tips with a valid amount that are gifts or worth at least ``min_tokens``."""
    is_gift_or_large = matches_any("tip_type", "gift", "super_gift") | (
        col("tip_amount_tokens") >= min_tokens
    )
    return (
        Dataset(spark, data_dir)["tips"]
        .filter(is_valid_tip_amount() & is_gift_or_large)
        .distinct()
    )


def stamped_tip_submissions(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return each parseable tip submission's ``created_at``, defaulting to ``load_time`` if omitted."""
    tip_inserts = filter_inserts(Dataset(spark, data_dir)["inbound_rows"]).filter(
        "target_table = 'tips'"
    )
    parsed_tips = parse_submissions(tip_inserts, TIPS).filter("fault IS NULL")
    uses_load_time = expr(f"NOT {names('created_at')} AS stamped_by_load")
    return deduplicate_by_id(
        with_defaults(parsed_tips, TIPS, load_time),
        "seq_no",
        "created_at",
        uses_load_time,
    )
