"""Unsupervised anomaly detection for tip senders.

The baseline is the empirical distribution of each signal over all senders. A sender's score sums
per-signal scores based on upper-tail probability; see Li et al., "ECOD: Unsupervised Outlier
Detection Using Empirical Cumulative Distribution Functions" (2022). The score prioritizes a manual
review queue and is not proof of abuse. Moderators mostly review heavy tippers, so their labels are
biased and are used to evaluate the ranking rather than to train it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, negative

from callmetrics.functions.billing import is_valid_tip_amount
from callmetrics.functions.clock import time_bucket
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.outliers import with_tail_scores
from callmetrics.operators.running import with_row_number
from callmetrics.plans.facts import deduplicate_by_id, select_provider_accounts
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize

# Per-sender features. Higher values are always more suspicious.
SIGNALS = {
    "largest_tip": "the largest single amount",
    "invalid_tips": "tips with a missing or forbidden amount",
    "burst_tips": "the most tips within one clock period of ten minutes",
    "burst_tokens": "the most tokens within one such period, beyond its largest tip",
    "self_tokens": "tokens sent to the sender's own provider profile",
    "returned_tokens": "tokens that the recipients tipped back",
    "relayed_tokens": "tokens both received from others and sent to others, as in a ring",
    "stranger_tokens": "the most tokens sent to one provider whom the sender never called",
    "first_day_tokens": "tokens sent within a day of signing up, or without an account",
}

_BURST_WINDOW_SECONDS = 600


def _timing_signals(tips: DataFrame, users: DataFrame) -> DataFrame:
    window_stats = tips.groupBy(
        "sender", time_bucket("created_at", _BURST_WINDOW_SECONDS).alias("slot")
    ).agg(
        count("*").alias("tips"),
        F.sum("tokens").alias("tokens"),
        F.max("tokens").alias("largest"),
        F.min("created_at").alias("began_at"),
        count_if("invalid").alias("invalid"),
    )
    accounts = users.selectExpr(
        "id AS sender", "created_at + INTERVAL 1 DAY AS settled_at"
    )
    return (
        skew_safe_join(window_stats, accounts, "sender")
        .groupBy("sender")
        .agg(
            F.sum("tips").alias("tips"),
            F.sum("tokens").alias("tokens"),
            F.max("largest").alias("largest_tip"),
            F.sum("invalid").alias("invalid_tips"),
            F.max("tips").alias("burst_tips"),
            expr("max(tokens - largest) AS burst_tokens"),
            expr("sum(IF(began_at >= settled_at, 0, tokens)) AS first_day_tokens"),
        )
    )


def _recipient_signals(
    tips: DataFrame, providers: DataFrame, calls: DataFrame
) -> DataFrame:
    tip_edges = skew_safe_join(
        tips, select_provider_accounts(providers), "provider_id", "inner"
    ).selectExpr(
        "stack(2, sender, provider_user_id, tokens, 0L, provider_user_id, sender, 0L, tokens)"
        " AS (sender, other, sent, received)"
    )
    call_edges = calls.selectExpr(
        "owner_user_id AS sender", "provider_user_id AS other", "1 AS call"
    )
    return (
        union_by_name(tip_edges, call_edges)
        .filter("sender IS NOT NULL AND other IS NOT NULL")
        .groupBy("sender", "other")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            count("call").alias("calls"),
        )
        .filter("sent IS NOT NULL")
        .groupBy("sender")
        .agg(
            expr("sum(IF(sender = other, sent, 0)) AS self_tokens"),
            expr(
                "sum(IF(sender = other, 0, least(sent, received))) AS returned_tokens"
            ),
            expr(
                "least(sum(IF(sender = other, 0, sent)), sum(IF(sender = other, 0, received)))"
                " AS relayed_tokens"
            ),
            expr("max(IF(calls = 0, sent, 0)) AS stranger_tokens"),
        )
    )


def compute_sender_signals(tables: Tables) -> DataFrame:
    """Return one row per ``sender_user_id`` with ``tips``, ``tokens`` and all signal columns."""
    tips = deduplicate_by_id(
        tables["tips"].filter("sender_user_id IS NOT NULL"),
        "id",
        "provider_id",
        "created_at",
        expr("sender_user_id AS sender"),
        expr("bigint(greatest(tip_amount_tokens, 0)) AS tokens"),
        (~is_valid_tip_amount()).alias("invalid"),
    )
    recipient_signals = _recipient_signals(
        tips, tables["providers"], tables["audio_calls"]
    )
    return (
        _timing_signals(tips, tables["users"])
        .join(recipient_signals, "sender", "left")
        .fillna(0, list(SIGNALS))
        .withColumnRenamed("sender", "sender_user_id")
    )


def rank_senders(tables: Tables) -> DataFrame:
    """Return each sender's signals, ``abuse_score``, most anomalous signal and rank (``place``)."""
    signals = materialize(compute_sender_signals(tables))
    scored = with_tail_scores(signals, list(SIGNALS)).withColumn(
        "calm", negative("score")
    )
    return with_row_number(scored, [], ["calm", "sender_user_id"], "place").selectExpr(
        "sender_user_id",
        "place",
        "score AS abuse_score",
        "main_signal",
        "tips",
        "tokens",
        *SIGNALS,
    )


def detect_tip_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders by how anomalous their tip amounts, timing and recipients are."""
    return rank_senders(Dataset(spark, data_dir))
