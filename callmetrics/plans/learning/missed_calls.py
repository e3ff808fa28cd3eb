"""Predict whether a provider will miss a call, as of the time it is placed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, min_by, struct

from callmetrics.functions.text import matches_any
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.logistic import fit_logistic
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.plans.learning.cutoff import DEFAULT_CUTOFF, created_before
from callmetrics.sources import Dataset
from callmetrics.sources.scratch import materialize

# Smooth each provider's counts with a prior of 3 misses in 20 calls, so a short history has little
# weight. Each training call is excluded from its own counts (leave-one-out) to avoid label leakage.
_SMOOTHED_MISSED_SQL = "coalesce(past_missed, 0) - int(is_past AND missed) + 3"
_SMOOTHED_ANSWERED_SQL = "coalesce(past_answered, 0) - int(is_past AND NOT missed) + 17"

FEATURES = {
    "record": f"log(({_SMOOTHED_MISSED_SQL}) / ({_SMOOTHED_ANSWERED_SQL}))",
    "unavailable": "int(is_available IS FALSE)",
    "verified": "int(is_verified IS TRUE)",
    "seniority": "least(greatest(level, 1), 10)",
    "stars": "least(greatest(coalesce(rating, 4), 0), 5)",
    "at_night": "int(hour(placed_at) < 7)",
    "hour_sine": "sin(hour(placed_at) * pi() / 12)",
    "hour_cosine": "cos(hour(placed_at) * pi() / 12)",
    "at_weekend": "int(weekday(to_date(placed_at)) >= 5)",
}


def score_missed_calls(
    calls: DataFrame, providers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the miss probability and outcome of each ended or missed call from ``cutoff`` on.

    Features cover the time of the call, the provider's profile and their history before the cutoff.
    """
    attempts = deduplicate_by_id(
        calls.filter(matches_any("status", "ended", "missed")),
        "id",
        "provider_user_id",
        coalesce("start_time", "created_at").alias("placed_at"),
        matches_any("status", "missed").alias("missed"),
        created_before(cutoff).alias("is_past"),
    )
    provider_history = (
        attempts.filter("is_past")
        .groupBy("provider_user_id")
        .agg(
            expr("count_if(missed) AS past_missed"),
            expr("count_if(NOT missed) AS past_answered"),
        )
    )
    profile = struct("is_available", "is_verified", "level", "rating")
    profiles = (
        providers.groupBy(col("user_id").alias("provider_user_id"))
        .agg(min_by(profile, "id").alias("first"))
        .select("provider_user_id", "first.*")
    )
    provider_features = profiles.join(provider_history, "provider_user_id", "full")
    feature_exprs = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    examples = materialize(
        skew_safe_join(attempts, provider_features, "provider_user_id").selectExpr(
            "id", "missed", "is_past", *feature_exprs
        )
    )
    probability = fit_logistic(examples.filter("is_past"), list(FEATURES), "missed")
    return examples.filter("NOT is_past").select(
        col("id").alias("call_id"), probability.alias("miss_score"), "missed"
    )


def predict_missed_calls(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that the provider misses each new call."""
    dataset = Dataset(spark, data_dir)
    return score_missed_calls(dataset["audio_calls"], dataset["providers"], cutoff)
