"""Model evaluation metrics, computed from the export tables without Spark."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tests.support.exports import run_sql

_INTERACTIONS_SQL = """
    SELECT DISTINCT user_id, provider_id, created_at < '2026-06-01' AS is_past
    FROM (
        SELECT owner_user_id AS user_id, provider_id, c.created_at
        FROM audio_calls c JOIN audio_call_providers ON audio_call_id = id
        UNION ALL
        SELECT sender_user_id, provider_id, created_at FROM tips
    )
    WHERE user_id IS NOT NULL AND provider_id IN (SELECT id FROM providers)
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive outranks a negative (ties count half)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def unexplained_variance_ratio(segments: pd.DataFrame) -> float:
    """Return the ratio of within-segment to total sum of squares for the log-scaled features."""
    features = np.log1p(segments.drop(columns=["user_id", "segment"]).clip(lower=0))
    residuals = features - features.groupby(segments["segment"]).transform("mean")
    return (residuals**2).to_numpy().sum() / (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def count_calls_by_hour(data_dir: str) -> Counter:
    query = "SELECT date_trunc('hour', start_time), count(DISTINCT id) FROM audio_calls GROUP BY 1"
    return Counter(dict(row.values() for row in run_sql(data_dir, query).to_pylist()))


def compute_forecast_rmse(forecast: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    """Return the RMSE of the forecast and of a seasonal naive baseline (the last week, twice)."""
    forecast, counts = forecast.sort_values("hour_start"), count_calls_by_hour(data_dir)
    last_week = [counts[datetime(2026, 6, 10) + timedelta(hours=n)] for n in range(168)]
    predictions = (forecast["forecast_calls"], last_week * 2)
    return tuple(
        np.sqrt(((forecast["actual_calls"] - pred) ** 2).mean()) for pred in predictions
    )


def split_interactions(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Split each user's providers into train (before June) and test (June onward) interactions."""
    train, test = defaultdict(set), defaultdict(set)
    for row in run_sql(data_dir, _INTERACTIONS_SQL).to_pylist():
        (train if row["is_past"] else test)[row["user_id"]].add(row["provider_id"])
    return dict(train), test


def count_recommendation_hits(
    recommendations: pd.DataFrame, data_dir: str
) -> tuple[int, int]:
    """Count users with a test-period hit, for the model and for a top-10 popularity baseline."""
    train, test = split_interactions(data_dir)
    popularity = Counter(provider for seen in train.values() for provider in seen)
    ranking = sorted(popularity, key=lambda provider: (-popularity[provider], provider))
    recommended = recommendations.groupby("user_id")["provider_id"].agg(set)
    baseline = {
        user: [p for p in ranking if p not in seen][:10] for user, seen in train.items()
    }

    def count_hits(providers_by_user) -> int:
        return sum(not test[user].isdisjoint(providers_by_user[user]) for user in train)

    return count_hits(recommended), count_hits(baseline)
