"""Tests for model quality on held-out data and for data leakage."""

from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from callmetrics.catalog import JOBS
from tests.support import scoring
from tests.support.exports import (
    make_user_rows,
    offset_timestamp,
    read_export,
    get_sample_dir,
    write_export,
)

SPLIT_DATE = datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def run(spark):
    return cache(
        lambda name, data_dir: JOBS[name](spark, data_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def other_june(tmp_path_factory, sample) -> str:
    """Write a copy of the sample with all outcomes in the holdout period (June) altered."""
    tables = read_export(sample)
    for name, overrides in {
        "room_messages": {"deleted_at": SPLIT_DATE, "user_id": 1, "room_id": None},
        "audio_calls": {"status": "missed", "end_time": None, "total_cost_tokens": 0},
        "tips": {"provider_id": 5, "sender_user_id": 1},
    }.items():
        for row in tables[name]:
            if row["created_at"] >= SPLIT_DATE:
                row.update(overrides)
    return write_export(tmp_path_factory.mktemp("other_june"), tables)


def test_single_class_training_data_yields_constant_probability(run, export):
    calls = [
        {"id": n, "created_at": offset_timestamp() if n < 9 else SPLIT_DATE}
        for n in range(1, 11)
    ]
    assert list(
        run("predict_missed_calls", export(audio_calls=calls))["miss_score"]
    ) == [0.1, 0.1]


def test_segments_explain_most_variance(run, sample):
    segments = run("segment_members", sample)
    assert set(segments["segment"]) == set(range(5))
    assert scoring.unexplained_variance_ratio(segments) <= 0.25


def test_segment_features_match_member_metrics(run, awkward_dir):
    segments = run("segment_members", awkward_dir).set_index("user_id").sort_index()
    spend = run("member_spend_corrected", awkward_dir).set_index("user_id").sort_index()
    assert segments["calls"].equals(spend["total_calls_made"])
    assert segments["call_tokens"].equals(spend["total_tokens_spent_on_calls"])
    assert segments["tip_tokens"].equals(spend["total_tokens_spent_on_tips"])
    messages = read_export(awkward_dir)["room_messages"]
    for user, message_count in segments["messages"].items():
        assert message_count == len(
            {row["message_id"] for row in messages if row["user_id"] == user}
        )


def test_forecast_beats_seasonal_naive_baseline(run, sample):
    forecast = run("forecast_call_demand", sample)
    hours = [datetime(2026, 6, 17) + timedelta(hours=n) for n in range(336)]
    counts = scoring.count_calls_by_hour(sample)
    assert sorted(zip(forecast["hour_start"], forecast["actual_calls"])) == [
        (hour, counts[hour]) for hour in hours
    ]
    rmse, baseline_rmse = scoring.compute_forecast_rmse(forecast, sample)
    assert rmse < baseline_rmse


def test_forecast_ignores_holdout_calls(run, sample, export):
    calls = read_export(sample)["audio_calls"]
    train_calls = [
        call
        for call in calls
        if (call["start_time"] or SPLIT_DATE) < datetime(2026, 6, 17)
    ]
    with_holdout, without_holdout = (
        run("forecast_call_demand", data_dir)
        .sort_values("hour_start")["forecast_calls"]
        .tolist()
        for data_dir in (sample, export(audio_calls=train_calls))
    )
    assert without_holdout == with_holdout


def test_forecast_is_valid_with_irregular_or_empty_history(run, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        forecast = run("forecast_call_demand", data_dir)["forecast_calls"]
        assert (
            len(forecast) == 336
            and np.isfinite(forecast).all()
            and (forecast >= 0).all()
        )


def test_recommendations_beat_popularity_baseline(run, sample):
    hits, baseline_hits = scoring.count_recommendation_hits(
        run("recommend_providers", sample), sample
    )
    assert hits > baseline_hits


def test_recommendations_are_top_scoring_unseen_providers(run, sample, awkward_dir):
    for data_dir in (sample, awkward_dir):
        train, _ = scoring.split_interactions(data_dir)
        popularity = pd.Series(
            [p for seen in train.values() for p in seen]
        ).value_counts()
        services = pd.DataFrame(read_export(data_dir)["providers"]).set_index("id")[
            "service_type"
        ]
        service_type = (
            services[popularity.index].str.rstrip(" ").str.lower().fillna("NONE")
        )
        service_share = popularity / popularity.groupby(service_type).transform("sum")
        ranked = run("recommend_providers", data_dir).sort_values("place")
        recs_by_user = dict(list(ranked.groupby("user_id")))
        assert set(recs_by_user) == {
            user for user, seen in train.items() if len(seen) < len(popularity)
        }
        for user, recs in recs_by_user.items():
            seen = train[user]
            affinity = service_type.map(service_type[list(seen)].value_counts()).fillna(
                0
            )
            scores = (affinity * service_share + popularity / popularity.sum()).drop(
                list(seen)
            )
            assert list(recs["place"]) == list(range(1, min(10, len(scores)) + 1))
            assert recs["provider_id"].is_unique
            assert list(recs["score"]) == pytest.approx(list(scores.nlargest(10)))
            assert list(recs["score"]) == pytest.approx(
                list(scores[recs["provider_id"]])
            )


def test_recommendations_ignore_holdout_interactions(run, sample, other_june):
    original, altered = (
        run("recommend_providers", d).values.tolist() for d in (sample, other_june)
    )
    assert sorted(original) == sorted(altered)


def test_synthetic_abusers_rank_at_top_of_review_queue(run, sample, export):
    # Add four synthetic abusers to the sample: a burst tipper, a self-tipper, and a pair who
    # send the same tokens back and forth.
    burst_tipper, self_tipper, ring_a, ring_b = abuser_ids = range(10**6, 10**6 + 4)
    tables = read_export(sample)
    tables["users"] += make_user_rows(*abuser_ids)
    tables["providers"] += [{"id": user, "user_id": user} for user in abuser_ids]
    tables["tips"] += [
        {
            "id": sender * 100 + n,
            "sender_user_id": sender,
            "provider_id": provider,
            "tip_amount_tokens": 9000,
            "created_at": (
                offset_timestamp(seconds=n)
                if sender == burst_tipper
                else offset_timestamp(days=2 + n)
            ),
        }
        for sender, provider in {
            burst_tipper: 1,
            self_tipper: self_tipper,
            ring_a: ring_b,
            ring_b: ring_a,
        }.items()
        for n in range(20)
    ]
    queue = run("detect_tip_abuse", export(**tables)).sort_values("place")
    assert set(abuser_ids) <= set(queue["sender_user_id"].head(len(queue) // 40))


def test_moderator_confirmed_abusers_rank_high_in_review_queue(run):
    data_dir = get_sample_dir("sf0.1")
    reviews = pd.read_parquet(f"{data_dir}/sender_reviews.parquet").sort_values("id")
    reviews["finding"] = reviews["finding"].str.strip().str.lower()
    valid_reviews = reviews[
        reviews["finding"].isin(["cleared", "spree", "ring", "split"])
    ]
    latest_findings = valid_reviews.groupby("user_id")["finding"].last()
    labeled = run("detect_tip_abuse", data_dir).join(
        latest_findings, on="sender_user_id", how="inner"
    )
    assert (
        scoring.area_under_roc(labeled["abuse_score"], labeled["finding"] != "cleared")
        > 0.9
    )


def test_review_queue_ranks_every_sender_once(run, awkward_dir):
    queue = run("detect_tip_abuse", awkward_dir).sort_values("place")
    senders = {tip["sender_user_id"] for tip in read_export(awkward_dir)["tips"]} - {
        None
    }
    assert sorted(queue["sender_user_id"]) == sorted(senders)
    assert list(queue["place"]) == list(range(1, len(senders) + 1))
    assert queue["abuse_score"].is_monotonic_decreasing
