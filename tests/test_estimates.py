"""Tests that sketch estimates match exact results within their documented error bounds."""

from math import ceil, floor

import pytest

from callmetrics.plans import engagement
from callmetrics.plans.engagement.estimates import estimate_heavy_hitter_rooms
from tests.support.compare import to_tuples
from tests.support.exports import run_sql, get_sample_dir

ACTIVE_USERS_SQL = """
    WITH active AS (
        SELECT user_id, created_at::DATE AS day FROM room_messages
        UNION SELECT owner_user_id, created_at::DATE FROM audio_calls
        UNION SELECT sender_user_id, created_at::DATE FROM tips
    )
    SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS daily,
           count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS weekly, count(DISTINCT user_id)
    FROM (SELECT DISTINCT day FROM active WHERE user_id IS NOT NULL) d
    JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
    GROUP BY d.day
"""

LEG_DURATIONS_SQL = """
    SELECT lower(rtrim(service_type, ' ')), list(duration_seconds ORDER BY duration_seconds)
    FROM (SELECT DISTINCT * FROM audio_call_providers WHERE duration_seconds > 0)
    JOIN providers ON id = provider_id
    GROUP BY 1
"""

ROOM_TRAFFIC_SQL = """
    SELECT date_trunc('month', created_at)::DATE AS month, room_id, count(*),
           (sum(count(*)) OVER (PARTITION BY month))::BIGINT
    FROM room_messages
    WHERE room_id IS NOT NULL
    GROUP BY month, room_id
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.1")


def test_active_users_are_within_five_percent(spark, folder):
    exact = {
        day: counts for day, *counts in to_tuples(run_sql(folder, ACTIVE_USERS_SQL))
    }
    approx = {
        day: counts
        for day, *counts in to_tuples(engagement.approx_active_users(spark, folder))
    }
    assert approx.keys() == exact.keys()
    for day, counts in exact.items():
        assert approx[day] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = dict(to_tuples(run_sql(folder, LEG_DURATIONS_SQL)))
    approx = to_tuples(engagement.approx_call_duration_quantiles(spark, folder))
    assert {row[:2] for row in approx} == {
        (service, len(durations)) for service, durations in exact.items()
    }
    for service, leg_count, *estimates in approx:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * leg_count), 1)
            max_rank = ceil((quantile + 0.005) * leg_count)
            assert estimate in exact[service][min_rank - 1 : max_rank]


def test_busiest_rooms_include_all_heavy_hitters_and_no_low_traffic_rooms(
    spark, folder
):
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(engagement.approx_busiest_rooms(spark, folder))
    }
    for month, room, room_rows, month_rows in to_tuples(
        run_sql(folder, ROOM_TRAFFIC_SQL)
    ):
        if estimate := estimates.pop((month, room), None):
            assert room_rows >= 0.001 * month_rows
            assert estimate == (
                pytest.approx(room_rows, abs=0.001 * month_rows),
                month_rows,
            )
        else:
            assert room_rows < 0.002 * month_rows
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    messages_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "IF(id % 500 < 3, id % 500, IF(id % 1001 = 0, -1, id)) AS room_id",
        "TIMESTAMP_NTZ '2026-01-05 10:00:00' AS created_at",
    )
    result_df = estimate_heavy_hitter_rooms(messages_df, 0.002).select(
        "room_id", "estimated_rows"
    )
    assert dict(to_tuples(result_df)) == pytest.approx(
        {0: 2000, 1: 2000, 2: 2000}, abs=1000
    )
