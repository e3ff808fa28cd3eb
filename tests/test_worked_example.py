"""Tests that check the reports against hand-calculated results for a small, clean dataset."""

from decimal import Decimal

import pytest

from callmetrics.plans import integrity, reports
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import make_user_rows, offset_timestamp, write_export

IDS = range(1, 11)
OWNER_IDS = [1, 2, 3, 4, 5, 1, 2, 3, 4, 5]
CALL_MINUTES = [30, 45, 30, 40, 45, 50, None, 30, 60, 60]


def table(**columns) -> list[dict]:
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


@pytest.fixture(scope="module")
def service(tmp_path_factory) -> str:
    room_provider_ids = [2, 5, 2, 3, 4, 1, 9, 7, 8, 10]
    tag_kinds = ("provider", "room")
    tables = {
        "users": make_user_rows(*range(1, 16)),
        "members": table(id=IDS, user_id=IDS),
        "providers": table(
            id=IDS,
            user_id=range(6, 16),
            platform_fee_percentage=[Decimal(15 if n == 3 else 20) for n in IDS],
        ),
        "rooms": table(id=IDS, owner_user_id=OWNER_IDS),
        "room_providers": table(
            room_id=IDS,
            provider_id=room_provider_ids,
            user_id=[provider_id + 5 for provider_id in room_provider_ids],
            status=["inactive" if n in (3, 7) else "active" for n in IDS],
        ),
        "room_messages": table(
            message_id=IDS, room_id=[1, 1, 2, 2, 3, 4, 5, 6, 9, 10], user_id=OWNER_IDS
        ),
        "audio_calls": table(
            id=IDS,
            room_id=IDS,
            owner_user_id=OWNER_IDS,
            provider_user_id=[7, 10, 7, 8, 9, 6, 14, 12, 13, 15],
            end_time=[
                minutes and offset_timestamp(minutes) for minutes in CALL_MINUTES
            ],
            total_cost_tokens=[900, 1800, 750, 680, 1575, 1500, 0, 660, 1920, 2700],
        ),
        "audio_call_providers": table(
            audio_call_id=[1, 2, 2, 3, 4, 5, 6, 8, 9, 10],
            provider_id=[2, 3, 5, 2, 3, 4, 1, 7, 8, 10],
            price_tokens=[30, 20, 40, 25, 20, 35, 30, 22, 32, 45],
            duration_seconds=[
                1800,
                2700,
                2700,
                1800,
                2400,
                2700,
                3000,
                1800,
                3600,
                3600,
            ],
        ),
        "tips": table(
            id=IDS,
            provider_id=[2, 5, 2, 3, 4, 1, 7, 8, 10, 9],
            sender_user_id=[1, 2, 3, 4, 5, 1, 2, 3, 5, 4],
            tip_amount_tokens=[50, 100, 35, 70, 150, 80, 45, 200, 300, 120],
        ),
        "tag_catalog": [
            {"id": n, "tag_kind": k, "name": f"{k} {n}"} for k in tag_kinds for n in IDS
        ],
        "tag_assignments": [
            {"tag_id": n, "tag_kind": k, f"{k}_id": n} for k in tag_kinds for n in IDS
        ],
    }
    return write_export(tmp_path_factory.mktemp("service"), tables)


def collect_earnings(report_df) -> list[tuple]:
    return to_tuples(report_df.drop("provider_name", "service_type", "rating"))


def collect_activity(report_df) -> list[tuple]:
    return to_tuples(report_df.drop("member_name", "vip_level", "token_balance"))


def test_legacy_earnings_double_count_providers_with_multiple_legs_and_tips(
    spark, service
):
    assert collect_earnings(reports.provider_earnings(spark, service)) == [
        (2, 2, 120, 2640, 170, 2810),
        (10, 1, 60, 2160, 300, 2460),
        (8, 1, 60, 1536, 200, 1736),
        (3, 2, 85, 1445, 140, 1585),
        (5, 1, 45, 1440, 100, 1540),
        (4, 1, 45, 1260, 150, 1410),
        (1, 1, 50, 1200, 80, 1280),
        (7, 1, 30, 528, 45, 573),
        (9, 0, 0, 0, 120, 120),
        (6, 0, 0, 0, 0, 0),
    ]


def test_corrected_earnings_rank_legacy_top_provider_sixth(spark, service):
    rows = collect_earnings(reports.provider_earnings_corrected(spark, service))
    assert [row[0] for row in rows] == [10, 8, 5, 3, 4, 2, 1, 7, 9, 6]
    assert rows[3] == (3, 2, 85, 1445, 70, 1515)
    assert rows[5] == (2, 2, 60, 1320, 85, 1405)


def test_room_overview(spark, service):
    overview = reports.active_room_overview(spark, service).toArrow().to_pydict()
    assert overview["room_id"] == list(IDS)
    assert overview["active_provider_count"] == [1, 1, 0, 1, 1, 1, 0, 1, 1, 1]
    assert overview["total_messages"] == [2, 2, 1, 1, 1, 1, 0, 0, 1, 1]
    assert overview["room_tags"] == [f"room {n}" for n in IDS]


def test_member_activity(spark, service):
    inactive_rows = [(user_id, *[0] * 8) for user_id in range(6, 11)]
    assert collect_activity(reports.member_room_activity(spark, service)) == [
        (5, 2, 8550, 900, 9450, 2, 2, 2, 2),
        (4, 2, 5200, 380, 5580, 2, 2, 2, 2),
        (1, 2, 4800, 260, 5060, 2, 2, 3, 2),
        (2, 2, 3600, 290, 3890, 2, 2, 2, 1),
        (3, 2, 2820, 470, 3290, 2, 2, 1, 1),
        *inactive_rows,
    ]
    assert collect_activity(reports.member_room_activity_corrected(spark, service)) == [
        (5, 2, 4275, 450, 4725, 2, 2, 2, 2),
        (4, 2, 2600, 190, 2790, 2, 2, 2, 2),
        (1, 2, 2400, 130, 2530, 2, 2, 3, 2),
        (2, 2, 1800, 145, 1945, 2, 2, 2, 1),
        (3, 2, 1410, 235, 1645, 2, 2, 1, 1),
        *inactive_rows,
    ]


def test_computed_columns(spark, service):
    expected_durations = [
        (n, minutes * 60) for n, minutes in zip(IDS, CALL_MINUTES) if minutes
    ]
    finished_calls_df = reports.finished_calls(spark, service)
    assert_same_rows(
        finished_calls_df.select("id", "duration_seconds"), expected_durations
    )
    payouts_df = reports.artist_earnings(spark, service).orderBy(
        "audio_call_id", "provider_id"
    )
    expected_payouts = [720, 720, 1440, 600, 640, 1260, 1200, 528, 1536, 2160]
    assert payouts_df.toArrow()["artist_earn"].to_pylist() == expected_payouts


def test_row_counts(spark, service):
    counts = dict(to_tuples(reports.table_row_counts(spark, service)))
    assert counts.pop("User") == 15
    assert list(counts.values()) == [10] * 12


def test_clean_data_passes_all_constraints(spark, service):
    assert (
        to_tuples(integrity.integrity_audit(spark, service).select("passed"))
        == [(True,)] * 51
    )
