"""Tests for tracing rejected rows to their root causes."""

from callmetrics.plans import loading
from tests.support.compare import assert_same_rows, frame
from tests.support.exports import make_user_rows, read_table


def test_cascading_rejections_are_attributed_to_invalid_user(spark, export, out):
    valid_user, invalid_user = make_user_rows(1, 2)
    call = {"id": 7, "room_id": 5, "owner_user_id": 1, "provider_user_id": 1}
    input_dir = export(
        users=[valid_user, invalid_user | {"status": "actve"}],
        providers=[{"id": 2, "user_id": 1}],
        rooms=[{"id": 5, "owner_user_id": 2, "name": "Lounge"}],
        audio_calls=[call | {"total_cost_tokens": 90}] * 2,
        audio_call_providers=[{"audio_call_id": 7, "provider_id": 2}],
        tips=[
            {"id": 1, "provider_id": 5, "sender_user_id": 1, "tip_amount_tokens": 30}
        ],
    )
    assert_same_rows(
        loading.rejection_root_causes(spark, input_dir, out),
        [
            ("users", "2", "CK_User_Status", 4, 3, 3, 90, 0),
            ("providers", "5", "absent", 1, 1, 1, 0, 30),
        ],
    )
    (leg_trace,) = (
        row for row in read_table(out, "rejection_traces") if row["row_key"] == "7|2"
    )
    assert (leg_trace["broken_rule"], leg_trace["root_table"], leg_trace["depth"]) == (
        "FK_ACP_Call",
        "users",
        3,
    )
