"""Compare the incremental member report with a full recompute after random changes and restarts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callmetrics.plans import loading
from callmetrics.plans.loading import housekeeping
from callmetrics.plans.reports import maintained
from callmetrics.plans.reports.maintained import SOURCE_TABLES, IncrementalMemberReport
from callmetrics.plans.reports.members import member_activity_report
from callmetrics.sources import Dataset
from callmetrics.sources.dataset import declared_schema
from callmetrics.sources.parts import AppendTable
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, frame, to_tuples
from tests.support.costs import task_costs
from tests.support.exports import (
    make_user_rows,
    offset_timestamp,
    read_export,
    make_submission,
)

# Columns that affect the report, with the candidate values for random updates.
UPDATE_VALUES = {
    "users": {"name": [None, "renamed"]},
    "members": {"user_id": [1, 2, None], "token_balance": [None, 5]},
    "rooms": {"owner_user_id": [1, 2, 3, None], "status": ["ACTIVE ", "closed"]},
    "room_providers": {"status": ["active", "removed"], "provider_id": [1, 2]},
    "room_messages": {
        "deleted_at": [None, offset_timestamp()],
        "room_id": [1, 2, None],
    },
    "audio_calls": {
        "owner_user_id": [1, 2, None],
        "total_cost_tokens": [None, -3, 2**31 - 1],
    },
    "tips": {"sender_user_id": [1, 2, None], "tip_amount_tokens": [None, 0, 7]},
}


def apply_random_changes(
    rng: random.Random, table_name: str, rows: list[dict]
) -> list[dict]:
    """Randomly delete, duplicate and update rows. Exact duplicates receive the same update."""
    result = []
    for row in dict.fromkeys(tuple(row.items()) for row in rows):
        updates = {
            c: rng.choice(values)
            for c, values in UPDATE_VALUES[table_name].items()
            if rng.random() < 0.2
        }
        result += [dict(row) | updates] * rng.choice([0, 1, 1, 1, 2])
    return result


def create_weighted_delta_df(
    spark, table_name: str, before: list[dict], after: list[dict]
):
    weights = Counter(tuple(row.values()) for row in after)
    weights.subtract(tuple(row.values()) for row in before)
    rows = [(*row, weight) for row, weight in weights.items() if weight]
    return frame(spark, f"{declared_schema(table_name)}, weight bigint", rows)


def test_incremental_updates_match_full_recompute(spark, awkward_dir, out, monkeypatch):
    report = IncrementalMemberReport(spark, out)
    dataset = Dataset(spark, awkward_dir)
    report.start_from(dataset)
    assert_same_rows(report.read(), member_activity_report(dataset, fanout=True))

    rng = random.Random(4)
    initial_tables = tables = row_by_row.extract_model_tables(read_export(awkward_dir))
    for step in (1, 2):
        before, tables = tables, {
            name: apply_random_changes(rng, name, initial_tables[name])
            for name in SOURCE_TABLES
        }
        deltas = {
            name: create_weighted_delta_df(spark, name, before[name], tables[name])
            for name in SOURCE_TABLES
        }
        for _ in range(2):
            report.apply(deltas, step)
        expected = row_by_row.member_report(tables)
        assert_same_rows(
            report.read(), [(user_id, *row) for user_id, row in expected.items()]
        )

    recomputed_users = set()
    original_report_rows = maintained._report_rows

    def spy_report_rows(counts_df):
        recomputed_users.update(to_tuples(counts_df.select("user_id")))
        return original_report_rows(counts_df)

    monkeypatch.setattr(maintained, "_report_rows", spy_report_rows)
    tip = {**initial_tables["tips"][0], "id": 10**6, "sender_user_id": 5}
    report.apply({"tips": create_weighted_delta_df(spark, "tips", [], [tip])}, 3)
    assert recomputed_users == {(5,)}


def test_initial_build_writes_each_event_once_and_ignores_duplicates(
    spark, export, out
):
    messages = [{"message_id": n, "room_id": 1} for n in range(2000)]
    dirty_messages = [
        messages[0],
        {"message_id": None, "room_id": 1},
        {"message_id": -1, "room_id": None},
    ]
    tips = [(1, 1, 5), (1, 1, 5), (2, 1, None), (3, None, 7), (None, 1, 9)]
    input_dir = export(
        users=[*make_user_rows(1, 1), {"id": 2, "name": None}, {"id": None}],
        members=[
            {"id": n, "user_id": user_id} for n, user_id in enumerate([1, 1, 2, None])
        ],
        rooms=[{"id": 1, "owner_user_id": 1}, {"id": 2, "owner_user_id": None}],
        room_messages=messages + dirty_messages,
        tips=[
            dict(zip(("id", "sender_user_id", "tip_amount_tokens"), tip))
            for tip in tips
        ],
    )
    report = IncrementalMemberReport(spark, out)
    with task_costs(spark) as task_metrics:
        report.start_from(Dataset(spark, input_dir))
    totals_df = report.read().select(
        "user_id", "total_tokens_spent", "total_messages_in_rooms"
    )
    assert_same_rows(totals_df, [(1, 5, 2000), (2, 0, 0)])
    assert report.steps() == [0] and report.history().isEmpty()
    # Three scans: one of the source, then one of the stored rows each for rooms and payers.
    assert 0 < task_metrics["recordsRead"] < 3.1 * 2000
    assert 0 < task_metrics["recordsWritten"] < 1.1 * 2000


def test_restart_applies_steps_exactly_once_and_stores_no_erased_pii(
    spark, export, out, monkeypatch
):
    # Provider 7 leaves one of two rooms and still counts; provider 8 leaves their only one.
    room_providers = [
        {"room_id": room_id, "provider_id": n}
        for room_id, n in [(1, 7), (2, 7), (1, 8)]
    ]
    removal = {"room_id": 1, "status": "removed"}
    input_dir = export(
        users=make_user_rows(1)
        + [{**user, "status": "deleted"} for user in make_user_rows(2, 3)],
        members=[{"id": n, "user_id": n} for n in (1, 2, 3)],
        rooms=[{"id": n, "owner_user_id": 1, "status": "dissolved"} for n in (1, 2, 3)],
        room_providers=room_providers,
        room_messages=[
            {"message_id": 1, "room_id": 1, "user_id": 2, "message": "private"}
        ]
        * 2,
        inbound_rows=[
            make_submission(n, n, "room_providers", "change", provider_id=n, **removal)
            for n in (7, 8)
        ],
    )
    original_write = AppendTable.write
    original_run_step = housekeeping.run_step
    executed_steps = []

    def fail_once_on_last_write_of_step_two(table, df, part, *args):
        if (
            part == 2
            and table._path.endswith("/log")
            and executed_steps.count("2") == 1
        ):
            raise InterruptedError
        original_write(table, df, part, *args)

    monkeypatch.setattr(AppendTable, "write", fail_once_on_last_write_of_step_two)
    monkeypatch.setattr(
        housekeeping,
        "run_step",
        lambda *args: executed_steps.append(args[-1][-1]) or original_run_step(*args),
    )
    with pytest.raises(InterruptedError):
        loading.maintain_member_report(spark, input_dir, out)
    history_df = loading.maintain_member_report(spark, input_dir, out)

    assert executed_steps == ["1", "2", "2", "3", "4"]
    assert_same_rows(
        history_df, row_by_row.maintain_member_report(read_export(input_dir))
    )
    assert to_tuples(
        history_df.filter("step_no = 1").select("total_active_providers_in_rooms")
    ) == [(1,)]
    assert to_tuples(history_df.filter("step_no = 4").select("user_id", "change")) == [
        (3, "removed")
    ]
    output_text = str(
        [
            pq.ParquetFile(f).read().to_pylist()
            for f in Path(out).rglob("part-*.parquet")
        ]
    )
    assert (
        "user1@example" in output_text
        and "user2@example" not in output_text
        and "private" not in output_text
    )
