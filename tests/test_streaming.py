"""Tests for the streaming jobs with out-of-order data, small micro-batches and crash recovery."""

import random
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from callmetrics import streaming
from callmetrics.catalog import JOBS, get_equivalent_sql
from callmetrics.streaming.calls import rejected_changes_table
from callmetrics.streaming.overdue import OverdueCallTables
from callmetrics.streaming.runner import TriggerConfig
from callmetrics.streaming.tips import tip_ledger_table, tip_quarantine_table
from tests.support import row_by_row
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import (
    make_user_rows,
    add_table_file,
    offset_timestamp,
    run_sql,
    make_submission,
    write_export,
)
from tests.support.sessions import create_isolated_session

FACT_TABLES = ["room_messages", "audio_calls", "audio_call_providers", "tips"]
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_pieces(spark, name: str, root: Path):
    """Run a job on three shuffled files per streamed table, simulating a crash before the third."""
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(name)
    # For the change stream, the call table is the initial state and is not streamed.
    streamed_tables = (
        ["inbound_rows"]
        if name == "stream_call_changes"
        else [*FACT_TABLES, "inbound_rows"]
    )
    shuffled = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in streamed_tables
    }
    input_dir = write_export(
        root / "in", tables | {t: rows[0::3] for t, rows in shuffled.items()}
    )
    output_dir = str(root / "out")
    session = create_isolated_session(spark, FEW_PARTITIONS_CONF)
    for file_index in (1, 2):
        for table, rows in shuffled.items():
            add_table_file(input_dir, table, rows[file_index::3])
        result = JOBS[name](
            session, input_dir, output_dir, TriggerConfig(files_per_batch=1)
        ).toArrow()
        delete_last_commit(output_dir)
    sql = get_equivalent_sql(JOBS[name])
    return result, (
        run_sql(input_dir, sql) if sql else list(getattr(row_by_row, name)(tables))
    )


@pytest.fixture(scope="module")
def piecewise(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_in_pieces, spark, name, tmp_path_factory.mktemp(name))
            for name in streaming.__all__
        }


@pytest.fixture
def session(spark):
    return create_isolated_session(spark, FEW_PARTITIONS_CONF)


@pytest.mark.parametrize("name", streaming.__all__)
def test_result_does_not_depend_on_order_batches_or_restarts(piecewise, name):
    actual, expected = piecewise[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


def test_late_event_merges_two_sessions(session, export, out):
    def make_tip(tip_id: int, minutes: int) -> dict:
        return {
            "id": tip_id,
            "sender_user_id": 1,
            "created_at": offset_timestamp(minutes),
        }

    def collect_sessions():
        sessions_df = streaming.stream_user_sessions(session, input_dir, out)
        return sorted(to_tuples(sessions_df.select("started_at", "ended_at", "tips")))

    input_dir = export(tips=[make_tip(1, 0), make_tip(2, 60), make_tip(3, 9000)])
    assert len(collect_sessions()) == 3
    add_table_file(
        input_dir, "tips", [make_tip(4, 30), make_tip(5, -30), make_tip(1, 0)]
    )
    assert collect_sessions() == [
        (offset_timestamp(-30), offset_timestamp(60), 4),
        (offset_timestamp(9000), offset_timestamp(9000), 1),
    ]


def test_tips_are_routed_to_ledger_or_quarantine(session, export, out):
    tips = [{"id": n, "provider_id": 1, "sender_user_id": n} for n in (1, 1, 2)]
    input_dir = export(
        users=make_user_rows(1), providers=[{"id": 1, "user_id": 1}], tips=tips
    )
    streaming.stream_tip_ingest(session, input_dir, out)
    assert to_tuples(tip_ledger_table(session, out).read().select("id")) == [(1,)]
    quarantined_df = tip_quarantine_table(session, out).read()
    assert to_tuples(quarantined_df.select("id", "verdict")) == [(2, "unknown_sender")]
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_late_change_updates_only_columns_not_set_by_newer_changes(
    session, export, out
):
    def make_change(seq_no: int, **fields) -> dict:
        return make_submission(seq_no, seq_no, "audio_calls", "change", **fields)

    newer_changes = [
        make_change(9, id=1, status=None),
        make_change(8, id=2, status="ended"),
        make_change(7, id="one"),
    ]
    input_dir = export(audio_calls=[{"id": 1}], inbound_rows=newer_changes)
    streaming.stream_call_changes(session, input_dir, out)
    add_table_file(
        input_dir,
        "inbound_rows",
        [
            make_change(1, id=1, status="missed", end_time=offset_timestamp(2)),
            *newer_changes,
        ],
    )
    calls_df = streaming.stream_call_changes(session, input_dir, out)
    assert to_tuples(calls_df.select("status", "duration_seconds", "changes")) == [
        (None, 120, 2)
    ]
    rejected_df = rejected_changes_table(session, out).read().select("seq_no", "fault")
    assert_same_rows(rejected_df, [(8, "unknown_call"), (7, "unconvertible")])


def test_alerts_are_raised_on_event_time_and_settled_or_withdrawn_exactly_once(
    session, export, out
):
    def make_end_event(call_id: int, minutes: int) -> dict:
        row = make_submission(
            call_id,
            call_id,
            "audio_calls",
            "change",
            id=call_id,
            end_time=offset_timestamp(minutes),
        )
        return {**row, "received_at": offset_timestamp(minutes)}

    def ingest_and_get_timer_ids(table: str, rows: list[dict]) -> list[int]:
        add_table_file(input_dir, table, rows)
        streaming.stream_overdue_calls(session, input_dir, out)
        return sorted(timer.call_id for timer in overdue_tables.timers.read().collect())

    # Call 4's end event arrives before its call row, and call 9 advances event time exactly to the deadline.
    input_dir = export(inbound_rows=[make_end_event(4, 5)])
    overdue_tables = OverdueCallTables(session, out)
    active_calls = [{"id": n, "status": "active"} for n in (1, 2, 3, 4)]
    finished_calls = [
        {
            "id": n,
            "end_time": offset_timestamp(240),
            "created_at": offset_timestamp(240),
        }
        for n in range(9, 200)
    ]
    assert ingest_and_get_timer_ids(
        "audio_calls", active_calls[:3] + finished_calls
    ) == [1, 2, 3]
    assert overdue_tables.alerts.read().isEmpty()

    call_after_deadline = {
        "id": 5,
        "status": "missed",
        "created_at": offset_timestamp(240, seconds=1e-6),
    }
    assert (
        ingest_and_get_timer_ids("audio_calls", [active_calls[3], call_after_deadline])
        == []
    )
    delete_last_commit(out)
    ingest_and_get_timer_ids(
        "inbound_rows", [make_end_event(2, 300), make_end_event(3, 240)]
    )
    assert ingest_and_get_timer_ids("audio_calls", active_calls) == []

    alerts_df = overdue_tables.alerts.read().select("call_id", "ended_at", "state")
    assert_same_rows(
        alerts_df, [(1, None, "open"), (2, offset_timestamp(300), "ended_late")]
    )
    expected_notices = [
        (1, "raised"),
        (2, "raised"),
        (3, "raised"),
        (2, "settled"),
        (3, "withdrawn"),
    ]
    assert_same_rows(
        overdue_tables.notices.read().select("call_id", "notice"), expected_notices
    )
    assert {row.call_id for row in overdue_tables.late_rows.read().collect()} == {
        1,
        2,
        3,
        4,
    }


def test_processing_time_trigger_polls_for_files_until_stopped(session, tmp_path, out):
    landing_dir = tmp_path / "landing"
    (landing_dir / "room_messages.parquet").mkdir(parents=True)
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(every="200 milliseconds")
        job = pool.submit(
            streaming.stream_message_windows, session, str(landing_dir), out, trigger
        )
        while not session.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            add_table_file(tmp_path, "room_messages", [{"message_id": 1, "room_id": 4}])
            relative_path = Path("room_messages.parquet", "file000.parquet")
            (tmp_path / relative_path).rename(landing_dir / relative_path)
            # The first call may return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_tuples(job.result()) == [(4, offset_timestamp(), 1, 0, 0, 0)]
