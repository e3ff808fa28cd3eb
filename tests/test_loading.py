"""Tests for the output that write jobs persist, including after reruns and mid-job failures."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from callmetrics.catalog import JOBS, get_equivalent_sql
from callmetrics.model import TABLES
from callmetrics.plans import finance, integrity, loading, reports
from callmetrics.plans.loading import append
from callmetrics.plans.loading.deployment import attach
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import (
    make_user_rows,
    add_table_file,
    offset_timestamp,
    read_export,
    read_table,
    run_sql,
    make_submission,
)
from tests.support.sessions import create_isolated_session

TIPS_RECEIVED_SQL = "SELECT total_tips_received FROM provider_earnings"
REPORT_SUMMARY_COLUMNS = {
    "provider_earnings": ["provider_id", "grand_total_earnings"],
    "active_room_overview": ["room_id", "total_messages"],
    "member_room_activity": ["user_id", "total_tokens_spent"],
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def make_tip_batch(batch_id: int, *amounts: int) -> list[dict]:
    fields = {"provider_id": 1, "sender_user_id": 1}
    return [
        make_submission(
            batch_id * 10 + n, batch_id, "tips", **fields, tip_amount_tokens=amount
        )
        for n, amount in enumerate(amounts)
    ]


@pytest.fixture
def small_service(export) -> str:
    return export(
        users=make_user_rows(1),
        providers=[{"id": 1, "user_id": 1}],
        tips=[
            {"id": 40, "provider_id": 1, "sender_user_id": 1, "tip_amount_tokens": 1}
        ],
        inbound_rows=make_tip_batch(1, 10, 20) + make_tip_batch(2, 30, 10_000),
    )


def select_columns(rows: list[dict], columns) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def read_tip_amounts(data_dir: str) -> list[tuple]:
    return sorted(
        (tip["id"], tip["tip_amount_tokens"]) for tip in read_table(data_dir, "tips")
    )


def test_rebuild_overwrites_tables_and_quarantines_invalid_rows(
    spark, awkward_dir, out
):
    add_table_file(out, "users", make_user_rows(123456))
    session = create_isolated_session(spark, {})
    loading.build_and_report(session, awkward_dir, out)

    raw = read_export(awkward_dir)
    expected = row_by_row.build_loaded_tables(raw)
    for name, source_rows in row_by_row.extract_model_tables(raw).items():
        table = TABLES[name]
        loaded, rejected = read_table(out, name), read_table(f"{out}/quarantine", name)
        # Either row may load when key and created_at are tied, so compare only those columns.
        stable_cols = {*table.primary_key.columns, "created_at"} & set(table.columns)
        assert_same_rows(
            select_columns(loaded, stable_cols),
            select_columns(expected[name], stable_cols),
        )
        assert_same_rows(
            loaded + select_columns(rejected, table.columns),
            set(to_tuples(source_rows)),
        )
        rule_names = {*table.constraint_names, *(rule.name for rule in table.row_rules)}
        assert {row["broken_rule"] for row in rejected} <= rule_names

    assert "duration_seconds" in session.sql("SELECT * FROM calls").columns
    assert "artist_earn" in session.sql("SELECT * FROM call_legs").columns
    assert_same_rows(
        session.table("finished_calls"), reports.finished_calls(spark, out)
    )
    rerun_counts_df = loading.rebuild_dataset(spark, out).select("copies", "rejected")
    assert set(to_tuples(rerun_counts_df)) == {(0, 0)}


def test_rebuild_quarantines_primary_key_conflicts(spark, export, out):
    conflicting_users = [
        {"id": 1, "email": "b@example.test"},
        {"id": 1, "email": "a@example.test"},
    ]
    input_dir = export(users=conflicting_users)
    add_table_file(input_dir, "users", conflicting_users)
    counts_df = loading.rebuild_dataset(spark, input_dir, out)
    assert to_tuples(counts_df.filter("table_name = 'users'")) == [
        ("users", 4, 2, 1, 1)
    ]
    assert [row["broken_rule"] for row in read_table(f"{out}/quarantine", "users")] == [
        "PK_User"
    ]


def test_retried_append_writes_accepted_rows_exactly_once(
    spark, awkward_dir, out, monkeypatch
):
    original_append = append.append_to_table

    def failing_append(df, output_dir, name):
        if name in ("tips", "room_providers"):
            raise SimulatedCrash
        original_append(df, output_dir, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(append, "append_to_table", failing_append)
        loading.bulk_append(spark, awkward_dir, out)
    batch_results_df = loading.bulk_append(
        spark, awkward_dir, out, load_time=datetime(2030, 1, 1)
    )

    raw = read_export(awkward_dir)
    expected, appended_rows = row_by_row.apply_batches(raw)
    assert_same_rows(batch_results_df, expected)
    assert len({verdict for _, _, _, verdict, _ in expected}) == 6
    for name, source_rows in row_by_row.extract_model_tables(raw).items():
        assert_same_rows(read_table(out, name), source_rows + appended_rows[name])


def test_incremental_loads_continue_ids_and_update_published_reports(
    spark, small_service, out
):
    session = create_isolated_session(spark, {})
    reports.publish_reports(session, small_service, loads_dir=out)
    assert to_tuples(session.sql(TIPS_RECEIVED_SQL)) == [(1,)]

    loading.append_tip_batches(session, small_service, out)
    assert read_tip_amounts(out) == [(40, 1), (41, 10), (42, 20)]
    rejected_df = append.BatchLoader(session, small_service, out).rejected()
    assert_same_rows(
        rejected_df.select("seq_no", "verdict"), [(20, "rule"), (21, "rule")]
    )
    assert to_tuples(session.sql(TIPS_RECEIVED_SQL)) == [(31,)]

    add_table_file(
        small_service, "inbound_rows", make_tip_batch(1, 10, 20) + make_tip_batch(3, 50)
    )
    appended_df = loading.append_tip_batches(session, small_service, out)
    assert_same_rows(appended_df.select("id"), [(41,), (42,), (43,)])
    assert read_tip_amounts(out) == [(40, 1), (41, 10), (42, 20), (43, 50)]
    assert to_tuples(session.sql(TIPS_RECEIVED_SQL)) == [(81,)]


@pytest.mark.parametrize("job", [loading.append_tip_batches, loading.bulk_append])
def test_late_arriving_row_in_closed_batch_is_rejected_once(
    spark, small_service, out, job
):
    first_result = job(spark, small_service, out).toArrow()
    batches_with_late_rows = make_tip_batch(1, 10, 20, 10) * 2 + make_tip_batch(
        2, 30, 10_000, 5
    )
    add_table_file(small_service, "inbound_rows", batches_with_late_rows)
    assert_same_rows(job(spark, small_service, out), first_result)
    loading.append_tip_batches(spark, small_service, out)

    assert read_tip_amounts(out) == [(40, 1), (41, 10), (42, 20)]
    rejected_df = (
        append.BatchLoader(spark, small_service, out)
        .rejected()
        .select("seq_no", "verdict")
    )
    assert_same_rows(
        rejected_df, [(12, "late"), (20, "rule"), (21, "rule"), (22, "late")]
    )


def test_deploy_reports_returns_metrics_before_and_after_load(
    spark, awkward_dir, export, out
):
    raw = read_export(awkward_dir)
    _, appended_rows = row_by_row.apply_batches(raw)
    loaded_dir = export(
        **{name: rows + appended_rows.get(name, []) for name, rows in raw.items()}
    )
    changes_df = loading.deploy_reports(spark, awkward_dir, out)

    session = create_isolated_session(spark, {})
    expected = []
    attach(session, out)
    for name, columns in REPORT_SUMMARY_COLUMNS.items():
        sql = get_equivalent_sql(JOBS[name])
        before, after = (
            to_tuples(run_sql(d, sql).select(columns))
            for d in (awkward_dir, loaded_dir)
        )
        expected += [
            (name, row_id, dict(before).get(row_id), value) for row_id, value in after
        ]
        deployed_df = session.table(name)
        computed_df = JOBS[name](spark, out)
        assert deployed_df.dtypes == computed_df.dtypes
        assert_same_rows(deployed_df, computed_df)
    assert_same_rows(changes_df, expected)


def test_deployed_reports_reflect_subsequent_loads(spark, small_service, out):
    loading.append_tip_batches(spark, small_service, out)
    changes_df = loading.deploy_reports(spark, small_service, out, database="deployed")
    assert to_tuples(changes_df) == [("provider_earnings", 1, 1, 31)]

    attached_session = create_isolated_session(spark, {})
    catalog_session = create_isolated_session(spark, {})
    attach(attached_session, out)
    catalog_session.catalog.setCurrentDatabase("deployed")
    assert to_tuples(attached_session.sql(TIPS_RECEIVED_SQL)) == [(31,)]
    add_table_file(small_service, "inbound_rows", make_tip_batch(3, 50))
    loading.append_tip_batches(spark, small_service, out)
    assert (
        to_tuples(attached_session.sql(TIPS_RECEIVED_SQL))
        == to_tuples(catalog_session.sql(TIPS_RECEIVED_SQL))
        == [(81,)]
    )


def test_initial_load_remaps_foreign_keys_to_new_ids(spark, export, out):
    tips = [
        {"id": 70 - n, "provider_id": 500, "sender_user_id": n} for n in (9, 30, 31)
    ]
    input_dir = export(
        users=make_user_rows(30, 9),
        providers=[{"id": 500, "user_id": 30}],
        tips=tips * 2,
    )
    add_table_file(out, "tips", [{"id": 123456}])
    loading.initial_load(spark, input_dir, out)

    users = sorted(read_table(input_dir, "users"), key=lambda user: user["id"])
    assert_same_rows(
        read_table(out, "users"), [{**u, "id": n + 1} for n, u in enumerate(users)]
    )
    tip_keys = select_columns(
        read_table(out, "tips"), ["id", "provider_id", "sender_user_id"]
    )
    assert_same_rows(tip_keys, [(1, 1, 2), (2, 1, 1)])
    assert_same_rows(read_table(f"{out}/id_map", "tips"), [(40, 1), (61, 2)])
    (rejected,) = read_table(f"{out}/quarantine", "tips")
    assert (rejected["id"], rejected["broken_rule"]) == (39, "FK_Tip_Sender")


def test_republishing_replaces_reports(spark, small_service, awkward_dir):
    session = create_isolated_session(spark, {})
    reports.publish_reports(session, small_service)
    reports.publish_reports(session, awkward_dir)
    for name in ("provider_earnings", "active_room_overview", "member_room_activity"):
        published_df = session.sql(f"SELECT * FROM {name}")
        assert_same_rows(published_df, getattr(reports, name)(spark, awkward_dir))


def test_upsert_is_idempotent(spark, awkward_dir, export, out):
    loading.upsert_room_providers(spark, awkward_dir, out)
    merged = read_table(out, "room_providers")
    reject_reasons = {
        row["fault"] for row in read_table(f"{out}/quarantine", "room_provider_changes")
    }
    assert list(merged[0]) == TABLES["room_providers"].columns
    assert reject_reasons == {"malformed", "unconvertible", "missing_key"}

    rerun_dir = export(
        room_providers=merged, inbound_rows=read_table(awkward_dir, "inbound_rows")
    )
    loading.upsert_room_providers(spark, rerun_dir, out)
    assert_same_rows(read_table(out, "room_providers"), merged)


def test_minutes_refresh_is_persisted_and_idempotent(spark, awkward_dir, export, out):
    result_df = loading.refresh_provider_minutes(spark, awkward_dir, out)
    minutes = dict(to_tuples(result_df.select("provider_id", "total_minutes")))
    raw = read_export(awkward_dir)
    stored = read_table(out, "providers")
    assert_same_rows(
        stored, [{**p, "total_minutes": minutes[p["id"]]} for p in raw["providers"]]
    )
    rerun_dir = export(
        providers=stored, audio_call_providers=raw["audio_call_providers"]
    )
    assert (
        loading.refresh_provider_minutes(spark, rerun_dir).filter("changed").isEmpty()
    )


def test_minutes_exceeding_int32_round_trip(spark, export, out):
    max_duration = 2**31 - 1
    legs = [
        {"audio_call_id": n, "provider_id": 1, "duration_seconds": max_duration}
        for n in range(120)
    ]
    input_dir = export(
        providers=[{"id": 1, "total_minutes": 7}], audio_call_providers=legs
    )
    result_df = loading.refresh_provider_minutes(spark, input_dir, out)
    assert to_tuples(result_df) == [(1, 7, 2 * max_duration, True)]
    assert read_table(out, "providers")[0]["total_minutes"] == 2 * max_duration

    add_table_file(out, "audio_call_providers", legs)
    rerun_df = loading.refresh_provider_minutes(spark, out)
    assert to_tuples(rerun_df) == [(1, 2 * max_duration, 2 * max_duration, False)]


def test_fanout_overstatement_handles_totals_exceeding_int64(spark, export):
    leg = {"provider_id": 1, "duration_seconds": 60}
    tip = {"provider_id": 1, "tip_amount_tokens": 2**31 - 1}
    input_dir = export(
        users=make_user_rows(1),
        providers=[{"id": 1, "user_id": 1}],
        audio_call_providers=[{**leg, "audio_call_id": n} for n in range(70_000)],
        tips=[{**tip, "id": n} for n in range(70_000)],
    )
    totals_df = finance.fanout_overstatement(spark, input_dir).select(
        "reported_total", "true_total"
    )
    assert to_tuples(totals_df) == [(10_522_669_909_500_000_000, 150_323_855_850_000)]


def test_purge_deletes_only_unreferenced_rows(spark, export, out):
    input_dir = export(
        rooms=[
            {"id": 1, "status": "Dissolved "},
            {"id": 2, "status": "dissolved"},
            {"id": 3},
        ],
        audio_calls=[{"id": n, "room_id": 2, "status": "cancelled"} for n in (1, 1, 2)],
        audio_call_providers=[{"audio_call_id": 2, "provider_id": 1}],
        tag_catalog=[{"id": 1, "tag_kind": kind} for kind in ("provider", "room")],
        tag_assignments=[{"tag_id": 1, "tag_kind": "room", "room_id": 3}],
    )
    outcomes = integrity.purge_parents(spark, input_dir, out).collect()
    assert sum(row.rows_removed for row in outcomes) == 4
    remaining_ids = dict(
        rooms=[2, 3], audio_calls=[2], provider_tag_catalog=[], room_tag_catalog=[1]
    )
    source_tables = row_by_row.extract_model_tables(read_export(input_dir))
    for name, ids in remaining_ids.items():
        assert_same_rows(
            read_table(out, name),
            [row for row in source_tables[name] if row["id"] in ids],
        )


def test_anonymization_erases_only_pii_and_is_idempotent(spark, export, out, tmp_path):
    # Synthetic PII. The second user's email collides with the first candidate placeholder.
    users = [{**make_user_rows(1)[0], "status": "DELETED ", "phone": "555"}]
    users += [{"id": 2, "email": "User1@erased0.invalid ", "status": None}]
    message = {"media": "a.png", "gift_data": "{}"}
    input_dir = export(
        users=users,
        members=[{"id": n, "user_id": n, "nickname": "nick"} for n in (1, 2)],
        providers=[
            {"id": 1, "user_id": 1, "display_name": "d", "bio": "b", "avatar_url": "a"}
        ],
        room_messages=[
            {**message, "message_id": n, "user_id": user_id, "deleted_at": deleted_at}
            for n, user_id, deleted_at in [
                (1, 1, None),
                (1, 1, None),
                (2, 1, offset_timestamp()),
                (3, None, None),
            ]
        ],
    )
    summary_df = integrity.anonymize_deleted_users(
        spark, input_dir, out, run_time=offset_timestamp()
    )
    assert to_tuples(summary_df) == [(1, "user1@erased1.invalid", 1, 1, 2, 1)]

    rerun_dir = str(tmp_path / "again")
    integrity.anonymize_deleted_users(
        spark, out, rerun_dir, run_time=offset_timestamp(days=9)
    )
    masked_values = dict.fromkeys(
        [*message, *"name phone nickname display_name bio avatar_url".split()]
    )
    masked_values |= {
        "email": "user1@erased1.invalid",
        "deleted_at": offset_timestamp(),
    }
    masked_values |= {"password": "[erased]", "message": "[erased]"}
    for name in ("users", "members", "providers", "room_messages"):
        user_id_col = "id" if name == "users" else "user_id"
        expected = [
            (
                {column: masked_values.get(column, row[column]) for column in row}
                if row[user_id_col] == 1
                else row
            )
            for row in read_table(input_dir, name)
        ]
        assert_same_rows(read_table(out, name), expected)
        assert_same_rows(read_table(rerun_dir, name), expected)


def test_cascade_delete_removes_users_and_roles_unless_referenced(spark, export, out):
    input_dir = export(
        users=[{**user, "status": "Deleted "} for user in make_user_rows(1, 2, 3)]
        + make_user_rows(4),
        members=[
            {"id": n, "user_id": user_id}
            for n, user_id in enumerate([1, 1, 2, 4, None])
        ],
        providers=[{"id": 2, "user_id": 1}, {"id": 1, "user_id": 2}],
        tips=[{"id": 1, "provider_id": 1, "sender_user_id": 4}],
    )
    outcomes_df = integrity.cascade_delete(spark, input_dir, out)
    assert_same_rows(
        outcomes_df, [(1, "deleted", 2, 1), (2, "blocked", 0, 0), (3, "deleted", 0, 0)]
    )
    for name, user_id_col in {
        "users": "id",
        "members": "user_id",
        "providers": "user_id",
    }.items():
        remaining_rows = [
            row for row in read_table(input_dir, name) if row[user_id_col] not in (1, 3)
        ]
        assert_same_rows(read_table(out, name), remaining_rows)


@pytest.mark.parametrize(
    "job", [integrity.anonymize_deleted_users, integrity.cascade_delete]
)
def test_erasure_rejects_output_dir_that_would_retain_pii(spark, export, out, job):
    job(spark, export(users=make_user_rows(1)), out)
    with pytest.raises(FileExistsError, match="users, members, providers"):
        job(spark, export(users=[{**make_user_rows(1)[0], "status": "deleted"}]), out)
    assert not Path(out, "_replaced").exists()


def test_merge_duplicates_remaps_foreign_keys_and_leaves_no_duplicates(
    spark, awkward_dir, export, out
):
    raw = read_export(awkward_dir)
    max_balance = 2**31 - 1
    raw["users"] += [
        {"id": 900 + n, "email": e} for n, e in enumerate(["Z@x.test", "z@x.test "])
    ]
    raw["members"] += [
        {"id": 999 - n, "user_id": 900 + n, "token_balance": max_balance}
        for n in (0, 1)
    ]
    input_dir = export(**raw)
    integrity.merge_duplicates(spark, input_dir, out)

    expected, survivor_ids = row_by_row.merge_duplicate_records(read_export(input_dir))
    for name, rows in expected.items():
        assert_same_rows(read_table(out, name), rows)
    assert (998, 900, None, 2 * max_balance, 0) in to_tuples(read_table(out, "members"))
    remapped_ids = [
        (name, old, new) for (name, old), new in survivor_ids.items() if old != new
    ]
    assert_same_rows(read_table(out, "merged_ids"), remapped_ids)
    assert integrity.merge_duplicates(spark, out).isEmpty()


def test_audit_counts_match_persisted_violations(spark, awkward_dir, export, out):
    duplicated_dir = export(
        **{name: rows * 2 for name, rows in read_export(awkward_dir).items()}
    )
    # Synthetic rows that violate the few rules the edge-case dataset happens to satisfy.
    invalid_rows = {
        "members": [{"id": 0, "user_id": -1, "token_balance": -1, "vip_level": -1}],
        "providers": [
            {"id": 0, "user_id": -1, "rating": 6, "platform_fee_percentage": 101}
        ],
        "rooms": [{"id": 0, "owner_user_id": -1, "status": "", "service_type": ""}],
        "tips": [{"id": 0, "provider_id": -1}],
        "tag_assignments": [
            {"tag_id": 3, "tag_kind": kind, f"{kind}_id": -1}
            for kind in ("provider", "room")
        ],
    }
    for name, rows in invalid_rows.items():
        add_table_file(duplicated_dir, name, rows)
    audit_df = integrity.integrity_audit(spark, duplicated_dir, out)
    counts = dict(to_tuples(audit_df.select("rule_name", "violations")))
    assert len(counts) == 51 and min(counts.values()) > 0
    assert Counter(row["rule_name"] for row in read_table(out, "violations")) == counts


def test_monthly_rerun_overwrites_only_target_partition(spark, small_service, out):
    def make_tip(n: int, days: int) -> dict:
        return {
            "id": n,
            "provider_id": 1,
            "tip_amount_tokens": n,
            "created_at": offset_timestamp(days=days),
        }

    add_table_file(small_service, "tips", [make_tip(100, days=30)])
    finance.provider_monthly_statements(spark, small_service, out)
    partitions = sorted(
        path.name for path in Path(out, "statements.parquet").glob("month=*")
    )
    assert partitions == ["month=2026-02-01", "month=2026-03-01"]

    add_table_file(small_service, "tips", [make_tip(2, days=0), make_tip(200, days=30)])
    statements_df = finance.provider_monthly_statements(
        spark, small_service, out, month=date(2026, 3, 9)
    )
    assert_same_rows(
        statements_df.select("month", "payout", "payout_to_date"),
        [(date(2026, 2, 1), 1, 1), (date(2026, 3, 1), 300, 303)],
    )


@pytest.mark.parametrize("month", [date(2026, 3, 9), None])
def test_rerun_removes_stale_statements_for_empty_month(spark, export, out, month):
    tips = [
        {"id": days, "provider_id": 1, "created_at": offset_timestamp(days=days)}
        for days in (0, 30)
    ]
    finance.provider_monthly_statements(
        spark, export(providers=[{"id": 1}], tips=tips), out
    )
    corrected_dir = export(providers=[{"id": 1}], tips=tips[:1])
    statements_df = finance.provider_monthly_statements(
        spark, corrected_dir, out, month
    )
    assert to_tuples(statements_df.select("month", "payout")) == [
        (date(2026, 2, 1), 10)
    ]


def test_job_rejects_output_dir_equal_to_input_dir(spark, small_service):
    with pytest.raises(ValueError, match="must differ"):
        loading.rebuild_dataset(spark, small_service, f"file://{small_service}/")
