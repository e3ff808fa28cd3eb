"""Tests for querying a deployed SQL schema by name from a session given only its location."""

import pytest

from callmetrics.catalog import JOBS, get_equivalent_sql
from callmetrics.model import TABLES
from callmetrics.plans import loading
from callmetrics.plans.loading.deployment import BILLING_CHECK_SQL, attach
from callmetrics.plans.reports.definitions import REPORT_DEFINITIONS
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import read_export, run_sql, make_submission
from tests.support.sessions import create_isolated_session

PAYOUTS_SQL = "SELECT artist_earn, validate_call_duration(duration_seconds) FROM audio_call_providers"


@pytest.fixture(scope="module")
def user(spark, awkward_dir, tmp_path_factory):
    deployment_dir = str(tmp_path_factory.mktemp("deployment"))
    session = create_isolated_session(spark, {})
    loading.deploy_sql_schema(spark, awkward_dir, deployment_dir)
    attach(session, deployment_dir)
    return session


def test_all_deployed_tables_match_source_rows(user, awkward_dir):
    for name, rows in row_by_row.extract_model_tables(read_export(awkward_dir)).items():
        assert_same_rows(user.table(name).select(*TABLES[name].columns), rows)


@pytest.mark.parametrize("name", REPORT_DEFINITIONS)
def test_verification_queries_match_equivalent_job_sql(user, awkward_dir, name):
    actual = user.sql(f"SELECT * FROM {name}").toArrow()
    expected = run_sql(awkward_dir, get_equivalent_sql(JOBS[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "call, result",
    [
        (
            "compute_call_duration('2026-03-08 01:59:59.9', '2026-03-08 03:00:00.1')",
            3601,
        ),
        ("compute_call_duration('2026-01-01 00:00:05', '2026-01-01 00:00:00')", -5),
        ("compute_call_duration(NULL, '2026-01-01 00:00:00')", None),
        ("compute_artist_earn(7, 100)", 9),
        ("compute_artist_earn(-7, 100)", -9),
        ("compute_artist_earn(7, NULL)", None),
        (
            "compute_artist_earn(2147483647, 300000000001)",
            2147483647 * 300000000001 // 75,
        ),
        ("validate_tip_amount(9999)", 1),
        (
            "validate_tip_amount(10000) + validate_tip_amount(0) + validate_tip_amount(NULL)",
            0,
        ),
        ("validate_call_duration(1)", 1),
        ("validate_call_duration(0) + validate_call_duration(NULL)", 0),
    ],
)
def test_sql_functions_handle_edge_cases(user, call, result):
    assert to_tuples(user.sql(f"SELECT {call}")) == [(result,)]


def test_sql_functions_are_inlined_without_python_udfs(user):
    plan = user.sql(BILLING_CHECK_SQL)._jdf.queryExecution().executedPlan().toString()
    assert "div 75" in plan and "Python" not in plan and "Exchange" not in plan


def test_catalog_redeployment_replaces_tables_and_computes_columns_for_appended_rows(
    spark, export, out
):
    call_leg = {
        "audio_call_id": 1,
        "provider_id": 1,
        "price_tokens": 7,
        "duration_seconds": 100,
    }
    submission_with_payout = make_submission(
        1, 1, "audio_call_providers", **call_leg, artist_earn=1000
    )
    input_dir = export(
        providers=[{"id": 1}],
        audio_calls=[{"id": 1}],
        inbound_rows=[
            submission_with_payout,
            make_submission(2, 2, "audio_call_providers", **call_leg),
        ],
    )
    for source_dir in (
        export(audio_call_providers=[{**call_leg, "audio_call_id": 5}]),
        input_dir,
    ):
        loading.deploy_sql_schema(spark, source_dir, out, database="service")
    catalog_session = create_isolated_session(spark, {})
    catalog_session.catalog.setCurrentDatabase("service")
    assert to_tuples(catalog_session.sql(PAYOUTS_SQL)) == []
    loading.bulk_append(spark, input_dir, out)
    assert to_tuples(catalog_session.sql(PAYOUTS_SQL)) == [(9, 1)]
