"""Tests of each deterministic job against its SQL or Python reference, on three datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from callmetrics.catalog import JOBS, get_equivalent_sql
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import read_export, run_sql, get_sample_dir
from tests.support.sessions import MULTI_PARTITION_CONF, create_isolated_session

SORTED_JOBS = {
    "provider_earnings",
    "provider_earnings_corrected",
    "active_room_overview",
    "member_room_activity",
    "member_room_activity_corrected",
    "active_room_index",
    "tippers_by_volume",
}

# Covered by the loading tests, which check each stored report against its SQL.
COMPOSITE_JOBS = {"deploy_reports"}

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITH_PYTHON_REFERENCE = [name for name in JOBS if hasattr(row_by_row, name)]
DATA_SETS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since jobs on such small tables mostly sit idle."""

    def run_job(name: str, data: str):
        session = create_isolated_session(
            spark, MULTI_PARTITION_CONF if data == "awkward" else {}
        )
        return JOBS[name](session, folders[data]).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(results, folders, name, data):
    actual = results[name, data].result()
    expected = run_sql(folders[data], get_equivalent_sql(JOBS[name]))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert data == "empty" or actual.num_rows > 0
    if name in SORTED_JOBS:
        assert to_tuples(actual) == to_tuples(expected)


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(results, folders, name, data):
    actual = results[name, data].result()
    assert_same_rows(actual, getattr(row_by_row, name)(read_export(folders[data])))
    assert data == "empty" or actual.num_rows > 0
