"""Tests for jobs that have an equivalent SQL query, and for the CLI."""

import duckdb
import pytest

from callmetrics.catalog import get_equivalent_sql
from callmetrics.cli import main
from callmetrics.llm.jobs import JOBS
from tests.llm.support import get_sample_dir
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("job", [job for job in JOBS if get_equivalent_sql(job)])
def test_job_matches_equivalent_sql(spark, job):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{get_sample_dir()}/{table}.parquet").create_view(table)
    assert_same_rows(
        job(spark, get_sample_dir()), conn.sql(get_equivalent_sql(job)).fetchall()
    )


def test_job_runs_from_cli(spark, capsys):
    job_groups = {"corpus": {job.__name__: job for job in JOBS}}
    main(["token_counts", get_sample_dir("sf0.001"), "--limit", "-1"], job_groups)
    assert "true" in (stdout := capsys.readouterr().out) and "false" not in stdout
