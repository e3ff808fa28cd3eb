"""Registry of all jobs by name, with their equivalent SQL where available."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from callmetrics import streaming
from callmetrics.plans import (
    engagement,
    extracts,
    finance,
    integrity,
    learning,
    loading,
    reports,
    risk,
    transfer,
)

# A job takes a SparkSession and an input directory. Any further parameters must have defaults.
Job = Callable[..., DataFrame]

_PACKAGES = (
    loading,
    integrity,
    reports,
    finance,
    engagement,
    risk,
    learning,
    streaming,
    extracts,
)

JOBS_BY_CATEGORY: dict[str, dict[str, Job]] = {
    package.__name__.rpartition(".")[2]: {
        name: getattr(package, name) for name in package.__all__
    }
    for package in _PACKAGES
}

JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_CATEGORY.values() for name, job in jobs.items()
}

# The CLI also exposes the transfer jobs, which need more than one directory of tables.
COMMANDS = JOBS_BY_CATEGORY | {
    "transfer": {name: getattr(transfer, name) for name in transfer.__all__}
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return DuckDB SQL over the raw export tables that produces the same rows as ``job``.

    The SQL is a reference for verifying the job and favors readability over scalability. Returns
    None for jobs without one, such as approximations and trained models.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
