"""Periodic table cleanup with incremental maintenance of the member report."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callmetrics.operators.frames import run_concurrently
from callmetrics.plans.facts import DEFAULT_LOAD_TIME
from callmetrics.plans.integrity.anonymization import PII_COLUMNS, anonymize
from callmetrics.plans.integrity.deletion import (
    delete_users,
    filter_soft_deleted_users,
    purge,
)
from callmetrics.plans.loading.merges import merge_roster_changes
from callmetrics.plans.reports.maintained import IncrementalMemberReport
from callmetrics.plans.transfer.comparison import diff_tables
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table

# A step takes the current tables and returns new versions of the ones it modifies.
Step = Callable[[Tables], Tables]

# Exclude PII from the change log, except the user name, which the report needs for retractions.
_UNAUDITED_COLUMNS = {
    **PII_COLUMNS,
    "users": tuple(c for c in PII_COLUMNS["users"] if c != "name"),
}


def run_step(
    spark: SparkSession, step: Step, before: Tables, folder: str
) -> dict[str, DataFrame]:
    """Write the tables modified by ``step`` and return their signed deltas, stored in ``changes``."""
    updated_tables = step(before)

    def write_tables(tables: Tables, target_dir: str) -> dict[str, DataFrame]:
        written_dfs = run_concurrently(
            spark, lambda name: replace_table(tables[name], target_dir, name), tables
        )
        return dict(zip(tables, written_dfs))

    diffs = diff_tables(before, write_tables(updated_tables, folder))
    redacted_diffs = {
        name: df.drop(*_UNAUDITED_COLUMNS.get(name, ())) for name, df in diffs.items()
    }
    return write_tables(redacted_diffs, f"{folder}/changes")


def maintain_member_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the cleanup, update the member report incrementally, and return each step's changes.

    The steps are equivalent to ``upsert_room_providers``, ``anonymize_deleted_users``,
    ``purge_parents`` and ``cascade_delete``, each applied to the previous step's output. Writes
    ``report``, plus each step's tables and changes under ``steps``. A rerun resumes after the last
    completed step. Earlier report versions remain readable and still contain the original names.
    """
    steps: list[Step] = [
        lambda tables: {"room_providers": merge_roster_changes(tables).drop("outcome")},
        lambda tables: anonymize(tables, run_time)[1],
        lambda tables: purge(spark, tables)[1],
        lambda tables: delete_users(tables, filter_soft_deleted_users(tables["users"]))[
            1
        ],
    ]
    folder = resolve_output_folder(spark, data_dir, output_dir)
    source_tables = Dataset(spark, data_dir)
    report = IncrementalMemberReport(spark, f"{folder}/report")
    report.start_from(source_tables)

    layer_dirs = [data_dir]
    for step_number, step in enumerate(steps, start=1):
        step_dir = f"{folder}/steps/{step_number}"
        if step_number not in report.steps():
            report.apply(
                run_step(spark, step, Dataset(spark, *layer_dirs), step_dir),
                step_number,
            )
        layer_dirs.insert(0, step_dir)
    cast_balance = col("token_balance").cast(
        source_tables["members"].schema["token_balance"].dataType
    )
    return report.history().withColumn("token_balance", cast_balance)
