"""Deploy tables, SQL functions and report views that persist across sessions.

A deployment is a folder with the 13 tables and a table of SQL ``definitions``. It needs no
metastore: any session can attach it by path, and then sees every later load. Computed columns are
defined in the tables' views, so they apply to every row and loads do not supply them.
"""

import re
from collections.abc import Iterable
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callmetrics.functions.billing import MONEY_TYPE
from callmetrics.model import TABLES
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.plans.facts import DEFAULT_LOAD_TIME
from callmetrics.plans.loading.append import BatchLoader
from callmetrics.plans.loading.submissions import filter_inserts
from callmetrics.plans.reports.definitions import (
    COMPUTED_COLUMNS,
    REPORT_DEFINITIONS,
    FUNCTIONS,
)
from callmetrics.session import new_isolated_session
from callmetrics.sources import Dataset, folders
from callmetrics.sources.dataset import table_path
from callmetrics.sources.output import resolve_output_folder, replace_table

# For each report, its key column and the metric to compare before and after a load.
_SUMMARY_COLUMNS = {
    "provider_earnings": ("provider_id", "grand_total_earnings"),
    "active_room_overview": ("room_id", "total_messages"),
    "member_room_activity": ("user_id", "total_tokens_spent"),
}

# Exercises each computed column and SQL function across all calls, legs and tips.
BILLING_CHECK_SQL = """
SELECT 'audio_calls' AS table_name, string(id) AS row_key, duration_seconds AS computed,
       validate_call_duration(duration_seconds) AS valid, bigint(NULL) AS clock_earn
FROM audio_calls
UNION ALL
SELECT 'audio_call_providers', concat_ws('|', audio_call_id, provider_id), artist_earn,
       validate_call_duration(duration_seconds),
       compute_artist_earn(price_tokens, compute_call_duration(joined_at, left_at))
FROM audio_call_providers
UNION ALL
SELECT 'tips', string(id), NULL, validate_tip_amount(tip_amount_tokens), NULL
FROM tips
"""

# In dependency order: each kind of object may reference the kinds before it.
_OBJECT_KINDS = ("function", "table", "report")


def deploy(
    spark: SparkSession, data_dir: str, folder: str, database: str | None
) -> BatchLoader:
    """Replace the tables and definitions in ``folder``, and return a loader for those tables."""
    loader = BatchLoader(spark, data_dir, folder)
    loader.start_over()
    select_lists = {
        n: ", ".join(t.columns + COMPUTED_COLUMNS.get(n, [])) for n, t in TABLES.items()
    }
    definitions = [
        {"kind": kind, "name": name, "definition": sql}
        for kind, sql_by_name in zip(
            _OBJECT_KINDS, (FUNCTIONS, select_lists, REPORT_DEFINITIONS)
        )
        for name, sql in sql_by_name.items()
    ]
    definitions_df = spark.createDataFrame(pa.Table.from_pylist(definitions)).coalesce(
        1
    )
    replace_table(definitions_df, folder, "definitions")
    if database:
        attach(spark, folder, database)
    return loader


def attach(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    names: Iterable[str] | None = None,
) -> None:
    """Register the functions, tables and reports deployed in ``folder`` for use in SQL.

    They are temporary objects in this session unless ``database`` is given, in which case every
    session that shares the catalog can use them. ``names`` selects a subset, plus its dependencies.
    """
    root = folders.qualify_path(spark, folder).replace("`", "``")
    definitions = spark.read.parquet(table_path(folder, "definitions")).collect()
    required_names = set(names or (name for _, name, _ in definitions))
    for _, name, sql in sorted(
        definitions, key=lambda row: -_OBJECT_KINDS.index(row.kind)
    ):
        if name in required_names:
            required_names.update(re.findall(r"\w+", sql))

    session, create_clause = spark, "CREATE OR REPLACE TEMPORARY"
    if database:
        session, create_clause = new_isolated_session(spark), "CREATE OR REPLACE"
        session.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        session.catalog.setCurrentDatabase(database)

    def build_ddl(kind: str, name: str, sql: str) -> str:
        if kind == "table":
            sql = f"SELECT {sql} FROM parquet.`{table_path(root, name)}`"
        return (
            f"FUNCTION {name} {sql}" if kind == "function" else f"VIEW {name} AS {sql}"
        )

    for kind in _OBJECT_KINDS:
        to_create = [
            row
            for row in definitions
            if row.kind == kind and row.name in required_names
        ]
        run_concurrently(
            session,
            lambda row: session.sql(f"{create_clause} {build_ddl(*row)}"),
            to_create,
        )


def deploy_sql_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deploy the 13 tables, both computed columns and the four functions for SQL users.

    Replaces any earlier deployment in the folder. To verify it, a new session attaches the folder
    and lists every call, leg and tip with its computed column and whether its duration or amount is
    ``valid``. Legs also get ``clock_earn``, the payout computed from ``joined_at`` and ``left_at``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    deploy(spark, data_dir, folder, database)
    read_session = new_isolated_session(spark)
    attach(read_session, folder, names=re.findall(r"\w+", BILLING_CHECK_SQL))
    return _transfer_to_session(
        read_session.sql(BILLING_CHECK_SQL), spark, folder, "billing_check"
    )


def deploy_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    database: str | None = None,
) -> DataFrame:
    """Deploy the tables and reports, load the submitted batches, and compare the report metrics.

    Replaces any earlier deployment in the folder. Use ``bulk_append`` for subsequent loads. The
    result has each report row's main metric before and after the load, read in new sessions.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    loader = deploy(spark, data_dir, folder, database)
    submitted = filter_inserts(Dataset(spark, data_dir)["inbound_rows"])
    snapshot_before = partial(_snapshot_report_metrics, spark, folder, "value_before")
    before = loader.load(
        submitted, list(TABLES.values()), load_time, meanwhile=snapshot_before
    )
    after = _snapshot_report_metrics(spark, folder, "value_after")
    return before.join(after, ["report", "row_id"], "right")


def _snapshot_report_metrics(spark: SparkSession, folder: str, value: str) -> DataFrame:
    """Persist the current report metrics, read from a new session attached to ``folder``."""
    read_session = new_isolated_session(spark)
    attach(read_session, folder, names=_SUMMARY_COLUMNS)

    def read_metric(name: str) -> DataFrame:
        key, metric = _SUMMARY_COLUMNS[name]
        select_list = f"'{name}' AS report, {key} AS row_id, CAST({metric} AS {MONEY_TYPE}) AS {value}"
        return read_session.sql(f"SELECT {select_list} FROM {name}")

    return _transfer_to_session(
        union_by_name(*run_concurrently(read_session, read_metric, _SUMMARY_COLUMNS)),
        spark,
        folder,
        value,
    )


def _transfer_to_session(
    df: DataFrame, spark: SparkSession, folder: str, name: str
) -> DataFrame:
    """Write another session's DataFrame as a table and read it back in ``spark``."""
    stored = replace_table(df, folder, name)
    return spark.read.schema(stored.schema).parquet(table_path(folder, name))
