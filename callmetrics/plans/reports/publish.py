"""Publish the reports as temporary views for SQL users."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callmetrics.operators.frames import union_by_name
from callmetrics.plans.facts import with_artist_earn, with_duration
from callmetrics.plans.reports.calls import finished_calls_report
from callmetrics.plans.reports.members import member_activity_report
from callmetrics.plans.reports.providers import earnings_report
from callmetrics.plans.reports.rooms import room_overview_report
from callmetrics.sources import Dataset, Tables, folders

# Prefix of the session config keys that record each view's source directories.
_VIEW_ORIGIN_KEY = "callmetrics.viewOrigin"

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "provider_earnings": partial(earnings_report, fanout=True),
    "active_room_overview": room_overview_report,
    "member_room_activity": partial(member_activity_report, fanout=True),
    "finished_calls": finished_calls_report,
}

# All reports, plus the two tables that have a computed column.
VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    **REPORTS,
    "calls": lambda tables: with_duration(tables["audio_calls"]),
    "call_legs": lambda tables: with_artist_earn(tables["audio_call_providers"]),
}

# The column to sum for each published report, as a sanity check that it contains data.
_ACTIVITY_COLUMNS = {
    "provider_earnings": "total_calls",
    "active_room_overview": "total_messages",
    "member_room_activity": "total_calls_made",
}


def publish_views(
    spark: SparkSession,
    data_dirs: Sequence[str],
    view_names: Iterable[str] = tuple(VIEWS),
) -> None:
    """Create or replace the given temporary views over ``data_dirs``, read as a ``Dataset``."""
    tables = Dataset(spark, *data_dirs)
    source_dirs_json = json.dumps(
        [folders.qualify_path(spark, str(data_dir)) for data_dir in data_dirs]
    )
    for name in view_names:
        VIEWS[name](tables).createOrReplaceTempView(name)
        spark.conf.set(f"{_VIEW_ORIGIN_KEY}.{name}", source_dirs_json)


def refresh_views(spark: SparkSession, data_dir: str) -> None:
    """Recreate the views over ``data_dir`` to pick up new tables and files. Runs after every load."""
    for name in VIEWS:
        source_dirs = json.loads(spark.conf.get(f"{_VIEW_ORIGIN_KEY}.{name}", "[]"))
        if source_dirs and folders.qualify_path(spark, data_dir) in source_dirs:
            publish_views(spark, source_dirs, [name])


def publish_reports(
    spark: SparkSession, data_dir: str, loads_dir: str | None = None
) -> DataFrame:
    """Publish the three standard reports as SQL views and return their row and activity counts.

    Tables in ``loads_dir``, the output directory of loads, override those in ``data_dir``, even if
    this session writes them later. Use ``deploy_reports`` for reports that persist across sessions.
    """
    publish_views(
        spark, [loads_dir, data_dir] if loads_dir else [data_dir], _ACTIVITY_COLUMNS
    )
    return union_by_name(
        *(
            spark.table(name).selectExpr(
                f"'{name}' AS report",
                "count(*) AS row_count",
                f"coalesce(sum({column}), 0) AS activity",
            )
            for name, column in _ACTIVITY_COLUMNS.items()
        )
    )
