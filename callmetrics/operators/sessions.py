"""Sessionization of events by inactivity gap.

Events in the same gap-sized time slot always share a session, so they are first aggregated to one
span per slot, which Spark does map-side. Each window partition then holds at most one row per slot
(48 per day for a 30-minute gap), regardless of how many events the group has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from callmetrics.functions.aggregates import sum_columns
from callmetrics.functions.clock import time_bucket


def aggregate_slot_spans(
    events: DataFrame,
    group_col: str,
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``started_at``, ``ended_at`` and the sums of ``sum_cols`` per group and ``slot``."""
    return events.groupBy(
        group_col, time_bucket(time_col, gap_seconds).alias("slot")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *sum_columns(*sum_cols),
    )


def number_sessions(spans: DataFrame, group_col: str, gap_seconds: int) -> DataFrame:
    """Add a 1-based ``session_no`` and ``session_start`` to activity spans, which may overlap.

    A gap of exactly ``gap_seconds`` does not start a new session.
    """
    window = Window.partitionBy(group_col).orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"active_until IS NULL OR started_at > active_until + INTERVAL {gap_seconds} SECONDS"
    )
    return (
        spans.withColumn("active_until", active_until)
        .withColumns(
            {
                "session_no": count_if(is_new_session).over(window),
                "session_start": F.max(when(is_new_session, col("started_at"))).over(
                    window
                ),
            }
        )
        .drop("active_until")
    )


def sessionize(
    events: DataFrame, group_col: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_no`` to each event. ``events`` is read twice."""
    slots = number_sessions(
        aggregate_slot_spans(events, group_col, time_col, gap_seconds),
        group_col,
        gap_seconds,
    )
    return (
        events.withColumn("slot", time_bucket(time_col, gap_seconds))
        .join(slots.select(group_col, "slot", "session_no"), [group_col, "slot"])
        .drop("slot")
    )
