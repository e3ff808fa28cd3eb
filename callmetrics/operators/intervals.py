"""Sweep-line algorithms for overlap and containment of time intervals.

A range join on overlapping intervals is quadratic in a dense group. A sweep line needs only one
sort, regardless of how long the intervals are or how many of them overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from callmetrics.operators.frames import union_by_name
from callmetrics.operators.running import with_running_aggregates


def intervals_to_deltas(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Convert each interval to a ``change`` of +1 at its start and -1 at its end, timed by ``at``.

    Intervals are half-open, ``[start, end)``, and a null end means open-ended. Intervals with a
    null start or a non-positive length are ignored.
    """
    return (
        intervals.filter(
            f"{start_col} IS NOT NULL AND ({end_col} IS NULL OR {end_col} > {start_col})"
        )
        .selectExpr(
            *group_cols, f"stack(2, {start_col}, 1, {end_col}, -1) AS (at, change)"
        )
        .filter("at IS NOT NULL")
    )


def sweep_line(deltas: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``starts``, net ``change`` and the running total ``load`` per group and timestamp.

    Deltas at the same timestamp are summed first, so back-to-back intervals do not overlap.
    """
    net_deltas = deltas.groupBy(*group_cols, "at").agg(
        F.sum("change").alias("change"), expr("count_if(change > 0) AS starts")
    )
    return with_running_aggregates(
        net_deltas, group_cols, ["at"], sums={"load": "change"}
    )


def compute_occupancy(
    intervals: DataFrame,
    group_cols: Sequence[str],
    occupant_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return a ``sweep_line`` result whose ``load`` is the number of distinct active occupants.

    An initial sweep merges each occupant's overlapping intervals so they are counted only once.
    """
    per_occupant = sweep_line(
        intervals_to_deltas(intervals, [*group_cols, occupant_col], start_col, end_col),
        [*group_cols, occupant_col],
    )
    deltas = per_occupant.selectExpr(
        *group_cols, "at", "int(load > 0) - int(load - change > 0) AS change"
    )
    return sweep_line(deltas.filter("change != 0"), group_cols)


def count_points_in_intervals(
    intervals: DataFrame, points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the ``points`` of the same group within each interval, including both endpoints.

    ``intervals`` has ``id``, ``start`` and ``end``; ``points`` has ``id`` and ``at``. Ids must be
    unique within a group, and null is a valid group key. The result is the running point count at
    the end minus the count before the start, or 0 for a reversed interval.
    """
    timeline = union_by_name(
        intervals.selectExpr(
            *group_cols, "id", "stack(2, start, -1, end, 1) AS (at, side)"
        ),
        points.selectExpr(*group_cols, "id", "at", "0 AS side", "1 AS point"),
    )
    return (
        with_running_aggregates(
            timeline, group_cols, ["at", "side", "id"], sums={"seen": "point"}
        )
        .filter("side != 0")
        .groupBy(*group_cols, "id")
        .agg(expr("greatest(sum(side * seen), 0) AS points"))
    )
