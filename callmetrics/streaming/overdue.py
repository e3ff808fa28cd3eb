"""Alert on calls that do not end by their due time.

A call with no known on-time end gets a timer. The timer fires and is evicted once the event-time
clock passes its due time; it is also evicted if an on-time end arrives. The timers are the job's
active state: they cover only the last few hours of unfinished calls.

Spark's built-in timers need a watermark, which would drop late rows, so timers are stored in a
keyed table instead. An end event can also arrive long before its call, or a duplicate call long
after its end. Submitted end events are therefore archived, and each micro-batch looks up only its
own new calls in that archive.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from callmetrics.functions.clock import timestamp_literal
from callmetrics.functions.text import matches_any
from callmetrics.model.tables import AUDIO_CALLS
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.plans.loading.merges import parse_changes
from callmetrics.plans.loading.submissions import filter_table_changes
from callmetrics.sources.parts import (
    TOMBSTONE_COLUMN,
    AppendTable,
    UpsertTable,
    id_zone,
    make_id_filter,
)
from callmetrics.sources.scratch import Snapshots
from callmetrics.streaming.runner import TriggerConfig, StreamRun

_CALL_SCHEMA = (
    "call_id bigint, owner_user_id bigint, due_at timestamp_ntz, ended_at timestamp_ntz"
)
_DETAIL_COLUMNS = ["owner_user_id", "due_at", "ended_at"]
_ALERT_STATES_SQL = "('open', 'ended_late')"


class OverdueCallTables:
    """State and output tables of the overdue calls job, stored under ``folder``.

    ``alerts`` holds the current alerts. ``notices`` logs each alert change exactly once, as
    ``raised``, ``settled`` (a first or earlier end time arrived) or ``withdrawn`` (the call ended
    on time). ``late_rows`` records the calls that had a row arrive behind the event-time clock;
    those rows are still processed normally.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        zone = id_zone("call_id")
        alert_schema = f"{_CALL_SCHEMA}, state string"
        self.timers = UpsertTable(spark, f"{folder}/timers", _CALL_SCHEMA, ["call_id"])
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", alert_schema, ["call_id"], zone=zone
        )
        self.notices = AppendTable(
            spark, f"{folder}/notices", f"{alert_schema}, notice string"
        )
        late_row_schema = (
            "call_id bigint, event_time timestamp_ntz, clock timestamp_ntz"
        )
        self.late_rows = AppendTable(spark, f"{folder}/late_rows", late_row_schema)
        end_schema = "call_id bigint, ended_at timestamp_ntz"
        self._ends = UpsertTable(
            spark, f"{folder}/ends", end_schema, ["call_id", "ended_at"], zone=zone
        )
        self._clocks = AppendTable(spark, f"{folder}/clock", "clock timestamp_ntz")
        self._spark = spark
        self._arrivals = Snapshots(spark)
        self._decisions = Snapshots(spark)

    def advance(self, events_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from ``build_call_events``. Replaying the last one is idempotent."""
        aggregated_df = self._arrivals.save(
            events_df.groupBy("call_id").agg(
                *(
                    F.min(name).alias(name)
                    for name in (*_DETAIL_COLUMNS, "submitted_end", "event_time")
                ),
                F.max("event_time").alias("latest"),
            )
        )
        clock_row = self._clocks.read(self._clocks.parts(before=batch_id)[-1:]).first()
        previous_clock = clock_row.clock if clock_row else datetime.min
        clock = max(
            previous_clock,
            aggregated_df.agg(F.max("latest")).first()[0] or previous_clock,
        )
        updates_df = aggregated_df.dropna(subset="call_id")
        changed_df = self._decisions.save(self._changes(updates_df, clock, batch_id))

        call_columns = ["call_id", *_DETAIL_COLUMNS]
        timers_df = changed_df.filter("'waiting' IN (was, state)").selectExpr(
            *call_columns, f"state IS DISTINCT FROM 'waiting' AS {TOMBSTONE_COLUMN}"
        )
        alerts_df = changed_df.filter(
            f"was IN {_ALERT_STATES_SQL} OR state IN {_ALERT_STATES_SQL}"
        )
        notice_expr = f"IF(was IN {_ALERT_STATES_SQL}, IF(state IS NULL, 'withdrawn', 'settled'), 'raised')"
        event_times_df = updates_df.select(
            "call_id", "event_time", timestamp_literal(previous_clock).alias("clock")
        )
        clock_df = self._spark.range(1, numPartitions=1).select(
            timestamp_literal(clock).alias("clock")
        )
        writes = [
            (self.timers.upsert, timers_df),
            (
                self.alerts.upsert,
                alerts_df.selectExpr(
                    *call_columns, "state", f"state IS NULL AS {TOMBSTONE_COLUMN}"
                ),
            ),
            (
                self.notices.write,
                alerts_df.selectExpr(
                    *call_columns, "state", f"{notice_expr} AS notice"
                ),
            ),
            (self.late_rows.write, event_times_df.filter("event_time < clock")),
            (
                self._ends.upsert,
                updates_df.selectExpr("call_id", "submitted_end AS ended_at").dropna(),
            ),
            (self._clocks.write, clock_df),
        ]
        run_concurrently(
            self._spark, lambda write: write[0](write[1], batch_id), writes
        )

    def _changes(
        self, updates_df: DataFrame, clock: datetime, batch_id: int
    ) -> DataFrame:
        """Return the calls changed by ``updates_df`` or ``clock``, with the prior state in ``was``."""
        ends_df = self._ends.read(
            batch_id, make_id_filter(updates_df.dropna(subset="due_at"), "call_id")
        )
        previous_state_df = union_by_name(
            self.timers.read(batch_id).withColumn("state", lit("waiting")),
            self.alerts.read(batch_id, make_id_filter(updates_df, "call_id")),
        ).selectExpr(
            "call_id", *_DETAIL_COLUMNS, "state AS was", "ended_at AS known_end"
        )
        state = (
            when(expr("due_at IS NULL OR ended_at <= due_at"), None)
            .when(col("due_at") >= timestamp_literal(clock), "waiting")
            .otherwise(expr("IF(ended_at IS NULL, 'open', 'ended_late')"))
        )
        return (
            union_by_name(updates_df, ends_df, previous_state_df)
            .groupBy("call_id")
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in (*_DETAIL_COLUMNS, "was", "known_end")
                )
            )
            .withColumn("state", state)
            .filter(
                "NOT state <=> was OR state IS NOT NULL AND NOT ended_at <=> known_end"
            )
        )


def build_call_events(
    calls_df: DataFrame, inbound_df: DataFrame, hours: int
) -> DataFrame:
    """Build events for calls that may become overdue and for submitted end times.

    All other rows get a null ``call_id`` and only advance the event-time clock.
    """
    calls_with_due_df = calls_df.withColumn(
        "due_at", expr(f"start_time + INTERVAL {hours} HOURS")
    )
    is_on_time = expr("due_at IS NULL OR (end_time <= due_at) IS TRUE")
    monitored_call_id = when(
        matches_any("status", "active", "ended") & ~is_on_time, col("id")
    )
    changes_df = parse_changes(
        filter_table_changes(inbound_df, AUDIO_CALLS), AUDIO_CALLS
    )
    return union_by_name(
        calls_with_due_df.withColumn("call_id", monitored_call_id).selectExpr(
            "call_id",
            "owner_user_id",
            "due_at",
            "end_time AS ended_at",
            "created_at AS event_time",
        ),
        changes_df.selectExpr(
            "IF(fault IS NULL AND end_time IS NOT NULL, id, NULL) AS call_id",
            "end_time AS ended_at",
            "end_time AS submitted_end",
            "received_at AS event_time",
        ),
        inbound_df.selectExpr("received_at AS event_time"),
    )


def stream_overdue_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    hours: int = 4,
) -> DataFrame:
    """Alert on calls still running ``hours`` after their start, and resolve each alert on call end.

    Active and ended calls are monitored. A call's end time is the earliest among its own row and
    its valid changes. The event-time clock is the latest time at which any row was created or
    received. An alert is ``open`` or ``ended_late``. Writes the tables of ``OverdueCallTables``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    tables = OverdueCallTables(spark, job.folder)
    events_df = build_call_events(
        job.arriving("audio_calls"), job.arriving("inbound_rows"), hours
    )
    job.run(events_df, "append", tables.advance)
    return tables.alerts.read()
