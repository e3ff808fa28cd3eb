"""Incremental sessionization of users' message, call and tip events.

Spark's session windows need a watermark to emit anything, and that would drop late events. Each
micro-batch is merged into the stored sessions instead, so an event of any age can extend a session
or merge two sessions into one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from callmetrics.functions.aggregates import sum_columns
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.sessions import number_sessions, aggregate_slot_spans
from callmetrics.plans.facts import SESSION_GAP_SECONDS, build_activity_events
from callmetrics.sources.parts import TOMBSTONE_COLUMN, ZONE_COLUMN, UpsertTable
from callmetrics.sources.scratch import Snapshots
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream

# Each event's contribution to its session's metrics.
_MEASURES = {
    "messages": "int(kind = 'message')",
    "calls": "int(kind = 'call')",
    "tips": "int(kind = 'tip')",
    "tokens_spent": "tokens",
}


def visit_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table of all sessions, including open ones, partitioned by the week they end in."""
    measure_fields = ", ".join(f"{name} bigint" for name in _MEASURES)
    schema = f"user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, {measure_fields}"
    key_columns = ["user_id", "started_at"]
    return UpsertTable(
        spark, f"{base_dir}/sessions", schema, key_columns, zone=_week_index("ended_at")
    )


def _week_index(timestamp_expr: str) -> Column:
    return expr(f"int(floor(unix_date(date({timestamp_expr})) / 7))")


def aggregate_activity_spans(events_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into one activity span per user and half-hour slot."""
    measures_df = events_df.withColumns(
        {name: expr(expression) for name, expression in _MEASURES.items()}
    )
    spans_df = aggregate_slot_spans(
        measures_df, "user_id", "created_at", SESSION_GAP_SECONDS, list(_MEASURES)
    )
    return spans_df.drop("slot")


def filter_mergeable_visits(sessions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the stored sessions that could merge with the new spans in ``spans_df``.

    Keeps sessions of the same users, pruning partitions that are too old for the earliest span.
    A session's end time never decreases, so each stored version can be filtered independently.
    """
    min_week = _week_index(f"min(started_at) - INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    recent_df = sessions_df.filter(
        col(ZONE_COLUMN) >= lit(spans_df.select(min_week).first()[0])
    )
    return recent_df.join(spans_df.select("user_id").distinct(), "user_id", "left_semi")


def merge_visits(stored_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Merge new spans into the stored sessions and return the rows to upsert.

    These are new or updated sessions, plus tombstones for those merged into an earlier session.
    """
    intervals_df = union_by_name(stored_df.withColumn("is_stored", lit(True)), spans_df)

    # Every interval is aggregated under its merged session's start time. A stored session with a
    # different start time also emits a tombstone under its old key.
    start_keys_expr = "IF(is_stored, array_distinct(array(session_start, started_at)), array(session_start))"
    return (
        number_sessions(intervals_df, "user_id", SESSION_GAP_SECONDS)
        .withColumn("started_at", explode(expr(start_keys_expr)))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *sum_columns(*_MEASURES),
            expr(f"bool_or(started_at != session_start) AS {TOMBSTONE_COLUMN}"),
            expr("bool_or(is_stored IS NULL) AS grew"),
        )
        .filter(f"grew OR {TOMBSTONE_COLUMN}")
        .drop("grew")
    )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group each user's messages, calls and tips into sessions, with the tokens spent in each.

    Writes ``sessions``.
    """
    job = StreamRun(spark, data_dir, output_dir, trigger_config)
    sessions_table = visit_table(spark, job.folder)
    staging = Snapshots(spark)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = staging.save(aggregate_activity_spans(batch_df))
        stored_df = sessions_table.read(
            before=batch_id, narrow=lambda df: filter_mergeable_visits(df, spans_df)
        )
        sessions_table.upsert(merge_visits(stored_df, spans_df), batch_id)

    source_streams = {
        name: job.arriving(name) for name in ("room_messages", "audio_calls", "tips")
    }
    job.run(
        deduplicate_stream(build_activity_events(source_streams), "kind", "act_id"),
        "append",
        upsert_batch,
    )
    return sessions_table.read()
