"""Incrementally update per-room chat metrics as messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, max_by

from callmetrics.functions.clock import hour_start
from callmetrics.functions.text import matches_any
from callmetrics.operators.frames import union_by_name
from callmetrics.plans.facts import active, filter_live_messages
from callmetrics.sources.parts import UpsertTable
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream


def room_dashboard_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of running chat metrics for each active room."""
    schema = (
        "room_id bigint, room_name string, total_messages bigint, authors bigint,"
        " last_message_id bigint, last_message_at timestamp_ntz"
    )
    return UpsertTable(spark, f"{folder}/dashboard", schema, ["room_id"])


def hourly_counts(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of running message counts per room and hourly window."""
    schema = (
        "room_id bigint, window_start timestamp_ntz, live_messages bigint, deleted_messages bigint,"
        " gift_messages bigint, media_messages bigint"
    )
    return UpsertTable(
        spark, f"{folder}/hourly_counts", schema, ["room_id", "window_start"]
    )


def aggregate_running_chat_metrics(messages_df: DataFrame) -> DataFrame:
    """Count live messages and distinct authors per room, and find the latest message by id."""
    live_messages_df = filter_live_messages(messages_df)
    # Streaming does not support distinct counts, so emit one event per distinct room and author.
    events_df = union_by_name(
        deduplicate_stream(
            live_messages_df.select("room_id", "message_id", "created_at"), "message_id"
        ),
        deduplicate_stream(live_messages_df.select("room_id", "user_id")),
    )
    return events_df.groupBy("room_id").agg(
        count("message_id").alias("total_messages"),
        count("user_id").alias("authors"),
        F.max("message_id").alias("last_message_id"),
        max_by("created_at", "message_id").alias("last_message_at"),
    )


def stream_room_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the chat metrics of the active-room dashboard, including rooms with no messages.

    Writes ``dashboard``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    dashboard_table = room_dashboard_table(spark, job.folder)
    rooms_df = active(job.fixed["rooms"]).selectExpr(
        "id AS room_id", "name AS room_name"
    )
    dashboard_table.start_from(
        rooms_df.selectExpr("*", "0L AS total_messages", "0L AS authors")
    )
    metrics_df = aggregate_running_chat_metrics(job.arriving("room_messages"))
    job.run(metrics_df.join(rooms_df, "room_id"), "update", dashboard_table.upsert)
    return dashboard_table.read()


def count_messages_by_hour(messages_df: DataFrame) -> DataFrame:
    """Count live, deleted, live gift and live media messages per room and hourly window."""
    flagged_df = messages_df.filter("room_id IS NOT NULL").select(
        "message_id",
        "room_id",
        hour_start("created_at").alias("window_start"),
        isnull("deleted_at").alias("is_live"),
        matches_any("message_type", "gift").alias("is_gift"),
        matches_any("message_type", "image", "gif").alias("is_media"),
    )
    return (
        deduplicate_stream(flagged_df, "message_id")
        .groupBy("room_id", "window_start")
        .agg(
            expr("count_if(is_live) AS live_messages"),
            expr("count_if(NOT is_live) AS deleted_messages"),
            expr("count_if(is_live AND is_gift) AS gift_messages"),
            expr("count_if(is_live AND is_media) AS media_messages"),
        )
    )


def stream_message_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count each room's messages per hour as they arrive, including gifts, media and deletions.

    Writes ``hourly_counts``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    counts_table = hourly_counts(spark, job.folder)
    job.run(
        count_messages_by_hour(job.arriving("room_messages")),
        "update",
        counts_table.upsert,
    )
    return counts_table.read()
