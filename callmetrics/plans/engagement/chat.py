"""Room chat metrics. Only live messages are counted, and the data may be heavily skewed by room."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, dense_rank, desc, expr

from callmetrics.operators.intervals import count_points_in_intervals
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.sessions import sessionize
from callmetrics.operators.similarity import find_similar_sets
from callmetrics.plans.facts import (
    SESSION_GAP_SECONDS,
    filter_live_messages,
    deduplicate_by_id,
    select_user_names,
)
from callmetrics.sources import Dataset


def get_latest_messages(messages: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    """Return each room's latest ``limit`` messages by id. Unknown authors have a null name.

    Duplicates share a dense rank, so each task can apply the limit before the shuffle.
    """
    recency_rank = dense_rank().over(
        Window.partitionBy("room_id").orderBy(desc("message_id"))
    )
    ranked = (
        filter_live_messages(messages)
        .withColumn("place", recency_rank)
        .filter(f"place <= {limit}")
    )
    latest = deduplicate_by_id(
        ranked, "message_id", "room_id", "place", "user_id", "message", "created_at"
    )
    return skew_safe_join(
        latest, select_user_names(users, "user_id", "author_name"), "user_id"
    ).select(
        "room_id",
        "place",
        "message_id",
        "user_id",
        "author_name",
        "message",
        "created_at",
    )


def room_recent_messages(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return each room's latest live messages with author names, for the chat preview."""
    dataset = Dataset(spark, data_dir)
    return get_latest_messages(dataset["room_messages"], dataset["users"], limit)


def sessionize_messages(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per room chat session. A gap longer than ``gap_seconds`` starts a new one."""
    live_messages = filter_live_messages(messages).select(
        "message_id", "room_id", "user_id", "created_at"
    )
    return (
        sessionize(live_messages.distinct(), "room_id", "created_at", gap_seconds)
        .groupBy("room_id", "session_no")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("messages"),
            count_distinct("user_id").alias("authors"),
        )
    )


def room_chat_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each room's chat into sessions on inactivity gaps (over 30 minutes by default)."""
    return sessionize_messages(Dataset(spark, data_dir)["room_messages"], gap_seconds)


def count_messages_in_calls(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the messages sent in a call's room during the call, in total and by the payer.

    Calls without a room, start time or end time are excluded.
    """

    def explode_author_keys(df: DataFrame, user_column: str) -> DataFrame:
        """Emit each row once with a null ``author`` for the room total, and once for its user."""
        return df.withColumn(
            "author", expr(f"explode(array_distinct(array(NULL, {user_column})))")
        )

    timed_calls = calls.dropna(subset=["room_id", "start_time", "end_time"])
    intervals = deduplicate_by_id(
        timed_calls, "id", "room_id", "owner_user_id", "start_time", "end_time"
    )
    live_messages = deduplicate_by_id(
        filter_live_messages(messages), "message_id", "room_id", "user_id", "created_at"
    )
    message_counts = count_points_in_intervals(
        explode_author_keys(intervals, "owner_user_id").withColumnsRenamed(
            {"start_time": "start", "end_time": "end"}
        ),
        explode_author_keys(live_messages, "user_id").withColumnsRenamed(
            {"message_id": "id", "created_at": "at"}
        ),
        ["room_id", "author"],
    )
    return message_counts.groupBy(col("id").alias("call_id"), "room_id").agg(
        expr("sum(IF(author IS NULL, points, 0)) AS messages"),
        expr("sum(IF(author IS NULL, 0, points)) AS owner_messages"),
    )


def messages_during_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages sent in the room during each finished call."""
    dataset = Dataset(spark, data_dir)
    return count_messages_in_calls(dataset["audio_calls"], dataset["room_messages"])


def find_rooms_with_similar_audiences(
    messages: DataFrame, threshold: Fraction, min_audience: int
) -> DataFrame:
    """Return all room pairs whose author sets have a Jaccard similarity of at least ``threshold``."""
    authored_messages = filter_live_messages(messages).filter("user_id IS NOT NULL")
    memberships = authored_messages.selectExpr(
        "room_id AS set_id", "user_id AS element"
    )
    return find_similar_sets(memberships, threshold, min_audience).toDF(
        "room_a", "room_b", "shared_users", "similarity"
    )


def approx_similar_rooms(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_audience: int = 5,
) -> DataFrame:
    """Find pairs of rooms with similar chat audiences, for related-room recommendations."""
    return find_rooms_with_similar_audiences(
        Dataset(spark, data_dir)["room_messages"], threshold, min_audience
    )
