"""Definitions shared across jobs: deduplication, live and active filters, and activity events.

Exports can deliver a row more than once. Messages, calls and tips with the same id are duplicates.
Legs and room-provider links have no id, so only identical rows are duplicates; rows that share a
key but differ in other columns are all kept.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by

from callmetrics.functions.billing import call_duration_seconds, flat_fee_payout
from callmetrics.functions.text import matches_any
from callmetrics.operators.frames import union_by_name
from callmetrics.sources import Tables

# An inactivity gap longer than this ends a room chat session or a user session.
SESSION_GAP_SECONDS = 30 * 60

# Default load timestamp recorded by jobs. It is fixed so that reruns write identical rows. The CLI
# passes the current time instead.
DEFAULT_LOAD_TIME = datetime(2026, 7, 8)


def deduplicate_by_id(
    df: DataFrame, id_column: Column | str, *columns: Column | str
) -> DataFrame:
    """Return one row per id, selecting only ``columns`` so no others are read or shuffled."""
    return df.select(id_column, *columns).distinct()


def active(df: DataFrame) -> DataFrame:
    return df.filter(matches_any("status", "active"))


def filter_live_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that belong to a room and are not soft-deleted."""
    return messages.filter("deleted_at IS NULL AND room_id IS NOT NULL")


def with_duration(calls: DataFrame) -> DataFrame:
    """Add the computed ``duration_seconds`` column, which is never persisted."""
    return calls.withColumn("duration_seconds", call_duration_seconds())


def with_artist_earn(legs: DataFrame) -> DataFrame:
    """Add the computed ``artist_earn`` column, which is never persisted."""
    return legs.withColumn("artist_earn", flat_fee_payout())


def select_user_names(users: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Select each user's id and name, aliased for use in a join."""
    return users.selectExpr(f"id AS {id_column}", f"name AS {name_column}")


def select_provider_accounts(providers: DataFrame) -> DataFrame:
    """Map each ``provider_id`` to its user account, ``provider_user_id``."""
    return providers.selectExpr("id AS provider_id", "user_id AS provider_user_id")


def get_member_accounts(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return one member record per existing user, keeping the lowest id if there are several."""
    member_columns = ["vip_level", "token_balance"]
    return (
        members.groupBy("user_id")
        .agg(*(min_by(name, "id").alias(name) for name in member_columns))
        .join(select_user_names(users, "user_id", "member_name"), "user_id")
        .select("user_id", "member_name", *member_columns)
    )


def message_activity_events(messages: DataFrame) -> DataFrame:
    return _acts(messages, "message", "message_id", "user_id", "0")


def call_activity_events(calls: DataFrame) -> DataFrame:
    return _acts(calls, "call", "id", "owner_user_id", "total_cost_tokens")


def tip_activity_events(tips: DataFrame) -> DataFrame:
    return _acts(tips, "tip", "id", "sender_user_id", "tip_amount_tokens")


def build_activity_events(tables: Tables) -> DataFrame:
    """Union messages, calls and tips into a single DataFrame of user activity events.

    The columns are ``kind``, ``act_id``, ``user_id``, ``created_at`` and ``tokens`` spent. All
    statuses, deleted messages and duplicates are included. Events without a user are dropped.
    """
    return union_by_name(
        message_activity_events(tables["room_messages"]),
        call_activity_events(tables["audio_calls"]),
        tip_activity_events(tables["tips"]),
    )


def _acts(
    df: DataFrame, event_type: str, id_column: str, user_column: str, tokens_expr: str
) -> DataFrame:
    return df.filter(f"{user_column} IS NOT NULL").selectExpr(
        f"'{event_type}' AS kind",
        f"{id_column} AS act_id",
        f"{user_column} AS user_id",
        "created_at",
        f"{tokens_expr} AS tokens",
    )


def get_provider_tags(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the distinct provider tag assignments to the tag catalog, keeping its columns."""
    return assignments.distinct().join(
        catalog.withColumnRenamed("id", "tag_id"), "tag_id"
    )


def room_tags(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each room's distinct catalog tags as ``room_id``, ``tag_id`` and ``tag_name``."""
    return (
        assignments.selectExpr("room_id", "room_tag_id AS tag_id")
        .distinct()
        .join(catalog.selectExpr("id AS tag_id", "name AS tag_name"), "tag_id")
        .select("room_id", "tag_id", "tag_name")
    )
