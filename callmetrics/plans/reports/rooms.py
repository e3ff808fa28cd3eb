"""Activity in rooms: per room, per owner and per tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from callmetrics.functions.aggregates import coalesce_zero, sum_or_zero, sum_columns
from callmetrics.functions.text import matches_any
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import (
    active,
    filter_live_messages,
    deduplicate_by_id,
    room_tags,
    select_user_names,
)
from callmetrics.sources import Dataset, Tables


def count_live_messages(messages: DataFrame) -> DataFrame:
    """``total_messages``: the distinct live messages of each room that has any."""
    return (
        filter_live_messages(messages)
        .groupBy("room_id")
        .agg(count_distinct("message_id").alias("total_messages"))
    )


def count_active_providers(links: DataFrame) -> DataFrame:
    """``active_provider_count`` per room. Only the link's status decides, not ``left_at``."""
    return (
        active(links)
        .groupBy("room_id")
        .agg(count_distinct("provider_id").alias("active_provider_count"))
    )


def collect_room_tags(assignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """``room_tags``: each tagged room's tag names in sorted order, at most one catalog long."""
    return (
        room_tags(assignments, catalog)
        .groupBy("room_id")
        .agg(
            expr(
                "listagg(tag_name, ', ') WITHIN GROUP (ORDER BY tag_name) AS room_tags"
            )
        )
    )


def room_overview_report(tables: Tables) -> DataFrame:
    """Owner, active providers, live messages and tags of every active room whose owner exists."""
    tags = collect_room_tags(tables["room_tag_assignments"], tables["room_tag_catalog"])
    return (
        active(tables["rooms"])
        .withColumnsRenamed({"id": "room_id", "name": "room_name"})
        .join(
            select_user_names(tables["users"], "owner_user_id", "owner_name"),
            "owner_user_id",
        )
        .join(count_active_providers(tables["room_providers"]), "room_id", "left")
        .join(count_live_messages(tables["room_messages"]), "room_id", "left")
        .join(tags, "room_id", "left")
        .select(
            "room_id",
            "room_name",
            "service_type",
            "owner_name",
            "max_provider_count",
            coalesce_zero("active_provider_count").alias("active_provider_count"),
            coalesce_zero("total_messages").alias("total_messages"),
            "room_tags",
            "created_at",
        )
    )


def active_room_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard of active rooms, by id: owner, active providers, live messages and tags."""
    return room_overview_report(Dataset(spark, data_dir)).orderBy("room_id")


def owner_report(tables: Tables) -> DataFrame:
    """Rooms, active rooms, live messages and active providers per owner.

    Messages and providers cover closed and dissolved rooms too, and a provider in two of an owner's
    rooms counts once. Rooms without an owner form one row.
    """
    rooms = tables["rooms"].selectExpr(
        "id AS room_id", "owner_user_id AS user_id", "status"
    )
    owned = rooms.join(count_live_messages(tables["room_messages"]), "room_id", "left")
    hosted = (
        active(tables["room_providers"])
        .select("room_id", "provider_id")
        .join(rooms, "room_id")
        .select("user_id", "provider_id")
        .distinct()
    )
    return (
        union_by_name(owned, hosted)
        .groupBy("user_id")
        .agg(
            count("room_id").alias("total_rooms_owned"),
            count_if(matches_any("status", "active")).alias("active_rooms_owned"),
            sum_or_zero("total_messages").alias("total_messages_in_rooms"),
            count("provider_id").alias("total_active_providers_in_rooms"),
        )
    )


def owner_room_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every room owner: rooms, active rooms, live messages and distinct active providers."""
    return owner_report(Dataset(spark, data_dir))


def compare_room_tags(tables: Tables) -> DataFrame:
    """Rooms, live messages, calls, revenue and payers for every room tag, unused ones included.

    A room counts in full under each of its tags; a payer counts once per tag.
    """
    catalog = tables["room_tag_catalog"]
    tagged = (
        room_tags(tables["room_tag_assignments"], catalog)
        .join(tables["rooms"].selectExpr("id AS room_id"), "room_id", "left_semi")
        .select("room_id", "tag_id")
    )
    chat = (
        tagged.join(count_live_messages(tables["room_messages"]), "room_id", "left")
        .groupBy("tag_id")
        .agg(
            count("*").alias("room_count"),
            sum_or_zero("total_messages").alias("live_messages"),
        )
    )
    calls = (
        deduplicate_by_id(
            tables["audio_calls"], "id", "room_id", "owner_user_id", "total_cost_tokens"
        )
        .groupBy("room_id", "owner_user_id")
        .agg(count("*").alias("calls"), F.sum("total_cost_tokens").alias("call_tokens"))
    )
    trade = (
        skew_safe_join(calls, tagged, "room_id", "inner")
        .groupBy("tag_id")
        .agg(
            *sum_columns("calls", "call_tokens"),
            count_distinct("owner_user_id").alias("payers")
        )
    )
    return (
        catalog.selectExpr("id AS tag_id", "name AS tag_name")
        .join(chat, "tag_id", "left")
        .join(trade, "tag_id", "left")
        .fillna(0, ["room_count", "live_messages", "calls", "call_tokens", "payers"])
    )


def room_tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room tags side by side: rooms, live messages, calls, call revenue and distinct payers."""
    return compare_room_tags(Dataset(spark, data_dir))
