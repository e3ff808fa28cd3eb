"""The rows behind the room reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from callmetrics.functions.clock import seconds_between
from callmetrics.functions.text import normalize_text, matches_any
from callmetrics.operators.frames import union_by_name
from callmetrics.plans.facts import (
    active,
    filter_live_messages,
    deduplicate_by_id,
    get_provider_tags,
    room_tags,
    select_user_names,
)
from callmetrics.plans.reports.rooms import collect_room_tags
from callmetrics.sources import Dataset


def room_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's name, type and capacity, and whether it charges a fee."""
    return Dataset(spark, data_dir)["rooms"].selectExpr(
        "id AS room_id",
        "name AS room_name",
        "service_type",
        "max_provider_count",
        "service_fee > 0 AS charges_fee",
    )


def room_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room whose owner exists, with the owner's name."""
    data = Dataset(spark, data_dir)
    return (
        data["rooms"]
        .join(
            select_user_names(data["users"], "owner_user_id", "owner_name"),
            "owner_user_id",
        )
        .selectExpr("id AS room_id", "name AS room_name", "owner_user_id", "owner_name")
    )


def room_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms counted by status, type, group flag and capacity; null is a value like any other."""
    return (
        Dataset(spark, data_dir)["rooms"]
        .withColumns(
            {name: normalize_text(name) for name in ("status", "service_type")}
        )
        .groupBy("status", "service_type", "is_group", "max_provider_count")
        .agg(count("*").alias("rooms"))
    )


def active_room_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active rooms in order of id."""
    rooms = active(Dataset(spark, data_dir)["rooms"])
    return rooms.selectExpr("id AS room_id", "name AS room_name", "created_at").orderBy(
        "room_id"
    )


def owner_active_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each owner, their rooms and how many distinct ones among them are active."""
    active_rooms = count_distinct(when(matches_any("status", "active"), col("id")))
    return (
        Dataset(spark, data_dir)["rooms"]
        .groupBy("owner_user_id")
        .agg(count("*").alias("rooms"), active_rooms.alias("active_rooms"))
    )


def active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster rows with status active, copies included."""
    links = Dataset(spark, data_dir)["room_providers"]
    return active(links).select(
        "room_id", "provider_id", "user_id", "joined_at", "left_at"
    )


def link_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each roster row, the seconds from joining to leaving; null while the provider stays."""
    stayed = seconds_between("joined_at", "left_at").alias("seconds_in_room")
    links = Dataset(spark, data_dir)["room_providers"]
    return links.select("room_id", "provider_id", "joined_at", stayed)


def room_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room with each of its active providers, or once with null if it has none."""
    data = Dataset(spark, data_dir)
    serving = active(data["room_providers"]).select("room_id", "provider_id").distinct()
    rooms = data["rooms"].selectExpr("id AS room_id", "name AS room_name")
    # An outer join cannot spread a crowded room over several tasks; these two halves can.
    return union_by_name(
        rooms.join(serving, "room_id"),
        rooms.join(serving.select("room_id").distinct(), "room_id", "left_anti"),
    )


def assigned_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tag on a room or provider, with its name from the matching catalog."""
    data = Dataset(spark, data_dir)
    on_rooms = room_tags(data["room_tag_assignments"], data["room_tag_catalog"])
    on_providers = get_provider_tags(
        data["provider_tag_assignments"], data["provider_tag_catalog"]
    )
    return union_by_name(
        on_rooms.selectExpr(
            "'room' AS tag_kind", "room_id AS entity_id", "tag_id", "tag_name"
        ),
        on_providers.selectExpr(
            "'provider' AS tag_kind",
            "provider_id AS entity_id",
            "tag_id",
            "name AS tag_name",
        ),
    )


def room_tag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged room's tag names as one alphabetical, comma-separated label."""
    data = Dataset(spark, data_dir)
    return collect_room_tags(data["room_tag_assignments"], data["room_tag_catalog"])


def live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct messages in rooms that have not been deleted."""
    messages = filter_live_messages(Dataset(spark, data_dir)["room_messages"])
    return deduplicate_by_id(
        messages, "message_id", "room_id", "user_id", "message", "created_at"
    )


def delivered_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of message rows delivered, copies and deleted messages included."""
    return Dataset(spark, data_dir)["room_messages"].agg(
        count("*").alias("delivered_rows")
    )


def room_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room with the time of its latest live message, or null if it has none."""
    data = Dataset(spark, data_dir)
    own_messages = filter_live_messages(data["room_messages"]).filter(
        col("room_id") == col("id").outer()
    )
    latest = own_messages.select(F.max("created_at")).scalar()
    return data["rooms"].select("id", latest).toDF("room_id", "last_message_at")


def room_call_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: its distinct calls, payers and lead providers."""
    calls = Dataset(spark, data_dir)["audio_calls"]
    return (
        calls.groupBy("room_id", "owner_user_id", "provider_user_id")
        .agg(count_distinct("id").alias("calls"))
        .groupBy("room_id")
        .agg(
            F.sum("calls").alias("calls"),
            count_distinct("owner_user_id").alias("payers"),
            count_distinct("provider_user_id").alias("lead_providers"),
        )
    )
