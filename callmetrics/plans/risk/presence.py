"""Provider presence checks: roster mismatches, double billing and room capacity breaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from callmetrics.functions.clock import to_decimal_seconds
from callmetrics.operators.intervals import compute_occupancy
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.sources import Dataset, Tables


def find_roster_mismatches(tables: Tables) -> DataFrame:
    """Find calls with a leg from a provider never linked to the room, or no lead provider leg.

    Calls reference their lead by user id while legs use provider ids; ``providers`` maps the two.
    """
    call_providers = tables["audio_call_providers"].selectExpr(
        "audio_call_id AS id", "provider_id"
    )
    calls = deduplicate_by_id(
        tables["audio_calls"], "id", "room_id", "provider_user_id"
    )
    accounts = tables["providers"].selectExpr("id AS provider_id", "user_id")
    roster = tables["room_providers"].selectExpr(
        "room_id", "provider_id", "true AS linked"
    )

    legs = skew_safe_join(
        skew_safe_join(call_providers.distinct(), accounts, "provider_id"),
        calls,
        "id",
        "inner",
    )
    return (
        skew_safe_join(legs, roster.distinct(), ["room_id", "provider_id"])
        .groupBy(col("id").alias("call_id"), "room_id")
        .agg(
            count("*").alias("providers_on_call"),
            expr("count_if(linked IS NULL) AS unlinked_providers"),
            expr("count_if(user_id = provider_user_id) = 0 AS lead_missing"),
        )
        .filter("unlinked_providers > 0 OR lead_missing")
    )


def call_roster_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls served by providers who are not on the room's roster, or whose lead has no leg."""
    return find_roster_mismatches(Dataset(spark, data_dir))


def find_double_billing(legs: DataFrame) -> DataFrame:
    """Return peak concurrency, first overlap time and total overlap per double-billing provider."""
    completed_legs = legs.filter("left_at IS NOT NULL")
    occupancy = compute_occupancy(
        completed_legs, ["provider_id"], "audio_call_id", "joined_at", "left_at"
    )

    # Total overlap duration is the sum of the overlap end times minus the sum of the start times.
    boundary_sign = expr("tinyint(load - change >= 2) - tinyint(load >= 2)")
    return (
        occupancy.filter("greatest(load, load - change) >= 2")
        .groupBy("provider_id")
        .agg(
            F.max("load").alias("peak_calls"),
            F.min("at").alias("first_overlap_at"),
            F.sum(boundary_sign * to_decimal_seconds("at"))
            .cast("bigint")
            .alias("overlap_seconds"),
        )
    )


def provider_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers who were on two or more concurrent calls, with the overlap duration."""
    return find_double_billing(Dataset(spark, data_dir)["audio_call_providers"])


def find_capacity_breaches(rooms: DataFrame, room_providers: DataFrame) -> DataFrame:
    """Return the peak provider count and first breach time for each room that exceeded capacity.

    Only link timestamps are used; status is ignored. A link with a null ``left_at`` is open-ended.
    """
    # Most rooms have fewer links in total than their capacity, so they can skip the sweep line.
    candidate_rooms = (
        room_providers.groupBy("room_id")
        .count()
        .join(rooms.selectExpr("id AS room_id", "max_provider_count"), "room_id")
        .filter("count > max_provider_count")
    )
    room_columns = ["room_id", "max_provider_count"]
    intervals = skew_safe_join(
        room_providers, candidate_rooms.select(*room_columns), "room_id", "inner"
    )
    return (
        compute_occupancy(
            intervals, room_columns, "provider_id", "joined_at", "left_at"
        )
        .filter("load > max_provider_count")
        .groupBy(*room_columns)
        .agg(
            F.max("load").alias("peak_providers"), F.min("at").alias("first_breach_at")
        )
    )


def room_capacity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms whose concurrent provider count ever exceeded their capacity."""
    dataset = Dataset(spark, data_dir)
    return find_capacity_breaches(dataset["rooms"], dataset["room_providers"])
