"""User metrics: cohort retention, conversion funnel and role summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from callmetrics.functions.clock import month_start, week_start
from callmetrics.functions.text import normalize_label, matches_any
from callmetrics.model.tables import USERS
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import (
    build_activity_events,
    call_activity_events,
    message_activity_events,
    tip_activity_events,
)
from callmetrics.sources import Dataset, Tables


def compute_weekly_retention(tables: Tables) -> DataFrame:
    """Count the users who chatted, called or tipped, by sign-up cohort and weeks since sign-up."""
    cohorts = (
        tables["users"]
        .select("id", week_start("created_at"))
        .toDF("user_id", "cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    return (
        build_activity_events(tables)
        .select("user_id", week_start("created_at").alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "int(datediff(week, cohort_week) div 7) AS weeks_since",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly retention rate of each weekly sign-up cohort."""
    return compute_weekly_retention(Dataset(spark, data_dir))


def compute_conversion_funnel(tables: Tables) -> DataFrame:
    """Count the users who chatted, then completed a call, then tipped, per sign-up month.

    A user reaches a step with their first matching event at or after the previous step.
    """
    events_by_step = {
        "chatted": message_activity_events(tables["room_messages"]),
        "called": call_activity_events(
            tables["audio_calls"].filter(matches_any("status", "ended"))
        ),
        "tipped": tip_activity_events(tables["tips"]),
    }
    step_users = tables["users"].select("id", month_start("created_at"), "created_at")
    step_users = step_users.toDF("user_id", "signup_month", "since")
    step_dfs = [step_users.selectExpr("signup_month", "since AS signed_up")]
    for step, events in events_by_step.items():
        step_users = (
            skew_safe_join(events, step_users, "user_id", "inner")
            .filter("created_at >= since")
            .groupBy("user_id", "signup_month")
            .agg(F.min("created_at").alias("since"))
        )
        step_dfs.append(step_users.selectExpr("signup_month", f"since AS {step}"))
    step_counts = (count(step).alias(step) for step in ("signed_up", *events_by_step))
    return union_by_name(*step_dfs).groupBy("signup_month").agg(*step_counts)


def user_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly cohort's conversion from sign-up to chat, completed call and tip."""
    return compute_conversion_funnel(Dataset(spark, data_dir))


def count_roles(
    users: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count accounts and verified contacts by status and role (both, member, provider or none)."""

    def flag_user_ids(df: DataFrame, flag_column: str) -> DataFrame:
        return (
            df.selectExpr("user_id AS id").distinct().withColumn(flag_column, lit(True))
        )

    role = expr(
        "CASE WHEN pays AND sells THEN 'both' WHEN pays THEN 'member'"
        " WHEN sells THEN 'provider' ELSE 'none' END"
    )
    status = normalize_label("status", USERS.allowed_values("status"))
    return (
        users.join(flag_user_ids(members, "pays"), "id", "left")
        .join(flag_user_ids(providers, "sells"), "id", "left")
        .groupBy(role.alias("role"), status.alias("status"))
        .agg(
            count("*").alias("accounts"),
            count_if("email_verify_status").alias("email_verified"),
            count_if("phone_verify_status").alias("phone_verified"),
            expr(
                "count_if(email_verify_status AND phone_verify_status) AS fully_verified"
            ),
        )
    )


def user_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts by role and status, with email and phone verification counts."""
    dataset = Dataset(spark, data_dir)
    return count_roles(dataset["users"], dataset["members"], dataset["providers"])
