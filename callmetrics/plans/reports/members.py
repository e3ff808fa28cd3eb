"""Member spend reports, with and without activity metrics for the rooms each member owns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from callmetrics.functions.aggregates import sum_or_zero
from callmetrics.plans.facts import get_member_accounts, deduplicate_by_id
from callmetrics.plans.reports.fanout import fanout_factor
from callmetrics.plans.reports.providers import aggregate_tip_totals
from callmetrics.plans.reports.rooms import owner_report
from callmetrics.sources import Dataset, Tables


def aggregate_payer_totals(calls: DataFrame) -> DataFrame:
    """Aggregate distinct ``calls`` (any status) and stored ``call_tokens`` per paying ``user_id``."""
    return (
        deduplicate_by_id(calls, "id", "owner_user_id", "total_cost_tokens")
        .groupBy(col("owner_user_id").alias("user_id"))
        .agg(
            count("*").alias("calls"),
            sum_or_zero("total_cost_tokens").alias("call_tokens"),
        )
    )


def aggregate_member_spend(tables: Tables) -> DataFrame:
    """Return members with ``calls``, ``call_tokens``, ``tips`` and ``tip_tokens`` (0 if none)."""
    tip_totals = aggregate_tip_totals(
        tables["tips"].withColumnRenamed("sender_user_id", "user_id"), "user_id"
    )
    return (
        get_member_accounts(tables["members"], tables["users"])
        .join(aggregate_payer_totals(tables["audio_calls"]), "user_id", "left")
        .join(tip_totals, "user_id", "left")
        .fillna(0, ["calls", "call_tokens", "tips", "tip_tokens"])
    )


def spend_columns(*, fanout: bool) -> list[Column | str]:
    """Return the spend report's columns, computed from the output of ``aggregate_member_spend``."""
    call_spend = col("call_tokens") * fanout_factor("tips", fanout)
    tip_spend = col("tip_tokens") * fanout_factor("calls", fanout)
    return [
        "user_id",
        "member_name",
        "vip_level",
        "token_balance",
        col("calls").alias("total_calls_made"),
        call_spend.alias("total_tokens_spent_on_calls"),
        tip_spend.alias("total_tokens_spent_on_tips"),
        (call_spend + tip_spend).alias("total_tokens_spent"),
    ]


def spend_report(tables: Tables, *, fanout: bool) -> DataFrame:
    """Return calls made and tokens spent per member.

    Call cost is the call's stored total, not the sum of its legs.
    """
    return aggregate_member_spend(tables).select(*spend_columns(fanout=fanout))


def member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls made and tokens spent per member, with legacy double counting."""
    return spend_report(Dataset(spark, data_dir), fanout=True)


def member_spend_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls made and tokens spent per member, counting each call and tip once."""
    return spend_report(Dataset(spark, data_dir), fanout=False)


def member_activity_report(tables: Tables, *, fanout: bool) -> DataFrame:
    """Left join the spend report to the owner report, with zeros for members who own no rooms."""
    owner_stats = owner_report(tables)
    return (
        spend_report(tables, fanout=fanout)
        .join(owner_stats, "user_id", "left")
        .fillna(0, [name for name in owner_stats.columns if name != "user_id"])
    )


def member_room_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and room activity per member, top spenders first, with legacy double counting."""
    report = member_activity_report(Dataset(spark, data_dir), fanout=True)
    return report.orderBy(desc("total_tokens_spent"), "user_id")


def member_room_activity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and room activity per member, top spenders first, without double counting."""
    report = member_activity_report(Dataset(spark, data_dir), fanout=False)
    return report.orderBy(desc("total_tokens_spent"), "user_id")
