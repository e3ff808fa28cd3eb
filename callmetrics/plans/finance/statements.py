"""Account statements for providers and users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callmetrics.functions.aggregates import coalesce_zero, sum_columns
from callmetrics.functions.billing import MONEY_TYPE, deduct_provider_fee, gross_tokens
from callmetrics.functions.clock import month_start
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.running import with_running_aggregates
from callmetrics.plans.facts import deduplicate_by_id, select_provider_accounts
from callmetrics.sources import Dataset
from callmetrics.sources.dataset import table_path
from callmetrics.sources.output import (
    resolve_output_folder,
    replace_folder,
    replace_partition,
)


def build_monthly_statements(
    providers: DataFrame, legs: DataFrame, tips: DataFrame
) -> DataFrame:
    """Build one statement per known provider and ``created_at`` month that has a leg or tip."""
    billed_legs = legs.distinct().withColumns(
        {"legs": lit(1), "gross_tokens": gross_tokens()}
    )
    deduplicated_tips = deduplicate_by_id(
        tips, "id", "provider_id", "created_at", "tip_amount_tokens"
    )
    monthly_totals = (
        union_by_name(
            billed_legs,
            deduplicated_tips.withColumnRenamed("tip_amount_tokens", "tip_tokens"),
        )
        .groupBy("provider_id", month_start("created_at").alias("month"))
        .agg(*sum_columns("legs", "gross_tokens", "tip_tokens"))
    )
    fees = providers.selectExpr("id AS provider_id", "platform_fee_percentage")

    # Each window partition has one row per month. The fee is computed without rounding, so it can
    # be deducted from the cumulative gross.
    running_window = Window.partitionBy("provider_id").orderBy("month")
    earnings_to_date = coalesce_zero(
        deduct_provider_fee(F.sum("gross_tokens").over(running_window))
    )
    earnings = coalesce_zero(deduct_provider_fee(col("gross_tokens")))
    return monthly_totals.join(fees, "provider_id").select(
        "provider_id",
        "month",
        "legs",
        "gross_tokens",
        earnings.cast(MONEY_TYPE).alias("call_earnings"),
        (col("gross_tokens") - earnings).cast(MONEY_TYPE).alias("fee_tokens"),
        "tip_tokens",
        (earnings + col("tip_tokens")).cast(MONEY_TYPE).alias("payout"),
        (earnings_to_date + F.sum("tip_tokens").over(running_window))
        .cast(MONEY_TYPE)
        .alias("payout_to_date"),
    )


def provider_monthly_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Write monthly payout statements per provider, with gross, fee, tips and earnings to date.

    Writes ``statements`` partitioned by month and returns the full table. A run overwrites all
    partitions, or only the one containing ``month`` if given. A partition that becomes empty is
    removed.
    """
    path = table_path(resolve_output_folder(spark, data_dir, output_dir), "statements")
    dataset = Dataset(spark, data_dir)
    statements = build_monthly_statements(
        dataset["providers"], dataset["audio_call_providers"], dataset["tips"]
    )
    if month is None:
        replace_folder(statements, path, partition_by="month")
    else:
        first_day = month.replace(day=1)
        replace_partition(
            statements.filter(col("month") == first_day), path, "month", first_day
        )
    return (
        spark.read.schema(statements.schema).parquet(path).select(*statements.columns)
    )


def build_ledger_entries(
    calls: DataFrame, tips: DataFrame, providers: DataFrame
) -> DataFrame:
    """Unpivot each call and tip into a debit and a credit entry with signed ``tokens``.

    An entry with a null user or a null or zero amount is dropped without affecting its counterpart.
    """
    entry_aliases = "AS (entry_type, user_id, tokens)"
    call_columns = [
        "owner_user_id",
        "provider_user_id",
        "total_cost_tokens",
        "artist_earnings_total",
    ]
    call_entries = deduplicate_by_id(
        calls, "id", "created_at", *call_columns
    ).selectExpr(
        "id",
        "created_at",
        "stack(2, 'call_paid', owner_user_id, -bigint(total_cost_tokens),"
        f" 'call_earned', provider_user_id, bigint(artist_earnings_total)) {entry_aliases}",
    )
    deduplicated_tips = deduplicate_by_id(
        tips, "id", "created_at", "sender_user_id", "provider_id", "tip_amount_tokens"
    )
    tip_entries = skew_safe_join(
        deduplicated_tips, select_provider_accounts(providers), "provider_id"
    ).selectExpr(
        "id",
        "created_at",
        "stack(2, 'tip_sent', sender_user_id, -bigint(tip_amount_tokens),"
        f" 'tip_received', provider_user_id, bigint(tip_amount_tokens)) {entry_aliases}",
    )
    return (
        union_by_name(call_entries, tip_entries)
        .filter("user_id IS NOT NULL AND tokens != 0")
        .selectExpr(
            "entry_type",
            "id AS source_id",
            "user_id",
            "created_at AS entry_at",
            "tokens",
        )
    )


def token_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-user token ledger from calls and tips, with a running net total."""
    dataset = Dataset(spark, data_dir)
    entries = build_ledger_entries(
        dataset["audio_calls"], dataset["tips"], dataset["providers"]
    )
    order_columns = ["entry_at", "entry_type", "source_id"]
    return with_running_aggregates(
        entries, ["user_id"], order_columns, sums={"running_net": "tokens"}
    )
