"""Provider earnings, directory and ranking reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from callmetrics.functions.aggregates import coalesce_zero, sum_or_zero
from callmetrics.functions.billing import (
    MONEY_TYPE,
    deduct_provider_fee,
    gross_tokens,
    to_whole_minutes,
    widen_to_decimal,
)
from callmetrics.operators.ranking import top_n_per_group
from callmetrics.plans.facts import (
    deduplicate_by_id,
    get_provider_tags,
    select_user_names,
)
from callmetrics.plans.reports.fanout import fanout_factor
from callmetrics.sources import Dataset, Tables


def aggregate_leg_totals(legs: DataFrame) -> DataFrame:
    """Aggregate ``legs``, distinct ``calls``, billed ``seconds`` and ``gross_tokens`` per provider."""
    return (
        legs.distinct()
        .groupBy("provider_id")
        .agg(
            count("*").alias("legs"),
            count_distinct("audio_call_id").alias("calls"),
            sum_or_zero("duration_seconds").alias("seconds"),
            sum_or_zero(gross_tokens()).alias("gross_tokens"),
        )
    )


def aggregate_tip_totals(tips: DataFrame, group_col: str) -> DataFrame:
    """Count distinct ``tips`` and sum their ``tip_tokens`` per provider or sender."""
    return (
        deduplicate_by_id(tips, "id", group_col, "tip_amount_tokens")
        .groupBy(group_col)
        .agg(
            count("*").alias("tips"),
            sum_or_zero("tip_amount_tokens").alias("tip_tokens"),
        )
    )


def with_revenue_totals(
    providers: DataFrame, legs: DataFrame, tips: DataFrame
) -> DataFrame:
    """Add leg and tip totals (0 if none) to providers, keyed by ``provider_id``."""
    return (
        providers.withColumnRenamed("id", "provider_id")
        .join(aggregate_leg_totals(legs), "provider_id", "left")
        .join(aggregate_tip_totals(tips, "provider_id"), "provider_id", "left")
        .fillna(0, ["legs", "calls", "seconds", "gross_tokens", "tips", "tip_tokens"])
    )


def join_provider_names(providers: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's name as ``provider_name``, dropping providers with no matching user."""
    return providers.join(
        select_user_names(users, "user_id", "provider_name"), "user_id"
    )


def call_earnings(*, fanout: bool) -> Column:
    """Compute net call earnings from the output of ``with_revenue_totals``."""
    return coalesce_zero(
        deduct_provider_fee(
            widen_to_decimal("gross_tokens") * fanout_factor("tips", fanout)
        )
    )


def grand_total(*, fanout: bool) -> Column:
    """Compute net call earnings plus fee-free tips from the output of ``with_revenue_totals``."""
    return call_earnings(fanout=fanout) + widen_to_decimal(
        "tip_tokens"
    ) * fanout_factor("legs", fanout)


def earnings_columns(*, fanout: bool) -> list[Column]:
    """Compute the earnings report's five metrics from the output of ``with_revenue_totals``."""
    return [
        col("calls").alias("total_calls"),
        to_whole_minutes(
            widen_to_decimal("seconds") * fanout_factor("tips", fanout)
        ).alias("total_call_minutes"),
        call_earnings(fanout=fanout).cast(MONEY_TYPE).alias("total_call_earnings"),
        (col("tip_tokens") * fanout_factor("legs", fanout)).alias(
            "total_tips_received"
        ),
        grand_total(fanout=fanout).cast(MONEY_TYPE).alias("grand_total_earnings"),
    ]


def earnings_report(tables: Tables, *, fanout: bool) -> DataFrame:
    """Return calls, minutes, net call earnings and tips for each provider with a matching user.

    All legs and tips are included, regardless of validity, call status or account status.
    ``fanout`` has no default, so callers cannot get the inflated metrics by accident.
    """
    providers = join_provider_names(tables["providers"], tables["users"])
    return with_revenue_totals(
        providers, tables["audio_call_providers"], tables["tips"]
    ).select(
        "provider_id",
        "provider_name",
        "service_type",
        "rating",
        *earnings_columns(fanout=fanout)
    )


def provider_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earnings per provider, highest first, with legacy double counting of legs and tips."""
    report = earnings_report(Dataset(spark, data_dir), fanout=True)
    return report.orderBy(desc("grand_total_earnings"), "provider_id")


def provider_earnings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earnings per provider, highest first, counting each leg and tip once."""
    report = earnings_report(Dataset(spark, data_dir), fanout=False)
    return report.orderBy(desc("grand_total_earnings"), "provider_id")


def list_providers(tables: Tables) -> DataFrame:
    """Return each provider's public profile with their active, named tags in catalog order.

    Tags are unique per provider, so each tag list is bounded by the size of the catalog.
    """
    tags = (
        get_provider_tags(
            tables["provider_tag_assignments"], tables["provider_tag_catalog"]
        )
        .filter("is_active AND name IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            count("*").alias("tag_count"),
            expr(
                "listagg(name, ', ') WITHIN GROUP (ORDER BY sort_order NULLS LAST, tag_id) AS tags"
            ),
        )
    )
    return (
        join_provider_names(tables["providers"], tables["users"])
        .withColumnRenamed("id", "provider_id")
        .join(tags, "provider_id", "left")
        .select(
            "provider_id",
            "provider_name",
            "display_name",
            "service_type",
            "price",
            "rating",
            "is_available",
            coalesce_zero("tag_count").alias("tag_count"),
            "tags",
        )
    )


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing directory of providers with their profiles and active tags."""
    return list_providers(Dataset(spark, data_dir))


def rank_providers_by_tag(tables: Tables, limit: int) -> DataFrame:
    """Return the top ``limit`` providers per tag by corrected earnings; the lowest id wins ties."""
    earnings = with_revenue_totals(
        tables["providers"], tables["audio_call_providers"], tables["tips"]
    ).select(
        "provider_id", grand_total(fanout=False).cast(MONEY_TYPE).alias("earnings")
    )
    tags = get_provider_tags(
        tables["provider_tag_assignments"], tables["provider_tag_catalog"]
    )
    top_providers = top_n_per_group(
        tags.join(earnings, "provider_id"),
        "tag_id",
        [desc("earnings"), "provider_id"],
        limit,
    )
    return top_providers.selectExpr(
        "tag_id", "place", "name AS tag_name", "provider_id", "earnings"
    )


def top_providers_by_tag(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the highest-earning providers for each provider tag."""
    return rank_providers_by_tag(Dataset(spark, data_dir), limit)
