"""Revenue breakdowns by market and VIP level, and attribution of tips to calls."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    rtrim,
    upper,
    when,
)

from callmetrics.functions.aggregates import sum_or_zero, sum_columns
from callmetrics.functions.clock import month_label, seconds_between
from callmetrics.functions.text import UNKNOWN, normalize_label, null_if_empty
from callmetrics.model.tables import ROOMS
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.ranking import quantile, with_cumulative_counts
from callmetrics.operators.running import as_of_join
from callmetrics.plans.facts import deduplicate_by_id, select_provider_accounts
from callmetrics.plans.reports.members import aggregate_member_spend
from callmetrics.sources import Dataset, Tables


def roll_up_revenue(calls: DataFrame, rooms: DataFrame, users: DataFrame) -> DataFrame:
    """Roll up calls, payers and tokens by month, room type and payer country.

    Missing dimension values are labeled ``unknown``. Subtotal rows use ``all`` for each
    rolled-up dimension.
    """
    measure_aliases = {
        "total_cost_tokens": "cost_tokens",
        "artist_earnings_total": "artist_tokens",
        "platform_earnings_total": "platform_tokens",
    }
    dimensions = ["month", "room_type", "country"]
    room_type = normalize_label("service_type", ROOMS.allowed_values("service_type"))
    room_types = rooms.select("id", room_type).toDF("room_id", "room_type")
    country = null_if_empty(upper(rtrim("country_code")))
    countries = users.select("id", country).toDF("owner_user_id", "country")

    month = month_label("start_time").alias("month")
    payer_totals = (
        skew_safe_join(
            deduplicate_by_id(
                calls, "id", month, "room_id", "owner_user_id", *measure_aliases
            ),
            room_types,
            "room_id",
        )
        .withColumnsRenamed(measure_aliases)
        .groupBy("month", "room_type", "owner_user_id")
        .agg(count("*").alias("calls"), *sum_columns(*measure_aliases.values()))
    )
    return (
        payer_totals.join(countries, "owner_user_id", "left")
        .fillna(UNKNOWN, dimensions)
        .rollup(*dimensions)
        .agg(
            sum_or_zero("calls").alias("calls"),
            count_distinct("owner_user_id").alias("payers"),
            *sum_columns(*measure_aliases.values()),
        )
        .fillna("all", dimensions)
    )


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call revenue and its split by month, room type and payer country, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return roll_up_revenue(dataset["audio_calls"], dataset["rooms"], dataset["users"])


def profile_vip_levels(tables: Tables) -> DataFrame:
    """Aggregate members, actual spend and balances by VIP level; quantiles include zero spend."""
    histogram = (
        aggregate_member_spend(tables)
        .groupBy("vip_level", expr("call_tokens + tip_tokens AS spend"))
        .agg(count("*").alias("members"), F.sum("token_balance").alias("balance"))
    )
    return (
        with_cumulative_counts(histogram, "vip_level", "spend", "members")
        .groupBy("vip_level")
        .agg(
            F.sum("members").alias("member_count"),
            expr("sum(IF(spend > 0, members, 0)) AS spenders"),
            expr("sum(spend * members) AS total_spend"),
            sum_or_zero("balance").alias("total_balance"),
            quantile("spend", Fraction(1, 2)).alias("median_spend"),
            quantile("spend", Fraction(9, 10)).alias("p90_spend"),
        )
    )


def vip_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend and token balances by VIP level, with the exact median and p90 spend."""
    return profile_vip_levels(Dataset(spark, data_dir))


def attribute_tips(
    tips: DataFrame, providers: DataFrame, calls: DataFrame
) -> DataFrame:
    """As-of join each tip to the latest call its sender had started with that provider.

    ``timing`` is ``during`` or ``after`` the matched call, or ``none`` if there is no match.
    """
    join_keys = ["owner_user_id", "provider_user_id"]
    deduplicated_tips = deduplicate_by_id(
        tips, "id", "provider_id", "created_at", expr("sender_user_id AS owner_user_id")
    )
    tips_with_calls = as_of_join(
        skew_safe_join(
            deduplicated_tips, select_provider_accounts(providers), "provider_id"
        ).drop("provider_id"),
        deduplicate_by_id(calls, "id", *join_keys, "start_time", "end_time"),
        join_keys,
        probe_order=("created_at", "id"),
        event_order=("start_time", "id"),
        name="latest",
    )
    timing = (
        when(isnull("latest"), "none")
        .when(expr("latest.end_time < created_at"), "after")
        .otherwise("during")
    )
    return tips_with_calls.select(
        col("id").alias("tip_id"),
        col("latest.id").alias("call_id"),
        timing.alias("timing"),
        seconds_between("latest.start_time", "created_at").alias("seconds_since_start"),
    )


def tip_call_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each tip to the sender's most recent call with that provider."""
    dataset = Dataset(spark, data_dir)
    return attribute_tips(dataset["tips"], dataset["providers"], dataset["audio_calls"])
