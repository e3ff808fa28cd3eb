"""Impact of pricing and payout formulas on reported provider earnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from callmetrics.functions.aggregates import sum_or_zero
from callmetrics.functions.billing import (
    MONEY_TYPE,
    deduct_provider_fee,
    flat_fee_payout,
    gross_tokens,
)
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.ranking import with_global_ranks
from callmetrics.plans.reports.providers import (
    grand_total,
    join_provider_names,
    with_revenue_totals,
)
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize


def measure_overstatement(tables: Tables) -> DataFrame:
    """Return each provider's legacy and correct totals, their difference, and the rank by each."""
    providers = join_provider_names(tables["providers"], tables["users"])
    reported_total = grand_total(fanout=True)
    true_total = grand_total(fanout=False)
    totals = with_revenue_totals(
        providers, tables["audio_call_providers"], tables["tips"]
    ).select(
        "provider_id",
        reported_total.cast(MONEY_TYPE).alias("reported_total"),
        true_total.cast(MONEY_TYPE).alias("true_total"),
        (reported_total - true_total).cast(MONEY_TYPE).alias("overstated"),
    )
    return with_global_ranks(
        materialize(totals),
        {"reported_rank": "reported_total", "true_rank": "true_total"},
    )


def fanout_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how join fan-out in the legacy report inflates provider earnings and shifts ranks."""
    return measure_overstatement(Dataset(spark, data_dir))


def _join_legs_to_provider_column(
    legs: DataFrame, providers: DataFrame, column: str
) -> DataFrame:
    """Join distinct priced legs to the provider's ``column``, dropping legs where it is null."""
    provider_values = providers.filter(f"{column} IS NOT NULL").selectExpr(
        "id AS provider_id", column
    )
    return skew_safe_join(
        legs.filter("price_tokens IS NOT NULL").distinct(),
        provider_values,
        "provider_id",
        "inner",
    )


def compare_payout_formulas(legs: DataFrame, providers: DataFrame) -> DataFrame:
    """Sum each provider's payout under the flat fee and under the provider-specific fee."""
    fee_payout = deduct_provider_fee(col("gross_tokens"))
    return (
        _join_legs_to_provider_column(
            legs.filter("duration_seconds IS NOT NULL"),
            providers,
            "platform_fee_percentage",
        )
        .withColumns({"flat_payout": flat_fee_payout(), "gross_tokens": gross_tokens()})
        .groupBy("provider_id", "platform_fee_percentage")
        .agg(
            count("*").alias("legs"),
            count_if(col("flat_payout") != fee_payout).alias("differing_legs"),
            F.sum("flat_payout").alias("flat_payout"),
            F.sum("gross_tokens").alias("gross_tokens"),
        )
        .select(
            "provider_id",
            "legs",
            "differing_legs",
            "flat_payout",
            fee_payout.cast(MONEY_TYPE).alias("fee_payout"),
            (col("flat_payout") - fee_payout).cast(MONEY_TYPE).alias("gap"),
        )
    )


def earnings_formula_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's payout under the flat 20% fee and under their own fee."""
    dataset = Dataset(spark, data_dir)
    return compare_payout_formulas(
        dataset["audio_call_providers"], dataset["providers"]
    )


def compare_with_list_price(legs: DataFrame, providers: DataFrame) -> DataFrame:
    """Count each provider's legs below, at and above list price, and sum billed and list tokens."""
    return (
        _join_legs_to_provider_column(legs, providers, "price")
        .groupBy("provider_id", col("price").alias("list_price"))
        .agg(
            expr("count_if(price_tokens < price) AS legs_below"),
            expr("count_if(price_tokens = price) AS legs_at"),
            expr("count_if(price_tokens > price) AS legs_above"),
            sum_or_zero(gross_tokens()).alias("billed_tokens"),
            sum_or_zero(gross_tokens("price")).alias("list_tokens"),
        )
    )


def list_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and by how many tokens, each provider bills below or above list price."""
    dataset = Dataset(spark, data_dir)
    return compare_with_list_price(
        dataset["audio_call_providers"], dataset["providers"]
    )
