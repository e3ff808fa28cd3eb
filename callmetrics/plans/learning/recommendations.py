"""Recommend providers that a user has not interacted with yet.

Users tend to stick to a few service types and to choose popular providers within each. The
probability that a user's next provider is ``p`` is modeled as proportional to the score

    user's interactions in p's type * p's share of that type's interactions + w * p's overall share

where ``w`` weights overall popularity, which acts as a prior for users with a short history. The
ranking within a service type is the same for every user, as is the ranking across all types a user
has not tried. A user's best candidates are therefore at the top of a few shared popularity rankings
(the ``chart`` column). Reading each ranking just deep enough to skip the providers they already
know gives the exact top N without scoring every user-provider pair.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    negative,
    struct,
)

from callmetrics.functions.text import normalize_text
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.ranking import top_n_per_group
from callmetrics.operators.running import with_row_number
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.plans.learning.cutoff import DEFAULT_CUTOFF, created_before
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize

# Overall popularity carries the same weight as this many providers in a user's own history.
_OVERALL_RANKING_WEIGHT = 1

# Name of the ranking of all providers. The other rankings are named by prefixed service type.
_OVERALL_RANKING = "overall"

# Rankings are paginated so that a user with a very long history is spread across many tasks.
_PAGE_SIZE = 16


def build_interactions(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return distinct ``user_id``, ``provider_id`` pairs with a call or tip before ``cutoff``.

    Unknown providers are dropped. ``chart`` names the ranking for the provider's service type.
    """
    calls = deduplicate_by_id(
        tables["audio_calls"].filter(created_before(cutoff)), "id", "owner_user_id"
    )
    legs = tables["audio_call_providers"].selectExpr(
        "audio_call_id AS id", "provider_id"
    )
    tips = tables["tips"].filter(created_before(cutoff))
    pairs = union_by_name(
        skew_safe_join(legs, calls, "id", "inner").selectExpr(
            "owner_user_id AS user_id", "provider_id"
        ),
        tips.selectExpr("sender_user_id AS user_id", "provider_id"),
    )
    ranking_name = concat_ws(" ", lit("service"), normalize_text("service_type"))
    service_types = (
        tables["providers"].select("id", ranking_name).toDF("provider_id", "chart")
    )
    return skew_safe_join(
        pairs.filter("user_id IS NOT NULL").distinct(),
        service_types,
        "provider_id",
        "inner",
    )


def _explode_with_overall_ranking(df: DataFrame) -> DataFrame:
    return df.withColumn("chart", explode(array("chart", lit(_OVERALL_RANKING))))


def _build_ranking_pages(
    interactions: DataFrame, user_counts: DataFrame, limit: int
) -> DataFrame:
    """Return one row per ``chart`` and ``page`` that some user needs, with its ``entries``."""
    popularity = interactions.groupBy("chart", "provider_id").agg(
        count("*").alias("audience")
    )
    entries = _explode_with_overall_ranking(popularity).withColumn(
        "obscurity", negative("audience")
    )
    ranked = with_row_number(
        entries, ["chart"], ["obscurity", "provider_id"], "position"
    )
    ranking_stats = user_counts.groupBy("chart").agg(
        F.sum("known").alias("chart_audience"), F.max("known").alias("most_known")
    )
    return (
        skew_safe_join(ranked, ranking_stats, "chart", "inner")
        .filter(f"position <= most_known + {limit}")
        .groupBy(
            "chart", "chart_audience", expr(f"(position - 1) div {_PAGE_SIZE} AS page")
        )
        .agg(
            collect_list(struct("position", "provider_id", "audience")).alias("entries")
        )
    )


def recommend(tables: Tables, cutoff: datetime, limit: int) -> DataFrame:
    """Return the top ``limit`` new providers for each user with interaction history.

    Only providers that other users have interacted with are candidates.
    """
    interactions = materialize(build_interactions(tables, cutoff))
    total_interactions = max(interactions.count(), 1)
    user_counts = (
        _explode_with_overall_ranking(interactions)
        .groupBy("user_id", "chart")
        .agg(count("*").alias("known"))
    )
    pages = materialize(_build_ranking_pages(interactions, user_counts, limit))
    user_pages = user_counts.withColumn(
        "page", expr(f"explode(sequence(0L, (known + {limit - 1}) div {_PAGE_SIZE}))")
    )
    affinity_sql = (
        f"IF(chart = '{_OVERALL_RANKING}', 0, known * audience / chart_audience)"
    )
    candidates = (
        skew_safe_join(user_pages, pages, ["chart", "page"])
        .select("*", inline("entries"))
        .filter(f"position <= known + {limit}")
        .selectExpr(
            "user_id",
            "provider_id",
            f"{affinity_sql} + {_OVERALL_RANKING_WEIGHT} * audience / {total_interactions} AS score",
        )
    )
    unseen_candidates = (
        union_by_name(
            candidates, interactions.selectExpr("user_id", "provider_id", "true AS met")
        )
        .groupBy("user_id", "provider_id")
        .agg(F.max("score").alias("score"), count("met").alias("meetings"))
        .filter("meetings = 0")
    )
    recommendations = top_n_per_group(
        unseen_candidates, "user_id", [desc("score"), "provider_id"], limit
    )
    return recommendations.select("user_id", "place", "provider_id", "score")


def recommend_providers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    limit: int = 10,
) -> DataFrame:
    """Recommend new providers to each paying user, based on earlier calls and tips."""
    return recommend(Dataset(spark, data_dir), cutoff, limit)
