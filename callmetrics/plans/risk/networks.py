"""User graph analyses based on shared contact details, interactions and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rtrim

from callmetrics.functions.billing import is_valid_tip_amount
from callmetrics.functions.text import normalize_text, matches_any
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.graph.components import (
    connected_components,
    cyclic_components,
)
from callmetrics.operators.graph.pagerank import pagerank
from callmetrics.operators.graph.paths import find_nearest_sources
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import deduplicate_by_id, select_provider_accounts
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize


def build_tip_edges(tips: DataFrame, providers: DataFrame) -> DataFrame:
    """Build one sender-to-provider-user edge per deduplicated tip, dropping null endpoints."""
    unique_tips = deduplicate_by_id(
        tips, "id", "sender_user_id", "provider_id", "tip_amount_tokens"
    )
    return (
        skew_safe_join(
            unique_tips, select_provider_accounts(providers), "provider_id", "inner"
        )
        .select("sender_user_id", "provider_user_id", "tip_amount_tokens")
        .toDF("src", "dst", "weight")
        .filter("src IS NOT NULL AND dst IS NOT NULL")
    )


def build_payment_edges(tables: Tables) -> DataFrame:
    """Build one payer-to-payee edge per deduplicated call or tip, excluding self-loops."""
    calls = deduplicate_by_id(
        tables["audio_calls"],
        "id",
        "owner_user_id",
        "provider_user_id",
        "total_cost_tokens",
    )
    tip_edges = build_tip_edges(tables["tips"], tables["providers"])
    return union_by_name(calls.drop("id").toDF(*tip_edges.columns), tip_edges).filter(
        "src != dst"
    )


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Return the cluster id and size for each user who shares an email or phone with another.

    Users with the same contact are linked to the minimum user id rather than pairwise, so a
    placeholder value shared by millions produces only one edge per user.
    """
    contacts = (
        users.select(
            "id", normalize_text("email").alias("email"), rtrim("phone").alias("phone")
        )
        .unpivot("id", ["email", "phone"], "kind", "contact")
        .filter("contact != ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("id").alias("lowest"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_safe_join(
        contacts, shared_contacts, ["kind", "contact"], "inner"
    ).filter("id != lowest")
    return connected_components(
        edges.selectExpr("id AS src", "lowest AS dst")
    ).selectExpr("node AS user_id", "component AS cluster_id", "size AS cluster_size")


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked directly or transitively by a shared email or phone."""
    return cluster_accounts(Dataset(spark, data_dir)["users"])


def find_tip_rings(tips: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each user in a cycle of valid tips, with the tokens they sent within their ring."""
    edges = materialize(
        build_tip_edges(tips.filter(is_valid_tip_amount()), providers)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("tokens"))
    )
    rings = cyclic_components(edges)
    outgoing_edges = skew_safe_join(
        edges, rings.withColumnRenamed("node", "src"), "src", "inner"
    )
    receivers = rings.selectExpr("node AS dst", "component")
    return (
        skew_safe_join(outgoing_edges, receivers, ["dst", "component"], "left_semi")
        .groupBy("src", "component", "size")
        .agg(F.sum("tokens"))
        .toDF("user_id", "ring_id", "ring_size", "tokens_sent_inside")
    )


def tip_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users whose tips form a cycle, including users who tip themselves."""
    dataset = Dataset(spark, data_dir)
    return find_tip_rings(dataset["tips"], dataset["providers"])


def payment_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score users by weighted PageRank on the payment graph to identify central providers."""
    payment_edges = build_payment_edges(Dataset(spark, data_dir)).filter("weight > 0")
    return pagerank(payment_edges, iterations, damping).toDF("user_id", "score")


def compute_distance_to_suspended(tables: Tables) -> DataFrame:
    """Return the nearest suspended user and hop count for users linked to one by calls or tips."""
    users = tables["users"].selectExpr("id AS node", "status")
    edges = build_payment_edges(tables).select("src", "dst").distinct()
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges, users.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        )
    suspended_users = users.filter(matches_any("status", "suspended"))
    return find_nearest_sources(edges, suspended_users).selectExpr(
        "node AS user_id", "hops", "source AS nearest_suspended_id"
    )


def suspended_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of call or tip hops from each account to the nearest suspended one."""
    return compute_distance_to_suspended(Dataset(spark, data_dir))
