"""Cluster members by their call, tip and message activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from callmetrics.operators.kmeans import fit_kmeans
from callmetrics.plans.reports.members import aggregate_member_spend
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize

FEATURE_COLUMNS = ["calls", "call_tokens", "tips", "tip_tokens", "messages"]


def build_member_features(tables: Tables) -> DataFrame:
    """Return each member's call and tip counts and spend, and message count (including deleted)."""
    message_counts = (
        tables["room_messages"]
        .groupBy("user_id")
        .agg(count_distinct("message_id").alias("messages"))
    )
    return (
        aggregate_member_spend(tables)
        .join(message_counts, "user_id", "left")
        .fillna(0, ["messages"])
        .select("user_id", *FEATURE_COLUMNS)
    )


def assign_segments(features: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means ``segment``, numbered from the least to the most active members.

    Features are log-transformed so that outlier spenders do not each get their own segment.
    """
    log_features = {
        f"log_{name}": expr(f"log1p(greatest({name}, 0))") for name in FEATURE_COLUMNS
    }
    scaled_df = materialize(features).withColumns(log_features)
    segment = fit_kmeans(scaled_df, list(log_features), num_segments)
    return scaled_df.select(*features.columns, segment.alias("segment"))


def segment_members(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Group members into segments with similar call, tip and message activity."""
    return assign_segments(build_member_features(Dataset(spark, data_dir)), segments)
