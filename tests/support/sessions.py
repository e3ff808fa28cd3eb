"""Helpers for creating Spark sessions with isolated configuration."""

from pyspark.sql import SparkSession

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with its own temp views and configuration."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
