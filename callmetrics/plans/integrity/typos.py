"""Fuzzy matching to find near-duplicate values that pass unique constraints because of typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from callmetrics.functions.text import normalize_text, null_if_empty
from callmetrics.model import TABLES
from callmetrics.operators.edit_distance import find_pairs_within_distance
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.graph.components import connected_components
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.scratch import materialize

_TEXT_COLUMNS = ["scope", "id", "value"]


def extract_unique_key_texts(tables: Tables) -> DataFrame:
    """Return each string unique key's row ``id`` and normalized ``value``, with its table as ``scope``."""
    return union_by_name(
        *(
            tables[name]
            .select(lit(name), "id", null_if_empty(normalize_text(column)))
            .toDF(*_TEXT_COLUMNS)
            for name, table in TABLES.items()
            for key in table.unique_keys
            for column in key.columns
            if table.types[column] == "string"
        )
    ).dropna()


def cluster_by_edit_distance(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each row within ``max_edits`` of another, with its cluster and nearest neighbor.

    Identical values are collapsed into one node before pairing, so exact duplicates add no
    comparisons.
    """
    value_keys = ["scope", "value"]
    distinct_values = materialize(
        texts.groupBy(*value_keys)
        .agg(F.min("id").alias("first_id"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = find_pairs_within_distance(distinct_values, max_edits)
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)", "distance"
    )
    nearest_neighbors = (
        skew_safe_join(
            bidirectional_edges,
            distinct_values.selectExpr("node AS other", "first_id"),
            "other",
            "inner",
        )
        .groupBy("node")
        .agg(F.min(struct("distance", "first_id")).alias("nearest"))
    )
    nodes = materialize(
        distinct_values.join(nearest_neighbors, "node", "left")
        .filter("rows > 1 OR nearest IS NOT NULL")
        .join(connected_components(edges.drop("distance")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("rows").alias("group_size")
    )

    matched_rows = skew_safe_join(texts, nodes, value_keys, "inner")
    second_lowest_ids = (
        matched_rows.filter("id != first_id")
        .groupBy("node")
        .agg(F.min("id").alias("second_id"))
    )
    return skew_safe_join(
        skew_safe_join(matched_rows, second_lowest_ids, "node"),
        clusters,
        "component",
        "inner",
    ).selectExpr(
        "scope",
        "id",
        "group_id",
        "group_size",
        "IF(id = first_id, coalesce(second_id, nearest.first_id), first_id) AS nearest_id",
        "IF(rows > 1, 0, nearest.distance) AS distance",
    )


def mistyped_unique_values(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Cluster emails, and each catalog's tag names, that are within a small edit distance.

    Case and trailing spaces are ignored, and empty values are skipped. Each cluster is a connected
    component of matching rows, identified by its lowest id. Nearest-neighbor ties are broken by
    the lowest id.
    """
    clusters = cluster_by_edit_distance(
        extract_unique_key_texts(Dataset(spark, data_dir)), max_edits
    )
    return clusters.withColumnRenamed("scope", "table_name")
