"""Multi-source shortest paths using breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import Snapshots, new_folder

_LEVELS_PER_PRUNING = 4


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the lowest source id. ``edges`` are undirected and ``sources`` must be unique on
    ``node``. The search runs until the frontier is empty. A node's neighbours lie in the previous,
    same or next level, so each step checks only the last two levels rather than all visited nodes.
    Edges of fully expanded nodes are pruned every few levels to keep scans small in deep searches.
    """
    spark = edges.sparkSession
    edge_snapshots = Snapshots(spark)
    edges = edge_snapshots.save(
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS low", "greatest(src, dst) AS high")
        .distinct()
    )
    levels_dir = new_folder(spark)
    schema = "node bigint, source bigint"

    def write_level(level: DataFrame, hops: int) -> DataFrame:
        level.write.parquet(f"{levels_dir}/hops={hops}")
        return spark.read.schema(schema).parquet(f"{levels_dir}/hops={hops}")

    levels = [write_level(sources.selectExpr("node", "node AS source"), 0)]
    while not levels[-1].isEmpty():
        if len(levels) % _LEVELS_PER_PRUNING == 0:
            expanded = union_by_name(*levels[-_LEVELS_PER_PRUNING - 1 : -1]).select(
                "node"
            )
            pruned_edges = skew_safe_join(
                edges, expanded.toDF("low"), "low", "left_anti"
            )
            edges = edge_snapshots.save(
                skew_safe_join(pruned_edges, expanded.toDF("high"), "high", "left_anti")
            )
        directed_edges = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        reached = skew_safe_join(directed_edges, levels[-1], "node", "inner")
        visited = union_by_name(*levels[-2:]).selectExpr("node", "true AS visited")
        frontier = (
            union_by_name(reached.selectExpr("neighbour AS node", "source"), visited)
            .groupBy("node")
            .agg(F.min("source").alias("source"), count("visited").alias("visits"))
            .filter("visits = 0")
        )
        levels.append(write_level(frontier.drop("visits"), len(levels)))
    return spark.read.schema(f"{schema}, hops int").parquet(levels_dir)
