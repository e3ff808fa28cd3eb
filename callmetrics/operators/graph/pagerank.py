"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from callmetrics.functions.aggregates import coalesce_zero
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import materialize

# Iterations in one query plan reuse the edge shuffle, but longer plans increase planning time.
_ITERATIONS_PER_PLAN = 4


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``node`` after exactly ``iterations`` steps from uniform scores.

    ``edges`` must have a positive ``weight``; parallel edges are summed. A node distributes its
    score in proportion to the edge weights, and a dangling node distributes it over all nodes.

    In each iteration, a node's score is a base score common to all nodes plus the contributions
    it has received from earlier base scores. It is therefore enough to propagate a unit score from
    every node and weight the amount arriving after k hops by the base score of k iterations
    earlier. After the first hop, only edges from nodes with incoming edges are needed, and there
    are few of those in a marketplace with many buyers and few sellers.
    """
    weights = materialize(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(
        weights.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            expr("bool_or(weight IS NULL) AS receives"),
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0 or iterations == 0:
        return nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))

    # Collapse edges from nodes with zero in-degree into one edge per destination, with a null src.
    transitions = materialize(
        skew_safe_join(weights, nodes.withColumnRenamed("node", "src"), "src")
        .groupBy(expr("IF(receives, src, NULL) AS src"), col("dst").alias("node"))
        .agg((expr("sum(weight / outgoing)") * damping).alias("share"))
    )
    contributions = _propagate_unit_scores(transitions, iterations)

    # Scores always sum to 1, so each iteration's base score is the mass not received via edges.
    mass_by_hops = dict(contributions.groupBy("hops").sum("amount").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        received_mass = sum(
            base * mass_by_hops.get(hops, 0)
            for hops, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - received_mass) / num_nodes)

    received_scores = contributions.groupBy("node").agg(
        F.sum(col("amount") * lit(base_scores)[col("hops")]).alias("gain")
    )
    return nodes.join(received_scores, "node", "left").select(
        "node", (coalesce_zero("gain") + base_scores[0]).alias("score")
    )


def _propagate_unit_scores(transitions: DataFrame, max_hops: int) -> DataFrame:
    """Return the ``amount`` per ``node`` and ``hops`` (1 to ``max_hops``), starting all at 1."""
    checkpoints = []
    # Spark pushes this filter down from each join into the previous iteration. Applying it up
    # front gives that iteration's materialized copy the same plan, so it is computed only once.
    transitions = transitions.filter("node IS NOT NULL AND ~node IS NOT NULL")
    messages = transitions.selectExpr("node", "share AS amount")
    pending: list[DataFrame] = []
    for hops in range(1, max_hops + 1):
        received = messages.groupBy("node").agg(F.sum("amount").alias("amount"))
        pending.append(received.withColumn("hops", lit(hops)))
        if len(pending) == _ITERATIONS_PER_PLAN or hops == max_hops:
            checkpoints.append(materialize(union_by_name(*pending)))
            received = checkpoints[-1].filter(f"hops = {hops}")
            pending = []
        senders = received.selectExpr("node AS src", "amount")
        messages = skew_safe_join(transitions, senders, "src", "inner").selectExpr(
            "node", "share * amount AS amount"
        )
    return union_by_name(*checkpoints)
