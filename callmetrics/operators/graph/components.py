"""Connected and strongly connected components.

Both algorithms iterate joins and aggregations until convergence, regardless of graph size. Labels
are chosen by minimum hash rather than minimum id, so no id ordering along a chain triggers
worst-case behaviour. xxhash64 is collision-free on 64-bit values, so there are no ties.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, lit, min_by, xxhash64

from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import Workspace, materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component`` (min id) and ``size``.

    Uses randomised contraction: each node merges into the minimum-hash node among itself and its
    neighbours, and the contracted graph is processed recursively. Each round is expected to remove
    a constant fraction of the nodes; see Bögeholz, Brand and Todor, "In-database connected
    component analysis" (2020).
    """
    with workspace(edges.sparkSession) as scratch:
        return _summarize_components(
            materialize(
                _compute_component_labels(scratch, scratch.store(edges), depth=0)
            )
        )


def _compute_component_labels(
    scratch: Workspace, edges: DataFrame, depth: int
) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component."""
    parents = scratch.store(
        edges.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, label)"
        )
        .groupBy("node")
        .agg(_min_by_hash("label", seed=depth))
    )
    src_labelled = skew_safe_join(edges, parents.toDF("src", "tail"), "src", "inner")
    contracted = scratch.store(
        skew_safe_join(src_labelled, parents.toDF("dst", "head"), "dst", "inner")
        .filter("tail != head")
        .selectExpr("least(tail, head) AS src", "greatest(tail, head) AS dst")
        .distinct(),
        replacing=edges,
    )
    if contracted.isEmpty():
        return parents
    final_labels = _compute_component_labels(scratch, contracted, depth + 1).toDF(
        "label", "final"
    )
    return skew_safe_join(parents, final_labels, "label").selectExpr(
        "node", "coalesce(final, label) AS label"
    )


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for strongly connected components with a cycle.

    A single node is included only if it has a self-loop. ``edges`` is read several times.

    Each node is labelled with its minimum-hash ancestor and descendant. If both labels name the
    same node, it belongs to that node's component. Nodes in any other component also share both
    labels, so the next round keeps only the edges between nodes with identical labels.
    """
    with workspace(edges.sparkSession) as scratch:
        member_dfs = [
            edges.filter("src = dst").selectExpr(
                "src AS node", "src AS alone", "NULL AS home"
            )
        ]
        remaining = edges.filter("src != dst").select("src", "dst")
        while (remaining := _trim_sources_and_sinks(scratch, remaining)) is not None:
            labels = _propagate_min_labels(scratch, remaining)
            non_root_members = labels.filter(
                "upstream = downstream AND upstream != node"
            )
            member_dfs.append(
                non_root_members.selectExpr(
                    "explode(array(node, home)) AS node", "home"
                )
            )
            label_cols = ["upstream", "downstream"]
            unresolved = labels.filter("upstream != downstream").select(
                "node", *label_cols
            )
            src_labelled = skew_safe_join(
                remaining, unresolved.toDF("src", *label_cols), "src", "inner"
            )
            same_label = skew_safe_join(
                src_labelled,
                unresolved.toDF("dst", *label_cols),
                ["dst", *label_cols],
                "left_semi",
            )
            remaining = _trim_acyclic_nodes(
                scratch,
                scratch.store(same_label.select("src", "dst"), replacing=remaining),
            )
        label = expr("coalesce(min(home), min(alone)) AS label")
        return _summarize_components(
            materialize(union_by_name(*member_dfs).groupBy("node").agg(label))
        )


def _trim_sources_and_sinks(scratch: Workspace, edges: DataFrame) -> DataFrame | None:
    """Drop the edges of nodes with zero in-degree or out-degree; return None if no edges remain.

    Repeats until a pass removes less than 20% of the edges. A long chain would lose only its
    endpoints in each pass, so it is left to ``_trim_acyclic_nodes``.
    """
    prev_count = float("inf")
    while True:
        interior_nodes = (
            edges.selectExpr("stack(2, src, 1, dst, 2) AS (node, end)")
            .groupBy("node")
            .agg(bit_or("end").alias("ends"))
            .filter("ends = 3")
            .select("node")
        )
        src_filtered = skew_safe_join(
            edges, interior_nodes.toDF("src"), "src", "left_semi"
        )
        edges = scratch.store(
            skew_safe_join(
                src_filtered, interior_nodes.toDF("dst"), "dst", "left_semi"
            ),
            edges,
        )
        edge_count = edges.count()
        if edge_count == 0 or edge_count > 0.8 * prev_count:
            return edges if edge_count else None
        prev_count = edge_count


def _trim_acyclic_nodes(scratch: Workspace, edges: DataFrame) -> DataFrame:
    """Drop nodes whose only forward path ends in a sink, or only backward path in a source.

    Pointer jumping doubles the distance covered in each pass. Once a pass resolves no nodes, the
    remaining paths all lead into cycles.
    """
    if edges.isEmpty():
        return edges
    neighbours_sql = (
        "stack(4, src, true, dst, dst, true, NULL, dst, false, src, src, false, NULL)"
    )
    dead_end_sql = "CASE WHEN count(next) = 0 THEN true WHEN min(next) != max(next) THEN false END AS dead"
    paths = scratch.store(
        edges.selectExpr(f"{neighbours_sql} AS (node, onwards, next)")
        .groupBy("node", "onwards")
        .agg(F.min("next").alias("next"), expr(dead_end_sql))
    )
    prev_count = float("inf")
    while (
        0
        < (unresolved_count := (unresolved := paths.filter("dead IS NULL")).count())
        < prev_count
    ):
        targets = paths.selectExpr("node AS next", "onwards", "next AS beyond", "dead")
        jumped = skew_safe_join(
            unresolved.drop("dead"), targets, ["next", "onwards"], "inner"
        )
        advanced = jumped.selectExpr("node", "onwards", "beyond AS next", "dead")
        paths = scratch.store(
            union_by_name(advanced, paths.dropna(subset="dead")), paths
        )
        prev_count = unresolved_count
    acyclic_nodes = paths.filter("dead").select("node")
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges, acyclic_nodes.toDF(endpoint), endpoint, "left_anti"
        )
    return scratch.store(edges)


def _propagate_min_labels(scratch: Workspace, edges: DataFrame) -> DataFrame:
    """Find each node's minimum-hash ``upstream`` and ``downstream`` node, including itself."""
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    labels = nodes.selectExpr(
        "node", "node AS upstream", "node AS downstream", "node AS home"
    )
    while True:
        labels = scratch.store(_spread(edges, labels), replacing=labels)
        if labels.filter("changed").isEmpty():
            return labels


def _spread(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Run one round of label propagation along every edge and two kinds of shortcut.

    First, a node adopts its label's label (pointer jumping), which doubles the distance covered on
    a one-way path. Second, once both labels of a node have named the same node, its ``home``, the
    two are mutually reachable, so it sends later updates directly there, shortening two-way paths.
    """
    route_cols = "(giver, node, gives_upstream, gives_downstream)"
    edge_routes_sql = (
        f"stack(2, src, dst, true, false, dst, src, false, true) AS {route_cols}"
    )
    shortcuts_sql = (
        "stack(3, upstream, node, true, false, downstream, node, false, true,"
        f" node, home, true, true) AS {route_cols}"
    )
    routes = edges.selectExpr(edge_routes_sql).union(
        labels.selectExpr(shortcuts_sql).filter("giver != node")
    )
    senders = labels.selectExpr("node AS giver", "upstream", "downstream")
    messages = skew_safe_join(routes, senders, "giver", "inner").selectExpr(
        "node",
        "IF(gives_upstream, upstream, node) AS upstream",
        "IF(gives_downstream, downstream, node) AS downstream",
    )
    current_labels = labels.selectExpr(
        "node",
        "upstream",
        "downstream",
        "home",
        "upstream AS was_up",
        "downstream AS was_down",
    )
    return (
        union_by_name(current_labels, messages)
        .groupBy("node")
        .agg(
            _min_by_hash("upstream"),
            _min_by_hash("downstream"),
            *(F.min(name).alias(name) for name in ("home", "was_up", "was_down")),
        )
        .selectExpr(
            "node",
            "upstream",
            "downstream",
            "IF(was_up = was_down, was_up, home) AS home",
            "upstream != was_up OR downstream != was_down AS changed",
        )
    )


def _min_by_hash(column: str, seed: int = 0) -> Column:
    return min_by(column, xxhash64(lit(seed), column)).alias(column)


def _summarize_components(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` with its ``component`` (minimum node id) and ``size`` (node count)."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_safe_join(labels, components, "label", "inner").drop("label")
