"""First-come, first-served conflict resolution for claimants that each need several keys at once."""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.scratch import Snapshots, Workspace, workspace

# Target number of claims per task in a sweep. The sweep skips any claimant with more than this.
_CLAIMS_PER_SEGMENT = 200_000


def find_losing_claimants(claims_df: DataFrame) -> DataFrame:
    """Return each losing ``queue`` and ``claimant`` when queues are processed in ascending order.

    ``claims_df`` has distinct rows of ``queue``, ``claimant`` and ``key``. A claimant acquires all
    its keys, or loses and acquires none if an earlier winner in its queue holds one of them.

    Only contested keys are considered. Each pass accepts the claimants that come first for all
    their keys and rejects those that conflict with them, until none are pending; see Blelloch,
    Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on
    Average" (2012). Any number of conflicts on one key resolve in a single pass. Chains, where each
    claimant depends on the previous one, are resolved by pointer jumping in a logarithmic number
    of passes. Claimants with several predecessors are processed sequentially, in segments of
    bounded size.
    """
    snapshots = Snapshots(claims_df.sparkSession)
    contested_df = claims_df.groupBy("queue", "key").count().filter("count > 1")
    state_df = snapshots.save(
        skew_safe_join(
            claims_df, contested_df, ["queue", "key"], "left_semi"
        ).withColumn("lost", lit(False))
    )
    with workspace(claims_df.sparkSession) as work:
        chain_step, sweep_step = (
            partial(step, work)
            for step in (_mark_losers_by_chain, _mark_losers_by_sweep)
        )
        for step in cycle([_after_one_pass, chain_step, _after_one_pass, sweep_step]):
            if (waiting := state_df.filter("NOT lost")).isEmpty():
                break
            state_df = snapshots.save(
                union_by_name(step(waiting), state_df.filter("lost"))
            )
    return state_df.select("queue", "claimant").distinct()


def _after_one_pass(waiting: DataFrame) -> DataFrame:
    """Drop this pass's winners and mark claimants ``lost`` if a winner took one of their keys."""
    claimant_cols = ["queue", "claimant"]
    heads_df = waiting.groupBy("queue", "key").agg(F.min("claimant").alias("head"))
    non_head_df = skew_safe_join(waiting, heads_df, ["queue", "key"], "inner").filter(
        "claimant != head"
    )
    blocked_df = non_head_df.select(*claimant_cols).distinct()
    losers_df = skew_safe_join(
        non_head_df, blocked_df.toDF("queue", "head"), ["queue", "head"], "left_anti"
    )
    outcomes_df = (
        union_by_name(
            blocked_df.selectExpr("*", "false AS lost"),
            losers_df.selectExpr(*claimant_cols, "true AS lost"),
        )
        .groupBy(*claimant_cols)
        .agg(bool_or("lost").alias("lost"))
    )
    return skew_safe_join(waiting.drop("lost"), outcomes_df, claimant_cols, "inner")


def _mark_losers_by_chain(work: Workspace, waiting: DataFrame) -> DataFrame:
    """Mark claimants ``lost`` if they are an odd number of links behind a guaranteed winner.

    A claimant with a single conflicting predecessor (``ahead``) wins if and only if that
    predecessor loses. Each pointer-jumping pass doubles the distance covered, until it reaches the
    root of the chain. The root is guaranteed to win (``sure``) if it has no predecessor, and is
    undecided if it has several.
    """
    claimant_cols = ["queue", "claimant"]
    key_cols = ["queue", "key"]
    heads_df = waiting.groupBy(*key_cols).agg(F.min("claimant").alias("head"))
    with_head_df = skew_safe_join(waiting, heads_df, key_cols, "inner")
    non_head_df = with_head_df.filter("claimant != head")
    runners_up_df = non_head_df.groupBy(*key_cols).agg(
        F.min("claimant").alias("second")
    )
    predecessor_sql = "nullif(head, claimant)"
    has_multiple_sql = f"bool_or(claimant > second) OR min({predecessor_sql}) != max({predecessor_sql})"
    root_wins_sql = f"CASE WHEN count({predecessor_sql}) = 0 THEN true WHEN {has_multiple_sql} THEN false END AS sure"
    links_df = work.store(
        skew_safe_join(with_head_df, runners_up_df, key_cols)
        .groupBy(*claimant_cols)
        .agg(expr(f"min({predecessor_sql}) AS ahead"), expr(root_wins_sql))
        .selectExpr("*", "sure IS NULL AS odd")
    )
    while not (unresolved_df := links_df.filter("sure IS NULL")).isEmpty():
        targets_df = links_df.selectExpr(
            "queue", "claimant AS ahead", "struct(ahead, sure, odd) AS its"
        )
        advanced_df = skew_safe_join(
            unresolved_df, targets_df, ["queue", "ahead"], "inner"
        ).selectExpr(*claimant_cols, "its.ahead", "its.sure", "odd != its.odd AS odd")
        links_df = work.store(
            union_by_name(advanced_df, links_df.filter("sure IS NOT NULL")),
            replacing=links_df,
        )
    outcomes_df = links_df.selectExpr(*claimant_cols, "sure AND odd AS lost")
    return skew_safe_join(waiting.drop("lost"), outcomes_df, claimant_cols, "inner")


def _mark_losers_by_sweep(work: Workspace, waiting: DataFrame) -> DataFrame:
    """Mark claimants ``lost`` where a sequential scan of their queue segment proves they lose.

    Segments are processed in parallel. A key is undecided if an earlier claimant in another segment
    claims it, and so is every key of a claimant that needs an undecided key. Segment boundaries
    affect how many claimants this pass resolves, but never their outcome.
    """
    claimant_cols = ["queue", "claimant"]
    key_cols = ["queue", "key"]
    with_count_df = skew_safe_join(
        waiting, waiting.groupBy(*claimant_cols).count(), claimant_cols, "inner"
    )
    is_oversized = col("count") > _CLAIMS_PER_SEGMENT
    heads_df = with_count_df.groupBy(*key_cols).agg(
        F.min("claimant").alias("head"),
        F.min(when(is_oversized, col("claimant"))).alias("huge"),
    )
    claims_df = work.store(
        skew_safe_join(
            with_count_df.filter(~is_oversized), heads_df, key_cols, "inner"
        ).selectExpr(
            *claimant_cols,
            "key",
            "claimant = head AS is_head",
            "(huge < claimant) IS TRUE AS behind_huge",
        )
    )

    def find_segment_losers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        segment = pa.Table.from_batches(buffered)
        rows = zip(
            *(column.to_pylist() for column in segment.columns), range(len(segment))
        )
        free_keys = set()
        acquired_keys = set()
        loser_indices = []
        for (queue, _), claimant_rows in groupby(rows, lambda row: row[:2]):
            keys, is_undecided = set(), False
            for _, _, key, is_head, behind_oversized, row_index in claimant_rows:
                keys.add((queue, key))
                is_undecided |= behind_oversized
                if is_head:
                    free_keys.add((queue, key))
            if keys & acquired_keys:
                loser_indices.append(row_index)
                continue
            if keys <= free_keys and not is_undecided:
                acquired_keys |= keys
            free_keys -= keys
        yield from segment.select(claimant_cols).take(
            pa.array(loser_indices, pa.int64())
        ).to_batches()

    segments_df = claims_df.repartitionByRange(
        ceil(claims_df.count() / _CLAIMS_PER_SEGMENT) or 1, *claimant_cols
    )
    losers_df = segments_df.sortWithinPartitions(*claimant_cols).mapInArrow(
        find_segment_losers, claims_df.select(*claimant_cols).schema
    )
    outcomes_df = work.store(
        losers_df.withColumn("lost", lit(True)), replacing=claims_df
    )
    return skew_safe_join(waiting.drop("lost"), outcomes_df, claimant_cols).fillna(
        False, ["lost"]
    )
