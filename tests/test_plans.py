"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame

from callmetrics.catalog import JOBS, JOBS_BY_CATEGORY
from callmetrics.operators.joins import skew_safe_join
from callmetrics.operators.running import with_row_number
from callmetrics.plans.integrity.violations import (
    find_missing_parents,
    find_orphan_rows,
)
from callmetrics.sources import Dataset
from tests.support.exports import get_sample_dir
from tests.support.sessions import MULTI_PARTITION_CONF, create_isolated_session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(spark):
    session = create_isolated_session(
        spark, {**MULTI_PARTITION_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    )
    return lambda name: get_executed_plan(
        JOBS[name](session, get_sample_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name", [*JOBS_BY_CATEGORY["reports"], *JOBS_BY_CATEGORY["extracts"]]
)
def test_reports_avoid_cartesian_products_forced_broadcasts_and_python_udfs(
    planned, name
):
    assert not re.search("CartesianProduct|Broadcast|EvalPython|MapIn", planned(name))


def test_scans_use_column_pruning_and_predicate_pushdown(planned):
    scans = [
        line
        for line in planned("active_room_overview").splitlines()
        if "FileScan" in line
    ]
    (messages_scan,) = (scan for scan in scans if "room_messages" in scan)
    assert "IsNull(deleted_at)" in messages_scan
    assert messages_scan.endswith(
        "struct<message_id:bigint,room_id:bigint,deleted_at:timestamp_ntz>"
    )


def test_range_checks_are_pushed_down_and_need_no_shuffle(planned):
    plan = planned("screen_tip_amounts")
    assert "GreaterThan(tip_amount_tokens,9999)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["room_recent_messages", "top_providers_by_tag"])
def test_top_n_applies_partial_limit_before_shuffle(planned, name):
    assert re.search(r"WindowGroupLimit .* Partial", planned(name))


def test_recent_messages_are_not_shuffled_before_partial_limit(planned):
    plan_below_limit = (
        planned("room_recent_messages").split(", Partial")[1].split("FileScan")[0]
    )
    assert "Exchange" not in plan_below_limit


def test_foreign_key_checks_share_one_shuffle_of_distinct_ids(spark):
    dataset = Dataset(spark, get_sample_dir("sf0.001"))
    missing_parents_plan = get_executed_plan(find_missing_parents(dataset, dataset))
    orphans_plan = get_executed_plan(find_orphan_rows(dataset))
    assert (
        missing_parents_plan.count("Exchange") == 1
        and "partial_count" in missing_parents_plan
    )
    assert "Exchange hashpartitioning" not in orphans_plan
    assert (
        missing_parents_plan.count("FileScan") == 10 + 6
        and orphans_plan.count("FileScan") == 10 + 1
    )


def test_skew_safe_join_splits_hot_key_between_aggregations(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = create_isolated_session(spark, skew_conf)
    df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS k"
    )
    key_counts_df = df.groupBy("k").count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        result_df = joined_df.groupBy("k").sum("id", "count")
        result_df.collect()
        return "skew=true" in get_executed_plan(result_df)

    assert not uses_skew_join(df.join(key_counts_df, "k", "left"))
    assert uses_skew_join(skew_safe_join(df, key_counts_df, "k"))


def test_row_numbering_distributes_large_group_across_tasks(spread):
    spread.conf.set("spark.sql.shuffle.partitions", 8)
    numbered_df = with_row_number(
        spread.range(80_000).selectExpr("1 AS k", "id"), ["k"], ["id"], "place"
    )
    assert numbered_df.filter("place != id + 1").isEmpty()
    rows_per_task = [
        spread.read.parquet(file).count() for file in numbered_df.inputFiles()
    ]
    assert max(rows_per_task) < 40_000
