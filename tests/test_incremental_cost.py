"""Tests that load and diff costs scale with new data, not stored volume or conflict depth."""

import random

import pytest

from callmetrics.operators import claims, differences, joins
from callmetrics.operators.claims import find_losing_claimants
from callmetrics.operators.differences import net_row_weights, find_candidate_diff_rows
from callmetrics.plans.loading.append import BatchLoader
from tests.support.compare import assert_same_rows, frame, to_tuples

CLAIMS_SCHEMA = "queue string, claimant bigint, key string"


def find_rejected_claims_sequentially(rows: list[tuple]) -> list[tuple]:
    keys_by_claimant = {}
    claimed_keys = set()
    rejected = []
    for queue, claimant, key in sorted(rows):
        keys_by_claimant.setdefault((queue, claimant), set()).add((queue, key))
    for claimant_id, keys in keys_by_claimant.items():
        if keys & claimed_keys:
            rejected.append(claimant_id)
        else:
            claimed_keys |= keys
    return rejected


def test_long_chain_of_overlapping_claims_resolves_in_few_passes(spark, monkeypatch):
    passes, original_pass = [], claims._after_one_pass
    monkeypatch.setattr(
        claims, "_after_one_pass", lambda df: passes.append(1) or original_pass(df)
    )
    rows = [("q", n * 10**9, str(key)) for n in range(1000) for key in range(n, n + 4)]
    assert_same_rows(
        find_losing_claimants(frame(spark, CLAIMS_SCHEMA, rows)),
        find_rejected_claims_sequentially(rows),
    )
    assert len(passes) == 3


@pytest.mark.parametrize("asked, most_read", [([2990, 2995, 3005], 1000), ([], 0)])
def test_load_scans_only_requested_intake_range(spark, out, asked, most_read):
    loader = BatchLoader(spark, out, out)
    for load_id in range(3):
        df = spark.range(1000 * load_id, 1000 * (load_id + 1), numPartitions=1).toDF(
            "seq_no"
        )
        loader.intake.write(
            df.unionByName(loader.intake.read([]).drop("part"), True), load_id
        )
    recorded_df = loader.recorded(frame(spark, "seq_no bigint", zip(asked)))
    assert sorted(to_tuples(recorded_df)) == [
        (seq_no,) for seq_no in asked if seq_no < 3000
    ]

    pruned_df = joins.filter_to_value_range(loader.intake.read(), recorded_df, "seq_no")
    pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= most_read


def test_unchanged_ranges_are_skipped_when_changes_exceed_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_CELLS", 2)
    monkeypatch.setattr(differences, "FILTER_KEYS", 8)
    old_df = spark.range(100 * 1024).selectExpr("id", "0 AS value")
    new_df = old_df.selectExpr("id", "int(id div 1024 IN (0, 99)) AS value")
    candidates_df = find_candidate_diff_rows(
        {"t": old_df}, {"t": new_df}, {"t": "id"}, levels=(10, 1)
    )["t"]
    assert (
        net_row_weights(candidates_df).count() == 4096
        and candidates_df.count() <= 2 * 4096
    )
