"""Tests for exact deduplication using the persistent digest index."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callmetrics.llm.digest_index import DigestIndex
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows, frame

BUCKETED_SCAN_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def test_keeps_largest_id_among_duplicates(spread, out):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "ÉCOLE",
        "Two Words",
        "ab" * 10**6,
    ]
    rows = list(enumerate(texts + ["hot"] * 300, start=-5))
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).digest()].append(
            doc_id
        )
    expected = [
        (i, max(ids), len(ids), i == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    ]
    docs = make_documents(spread, rows + rows[:4] + [(None, "hot")])
    assert_same_rows(DigestIndex(spread, out).admit(docs, instalments=3), expected)


def test_deduplicates_later_batches_against_stored_index(spark, spread, out):
    first_batch_df = make_documents(spark, [(1, "old"), (2, "OLD")])
    DigestIndex(spark, out, buckets=4).admit(first_batch_df)
    second_batch_df = make_documents(spread, [(7, "Old"), (8, "new"), (9, "new")])
    for _ in range(2):
        result_df = (
            DigestIndex(spread, out, buckets=99).admit(second_batch_df).drop("digest")
        )
        assert_same_rows(
            result_df, [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        )
    assert sorted(pq.read_table(f"{out}/buckets-4")["keep_id"].to_pylist()) == [2, 9]
    assert not [table for table in spark.catalog.listTables() if "digest" in table.name]


def test_index_is_sorted_and_joined_without_shuffle(spark, out):
    index = DigestIndex(spark, out, buckets=4)
    index.admit(make_documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(out).glob("*/*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    with index.opened() as table_name:
        unseen_df = index.unseen(
            frame(spark, "doc_id bigint, digest binary", [(1, b"d")]), table_name
        )
        plan = unseen_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("SortMergeJoin" in line and "LeftAnti" in line for line in plan)
    assert "Bucketed: true" in plan[-1] and "Exchange" not in "".join(plan[-2:])


def build_index_from_three_batches(spark, index_dir: str) -> DigestIndex:
    index = DigestIndex(spark, index_dir, buckets=4)
    for start_id in (0, 50, 100):
        index.admit(
            make_documents(
                spark, [(n, f"text {n}") for n in range(start_id, start_id + 50)]
            )
        )
    return index


def assert_all_digests_indexed(spark, index_dir: str) -> None:
    probe_df = make_documents(spark, [(1000 + n, f"TEXT {n}") for n in range(151)])
    result_df = (
        DigestIndex(spark, index_dir).admit(probe_df).select("doc_id", "keep_id")
    )
    assert_same_rows(result_df, [(1000 + n, n) for n in range(150)] + [(1150, 1150)])


def test_compacted_index_is_joined_without_extra_sort(spark, out):
    def count_sorts(index: DigestIndex) -> int:
        with index.opened() as table_name:
            unseen_df = index.unseen(
                frame(spark, "doc_id bigint, digest binary", [(1, b"d")]), table_name
            )
            return (
                unseen_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("Sort [")
            )

    original_conf = spark.conf.get(BUCKETED_SCAN_ORDERING_CONF)
    index = build_index_from_three_batches(spark, out)
    assert count_sorts(index) == 2 and not index.compact(files_per_bucket=3)
    assert index.compact() and not index.compact()
    assert count_sorts(index) == count_sorts(DigestIndex(spark, out)) == 1
    files = Path(out).glob("buckets-*/*.parquet")
    digests_per_file = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert_all_digests_indexed(spark, out)
    assert spark.conf.get(BUCKETED_SCAN_ORDERING_CONF) == original_conf


@pytest.mark.parametrize("step", ["folders.move", "retire"])
def test_interrupted_compaction_preserves_all_digests(spark, out, monkeypatch, step):
    def fail(*_):
        raise OSError("made-up failure")

    index = build_index_from_three_batches(spark, out)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(f"callmetrics.llm.digest_index.{step}", fail)
        index.compact()
    assert_all_digests_indexed(spark, out)


def test_empty_input_returns_no_rows(spark, out):
    assert (
        DigestIndex(spark, out)
        .admit(make_documents(spark, []), instalments=2)
        .isEmpty()
    )
