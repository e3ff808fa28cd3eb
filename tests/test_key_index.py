"""Tests that key index lookups stay correct as tables change and scan little data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from callmetrics.model.tables import TIPS, USERS
from callmetrics.plans import loading
from callmetrics.plans.loading import key_index
from callmetrics.plans.loading.key_index import KeyIndex
from callmetrics.sources import Dataset
from callmetrics.sources.output import replace_table
from tests.support.compare import assert_same_rows, frame, to_tuples
from tests.support.exports import make_user_rows, add_table_file, make_submission


def create_user_keys_df(spark, *user_ids: int) -> DataFrame:
    return frame(spark, "key string", [(f"PK_User:{n}",) for n in user_ids])


def lookup_indexed_user_ids(index: KeyIndex, spark, *user_ids: int) -> list[int]:
    matches = index.held(create_user_keys_df(spark, *user_ids)).collect()
    return sorted(int(row.key.partition(":")[2]) for row in matches)


def get_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Execute ``df`` and return the number of files and rows scanned."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def test_small_lookup_scans_small_fraction_of_index(spark, export, out, monkeypatch):
    data_dir = export(users=make_user_rows(*range(50_000)))
    table_bytes = sum(
        file.stat().st_size for file in Path(data_dir, "users.parquet").iterdir()
    )
    index = KeyIndex(spark, out, bucket_bytes=table_bytes // 40)
    index.refresh(Dataset(spark, data_dir), [USERS])

    num_files, num_rows = get_scan_metrics(
        index.candidates(create_user_keys_df(spark, 7, 49_999))
    )
    assert num_files <= 2 and 0 < num_rows < 0.06 * 100_000
    num_files, num_rows = get_scan_metrics(
        index.candidates(create_user_keys_df(spark, *range(-20, 0)))
    )
    assert num_files > 10 and num_rows < 0.06 * 100_000

    assert lookup_indexed_user_ids(index, spark, -1, 7, 7, 49_999, 50_000) == [
        7,
        49_999,
    ]
    monkeypatch.setattr(key_index, "_PUSHED_KEYS", 2)
    assert lookup_indexed_user_ids(index, spark, -1, 7, 7, 49_999, 50_000) == [
        7,
        49_999,
    ]


def test_index_tracks_appends_and_overwrites_with_few_partitions(spark, export, out):
    def refresh_index() -> KeyIndex:
        index = KeyIndex(spark, out)
        index.refresh(Dataset(spark, data_dir), [USERS])
        return index

    data_dir = export(users=make_user_rows(1))
    for user_id in range(2, 7):
        refresh_index()
        add_table_file(data_dir, "users", make_user_rows(user_id))
    index = refresh_index()
    assert lookup_indexed_user_ids(index, spark, *range(9)) == [1, 2, 3, 4, 5, 6]
    assert len(list(Path(out, "entries").glob("part=*"))) <= 2

    replace_table(
        Dataset(spark, data_dir)["users"].filter("id IN (2, 4)"), data_dir, "users"
    )
    index = refresh_index()
    assert lookup_indexed_user_ids(index, spark, *range(9)) == [2, 4]
    assert to_tuples(index.highest_ids()) == [("users", 4)]


def test_refresh_recovers_from_failure_before_manifest_write(
    spark, export, out, monkeypatch
):
    dataset = Dataset(spark, export(users=make_user_rows(1)))
    index = KeyIndex(spark, out)
    monkeypatch.setattr(index._manifests, "write", None)
    with pytest.raises(TypeError):
        index.refresh(dataset, [TIPS])
    index = KeyIndex(spark, out)
    index.refresh(dataset, [TIPS])
    assert lookup_indexed_user_ids(index, spark, 1, 2) == [1]


def test_incremental_load_does_not_rescan_indexed_rows(spark, export, out):
    def make_tip(batch_id: int, sender_id: int) -> dict:
        cells = {"provider_id": 1, "sender_user_id": sender_id, "tip_amount_tokens": 5}
        return make_submission(batch_id, batch_id, "tips", **cells)

    users = make_user_rows(1, *range(100, 5000))
    data_dir = export(
        users=users,
        providers=[{"id": 1}],
        inbound_rows=[make_tip(1, 1), make_tip(2, 2)],
    )
    loading.append_tip_batches(spark, data_dir, out)

    # Zero the data pages but preserve the size, mtime and footer, so the change goes undetected.
    file = Path(data_dir, "users.parquet", "file000.parquet")
    content = file.read_bytes()
    original_stat = file.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    file.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_table_file(data_dir, "users", make_user_rows(2))
    add_table_file(
        data_dir, "inbound_rows", [make_tip(3, 1), make_tip(4, 2), make_tip(5, 3)]
    )
    ledger_df = loading.append_tip_batches(spark, data_dir, out)
    assert_same_rows(ledger_df.select("id", "sender_user_id"), [(1, 1), (2, 1), (3, 2)])
