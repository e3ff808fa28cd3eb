"""Tests for schema validation on read, table writes and incrementally written tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callmetrics.plans.reports import typed_scan
from callmetrics.sources import Dataset, SchemaError
from callmetrics.sources.output import append_to_table, replace_table
from callmetrics.sources.parts import (
    AppendTable,
    MultisetTable,
    UpsertTable,
    id_zone,
    zone_pruning_predicate,
)
from tests.support.compare import assert_same_rows, frame, to_tuples
from tests.support.exports import DEFAULT_TIMESTAMP, add_table_file, read_table

MEMBER_ROW = {"id": 1, "user_id": 2, "token_balance": 3}


def rewrite_members(
    input_dir: str, transform, file_name: str = "file000.parquet"
) -> None:
    table_dir = Path(input_dir, "members.parquet")
    pq.write_table(
        transform(pq.read_table(table_dir / "file000.parquet")), table_dir / file_name
    )


def make_column_cast(column: str, data_type: pa.DataType):
    return lambda table: table.drop([column]).append_column(
        column, table[column].cast(data_type)
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda table: table.drop(["nickname"]), "nickname is missing"),
        (
            make_column_cast("user_id", pa.string()),
            "user_id is string, expected bigint",
        ),
        (
            make_column_cast("vip_level", pa.int64()),
            "vip_level is bigint, expected int",
        ),
    ],
)
@pytest.mark.parametrize("files", [1, 5])
def test_schema_mismatch_error_names_the_file(spark, export, change, complaint, files):
    input_dir = export(members=[MEMBER_ROW])
    invalid_file = f"file00{files // 2}.parquet"
    for _ in range(files - 1):
        add_table_file(input_dir, "members", [MEMBER_ROW])
    rewrite_members(input_dir, change, invalid_file)
    with pytest.raises(SchemaError, match=f"{invalid_file}: {complaint}"):
        typed_scan(spark, input_dir)


def test_overwritten_file_is_revalidated(spark, export):
    input_dir = export(members=[MEMBER_ROW])
    add_table_file(input_dir, "members", [MEMBER_ROW])
    assert Dataset(spark, input_dir)["members"].count() == 2
    rewrite_members(
        input_dir, lambda table: table.drop(["token_balance"]), "file001.parquet"
    )
    with pytest.raises(SchemaError, match="file001.parquet: token_balance is missing"):
        Dataset(spark, input_dir)["members"]


def test_narrower_integers_and_extra_columns_are_accepted(spark, export):
    input_dir = export(members=[MEMBER_ROW])
    rewrite_members(
        input_dir,
        lambda table: make_column_cast("id", pa.int32())(table).append_column(
            "x", [[0]]
        ),
    )
    members_df = Dataset(spark, input_dir)["members"]
    assert members_df.dtypes[0] == ("id", "bigint")
    assert to_tuples(members_df) == [(1, 2, None, 3, 0)]


def test_balances_widened_by_merge_are_read_as_bigint(spark, export):
    input_dir = export(members=[MEMBER_ROW])
    rewrite_members(input_dir, make_column_cast("token_balance", pa.int64()))
    assert ("token_balance", "bigint") in Dataset(spark, input_dir)["members"].dtypes


def test_timezone_aware_timestamps_are_read_as_naive_utc(spark, export):
    input_dir = export(tips=[{"id": 1}])
    path = Path(input_dir, "tips.parquet", "file000.parquet")
    pq.write_table(
        make_column_cast("created_at", pa.timestamp("us", "UTC"))(pq.read_table(path)),
        path,
    )
    assert to_tuples(Dataset(spark, input_dir)["tips"].select("created_at")) == [
        (DEFAULT_TIMESTAMP,)
    ]


def test_missing_table_error_names_the_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="room_tag_catalog"):
        Dataset(spark, str(tmp_path))["room_tag_catalog"]


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_replayed_batch_overwrites_its_partition_and_uncommitted_batch_is_ignored(
    spark, out
):
    table = AppendTable(spark, out, "id bigint")
    assert table.read().isEmpty()
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 6)),
    ]:
        table.write(batch_df, batch_id)
    table.write(spark.range(20, 30), 2)
    Path(out, "part=2", "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0, 0), (1, 0), (5, 1)])


def test_upserts_and_deletes_persist_across_snapshots(spark, out):
    table = UpsertTable(spark, out, "k int, v string", ["k"], snapshot_every=2)
    table.start_from(frame(spark, "k int, v string", [(1, "first"), (2, "first")]))
    expected_states = [{1: "first", 2: "first"}]
    changes = [(3, "new"), (1, "gone"), (2, None), (1, "back"), (3, "gone")]
    for batch_id, (key, value) in enumerate(changes):
        batch_df = frame(
            spark, "k int, v string, removed boolean", [(key, value, value == "gone")]
        )
        table.upsert(batch_df, batch_id)
        expected_states.append(
            {
                k: v
                for k, v in {**expected_states[-1], key: value}.items()
                if v != "gone"
            }
        )
        assert_same_rows(table.read(), expected_states[-1].items())
        assert_same_rows(table.read(before=batch_id), expected_states[-2].items())
    snapshots = {path.name for path in Path(out, "snapshots").iterdir()}
    assert snapshots == {"part=-1", "part=1", "part=3"}


def test_signed_weights_sum_across_snapshots_and_replayed_batches(spark, out):
    table = MultisetTable(spark, out, "id bigint, word string", "id", snapshot_every=2)
    batches = [
        [(1, "a", 2), (1, None, 1)],
        [(1, "a", -1), (2**40, "b", 1)],
        [(1, None, -1)],
    ]
    for batch_id in (0, 1, 1, 2):
        table.add(
            frame(spark, "id bigint, word string, weight bigint", batches[batch_id]),
            batch_id,
        )
    assert_same_rows(table.read(before=1), batches[0])
    assert_same_rows(table.read(before=3), [(1, "a", 1), (2**40, "b", 1)])


def test_read_prunes_zone_partitions_by_id(spark, out):
    table = UpsertTable(
        spark, out, "id bigint", ["id"], snapshot_every=2, zone=id_zone("id")
    )
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, 3 * 2**20, 2**20), batch_id)
    # Corrupt the other zones and the compacted partitions to verify that they are never read.
    for path in Path(out).rglob("*.parquet"):
        if "zone=1" not in path.parts or "part=0" in path.parts:
            path.write_bytes(b"spoiled")
    zone_predicate = zone_pruning_predicate(spark.range(2**20, 2**20 + 1), "id")
    actual_df = table.read(
        narrow=lambda versions_df: versions_df.filter(zone_predicate)
    )
    assert_same_rows(actual_df, [(2**20 + batch_id,) for batch_id in range(3)])


def test_replace_table_backs_up_old_rows_and_leaves_table_unchanged_on_failure(
    spark, out
):
    replace_table(spark.range(2), out, "numbers")
    failing_df = spark.range(9).filter("assert_true(id < 8, 'no luck') IS NULL")
    with pytest.raises(Exception, match="no luck"):
        replace_table(failing_df, out, "numbers")
    assert_same_rows(read_table(out, "numbers"), [(0,), (1,)])

    assert_same_rows(replace_table(spark.range(7, 8), out, "numbers"), [(7,)])
    (backup_dir,) = Path(out, "_replaced").iterdir()
    assert_same_rows(pq.read_table(backup_dir), [(0,), (1,)])


def test_append_does_not_commit_leftover_files_from_killed_write(spark, out):
    replace_table(spark.range(1), out, "numbers")
    stale_task_dir = Path(
        out, "numbers.parquet", "_temporary", "0", "task_1_0000_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), stale_task_dir / "part-00000.parquet")
    append_to_table(spark.range(1, 2), out, "numbers")
    assert_same_rows(read_table(out, "numbers"), [(0,), (1,)])
