"""Tests for lossless text export round trips and for diffing two loads."""

import csv
import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from callmetrics.model import TABLES
from callmetrics.operators.differences import apply_differences
from callmetrics.plans.transfer import compare_loads, export_text, restore_text
from callmetrics.sources import Dataset, SchemaError
from callmetrics.sources.output import replace_table
from callmetrics.sources.text_files import read_text, write_text
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, frame
from tests.support.exports import read_export, read_table
from tests.support.sessions import create_isolated_session
from tests.support.transfers import (
    find_changed_keys,
    column_totals,
    compute_weighted_delta,
)

NOTES_COLUMN_TYPES = {
    "id": "bigint",
    "note": "string",
    "at": "timestamp_ntz",
    "last": "string",
}

# Synthetic corrupt ``members`` records, each mapped to its expected quarantine reason.
MEMBER_JSON_TEMPLATE = (
    b'{"id":%s,"user_id":1,"nickname":%s,"token_balance":0,"vip_level":0}'
)
CORRUPT_RECORDS = {
    "csv": {
        b'1,1,"cut off inside a quote': "malformed",
        b"1,1,short": "malformed",
        b"1,1,long,0,0,0": "malformed",
        b'1,1,stray"quote,0,0': "malformed",
        b"": "malformed",
        b"1e3,1,nick,0,0": "unconvertible id",
        b'1,1,nick,0,""': "unconvertible vip_level",
        b"1,1,\xff,0,0": "not UTF-8",
    },
    "json": {
        (MEMBER_JSON_TEMPLATE % (b"1", b"null"))[:-1]: "malformed",
        b'{"id":1,"nickname":"cut off': "malformed",
        b'{"id":1}': "malformed",
        MEMBER_JSON_TEMPLATE % (b"1", b"null") * 2: "malformed",
        MEMBER_JSON_TEMPLATE % (b"1", b"null")
        + b","
        + MEMBER_JSON_TEMPLATE % (b"2", b"null"): "malformed",
        b"null": "malformed",
        MEMBER_JSON_TEMPLATE % (b"1.5", b"null"): "unconvertible id",
        MEMBER_JSON_TEMPLATE % (b"1", b'"\xff"'): "not UTF-8",
    },
}


@pytest.mark.parametrize("text_format", CORRUPT_RECORDS)
def test_strings_and_timestamps_round_trip_across_file_splits(spark, out, text_format):
    rng = random.Random(5)
    fragments = [*'",\\\n\r\0\t n0#é😀\ufeff\u2028\x85', "NULL", "null", r"\n", r"\N"]
    texts = [None, "", *fragments, '"\\' * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 7))) for _ in range(3000)]
    timestamps = [None, datetime.min, datetime.max, datetime(2026, 3, 8, 2, 30, 0, 10)]
    rows = [(n, text, timestamps[n % 4], text) for n, text in enumerate(texts)] + [
        (None,) * 4
    ] * 2
    schema = ", ".join(map(" ".join, NOTES_COLUMN_TYPES.items()))
    write_text(frame(spark, schema, rows), out, text_format)

    small_split_session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "20000"}
    )
    actual_df = read_text(small_split_session, out, NOTES_COLUMN_TYPES, text_format)
    assert_same_rows(actual_df, [(*row, None, None, None) for row in rows])


@pytest.mark.parametrize("text_format", CORRUPT_RECORDS)
def test_corrupt_records_are_quarantined_and_valid_records_are_loaded(
    spark, awkward_dir, export, tmp_path, out, text_format
):
    raw_tables = read_export(awkward_dir)
    input_dir = export(**raw_tables)
    source_tables = row_by_row.extract_model_tables(raw_tables)
    text_dir = tmp_path / "texts"
    widened_members_df = Dataset(spark, input_dir)["members"].withColumn(
        "token_balance", lit(2**40)
    )
    replace_table(widened_members_df.coalesce(1), input_dir, "members")
    source_tables["members"] = read_table(input_dir, "members")
    assert_same_rows(
        export_text(spark, input_dir, str(text_dir), text_format),
        column_totals(source_tables),
    )

    (part_file,) = (text_dir / f"members.{text_format}").glob("part-*")
    lines = part_file.read_bytes().splitlines()
    decoded_lines = map(bytes.decode, lines)
    records = (
        csv.DictReader(decoded_lines)
        if text_format == "csv"
        else map(json.loads, decoded_lines)
    )
    assert [list(record) for record in records] == [
        list(row) for row in source_tables["members"]
    ]
    for position, corrupt_record in enumerate(CORRUPT_RECORDS[text_format], start=1):
        lines.insert(2 * position, corrupt_record)
    part_file.write_bytes(b"\n".join(lines))
    part_file.with_name(f".{part_file.name}.crc").unlink()

    totals_df = restore_text(spark, str(text_dir), out, text_format)
    for name, rows in source_tables.items():
        assert_same_rows(read_table(out, name), rows)
    expected_quarantine = [
        ("members", f"file:{part_file}", *entry)
        for entry in CORRUPT_RECORDS[text_format].items()
    ]
    assert_same_rows(read_table(out, "quarantine"), expected_quarantine)
    expected_totals = [
        (*row, len(expected_quarantine) * (row[0] == "members"))
        for row in column_totals(source_tables)
    ]
    assert_same_rows(totals_df, expected_totals)


def test_csv_header_with_reordered_columns_is_rejected(spark, tmp_path, out):
    for name, table in TABLES.items():
        (tmp_path / f"{name}.csv").write_text(",".join(table.columns))
    (tmp_path / "room_tag_assignments.csv").write_text("room_tag_id,room_id\n1,2\n")
    with pytest.raises(SchemaError, match="room_tag_assignments.csv"):
        restore_text(spark, str(tmp_path), out)
    assert not Path(out, "users.parquet").exists()


def test_compare_loads_matches_reference_changed_keys_and_row_deltas(
    spark, awkward_dir, export, out
):
    rng = random.Random(6)
    old_export = read_export(awkward_dir)

    def mutate_rows(rows: list[dict]) -> list[dict]:
        updated_rows = [
            {c: rng.choice([row] * 99 + rows[:1])[c] for c in row} for row in rows
        ]
        return [
            row for row in updated_rows for _ in range(rng.choice([0, 2] + [1] * 20))
        ]

    new_export = old_export | {
        name: mutate_rows(rows) for name, rows in old_export.items() if name != "tips"
    }
    # Swap two values between rows with the same key, and move a value to the adjacent column.
    link_key = {"room_id": None, "provider_id": 5}
    old_export["room_providers"] += [
        {**link_key, "user_id": n, "tip_amount": n} for n in (1, 2)
    ]
    new_export["room_providers"] += [
        {**link_key, "user_id": n, "tip_amount": 3 - n} for n in (1, 2)
    ]
    old_export["members"] += [{"id": 2**63 - 1, "token_balance": None, "vip_level": 1}]
    new_export["members"] += [
        {"id": 2**63 - 1, "token_balance": 1, "vip_level": None},
        {"id": -(2**63)},
    ]
    input_dirs = export(**old_export), export(**new_export)

    actual_df = compare_loads(spark, *input_dirs, out)
    before, after = (
        row_by_row.extract_model_tables(read_export(input_dir))
        for input_dir in input_dirs
    )
    expected = list(find_changed_keys(before, after))
    assert ("room_providers", "|5", "changed", 2, 2, "") in expected
    assert {change_type for _, _, change_type, *_ in expected} == {
        "added",
        "removed",
        "changed",
    }
    assert_same_rows(actual_df, expected)
    for name in TABLES:
        assert_same_rows(
            read_table(f"{out}/changes", name),
            compute_weighted_delta(before[name], after[name]),
        )
    room_providers_df = Dataset(spark, input_dirs[0])["room_providers"]
    changes_path = f"{out}/changes/room_providers*"
    assert_same_rows(
        apply_differences(room_providers_df, spark.read.parquet(changes_path)),
        after["room_providers"],
    )
