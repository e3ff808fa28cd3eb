"""Tests for the read, write and shuffle costs of text export and restore."""

from pathlib import Path

import pytest

from callmetrics.plans.transfer import restore_text
from callmetrics.plans.transfer.text_exports import compute_column_totals, export_tables
from callmetrics.sources import Dataset
from tests.support import row_by_row, transfers
from tests.support.compare import assert_same_rows
from tests.support.costs import task_costs
from tests.support.exports import make_user_rows, read_export, read_table


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_compressed_export_is_restored_in_single_write(
    spark, export, tmp_path, out, text_format
):
    data_dir = export(users=make_user_rows(*range(2000)))
    text_dir = str(tmp_path / "text files")
    export_tables(
        spark, Dataset(spark, data_dir), text_dir, text_format, compression="gzip"
    )
    users_dir = Path(text_dir, f"users.{text_format}")
    assert {file.suffix for file in users_dir.glob("part-*")} == {".gz"}
    # Inject a synthetic corrupt record.
    (users_dir / "late 100%.txt").write_text("cut off")
    with task_costs(spark) as metrics:
        restore_text(spark, text_dir, out, text_format)
    assert_same_rows(read_table(out, "users"), read_table(data_dir, "users"))
    assert [row["raw_text"] for row in read_table(out, "quarantine")] == [b"cut off"]
    assert 2000 <= metrics["recordsWritten"] < 2010


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_restore_computes_totals_without_extra_scan(
    spark, export, tmp_path, out, text_format
):
    edge_cases = [
        {"id": None},
        {"id": 7, "name": ""},
        {"id": 7, "name": None},
        *make_user_rows(7, 2**63 - 1),
    ]
    data_dir = export(users=make_user_rows(*range(2000)) + edge_cases)
    text_dir = str(tmp_path / "texts")
    export_tables(spark, Dataset(spark, data_dir), text_dir, text_format)
    # Inject synthetic corrupt records.
    for name in ("users", "tips"):
        Path(text_dir, f"{name}.{text_format}", "late.txt").write_text("cut off")
    with task_costs(spark) as metrics:
        totals = restore_text(spark, text_dir, out, text_format).collect()
    expected = transfers.column_totals(
        row_by_row.extract_model_tables(read_export(data_dir))
    )
    assert_same_rows(
        totals, [(*row, int(row[0] in ("users", "tips"))) for row in expected]
    )
    # One scan of the text files, plus one each to count distinct numbers, timestamps and strings.
    assert 0 < metrics["recordsRead"] < 4.1 * 2000


def test_value_shared_across_columns_is_shuffled_once(spark):
    df = spark.range(5000).selectExpr("id AS a", "int(id) AS b", "nullif(id, 7) AS c")
    with task_costs(spark) as metrics:
        totals = compute_column_totals({"t": df}).collect()
    id_sum = sum(range(5000))
    expected = [("t", name, 5000, 0, 5000, id_sum) for name in "ab"]
    assert_same_rows(totals, [*expected, ("t", "c", 5000, 1, 4999, id_sum - 7)])
    assert 0 < metrics["shuffleRecordsWritten"] < 5500
