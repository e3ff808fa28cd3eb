"""Tests for the command-line interface."""

import csv
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import pytest

from callmetrics.catalog import JOBS
from callmetrics.cli import build_parser, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in JOBS)


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    args = ["bulk_append", "in", "--load-time"]
    assert parse([*args, "2026-08-01"]).load_time == datetime(2026, 8, 1)
    assert datetime.now() <= parse([*args, "now"]).load_time <= datetime.now()
    assert datetime.now() <= parse(args[:-1]).load_time <= datetime.now()
    assert parse(
        ["approx_similar_rooms", "in", "--threshold", "0.7"]
    ).threshold == Fraction(7, 10)


def test_compare_loads_requires_later_dir(capsys):
    parse = build_parser().parse_args
    assert (
        parse(["compare_loads", "monday", "--later-dir", "friday"]).later_dir
        == "friday"
    )
    with pytest.raises(SystemExit):
        parse(["compare_loads", "monday"])
    assert "--later-dir" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, awkward_dir, out, capsys):
    main(["table_row_counts", awkward_dir])
    assert "AudioCallProvider" in capsys.readouterr().out
    main(
        [
            "top_providers_by_tag",
            awkward_dir,
            "--limit",
            "1",
            "--save",
            out,
            "--format",
            "csv",
        ]
    )
    files = [path.read_text().splitlines() for path in Path(out).glob("*.csv")]
    assert {row["place"] for lines in files for row in csv.DictReader(lines)} == {"1"}


def test_streaming_job_writes_checkpoint_to_output_dir(spark, awkward_dir, out):
    main(
        [
            "stream_message_windows",
            awkward_dir,
            "--output-dir",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert {path.name for path in Path(out).iterdir()} == {
        "checkpoint",
        "hourly_counts",
    }
