"""Boundary-value tests for column expressions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmetrics.functions import billing, clock
from callmetrics.functions.cells import try_cast_sql
from callmetrics.functions.text import matches_any
from callmetrics.model import TABLES, load_order
from tests.support.compare import frame, to_tuples
from tests.support.row_by_row import UNCONVERTIBLE, convert_cell

CELL_TYPES = [
    "int",
    "bigint",
    "boolean",
    "decimal(5,2)",
    "decimal(3,2)",
    "timestamp_ntz",
]


@pytest.mark.parametrize(
    ("price", "seconds", "fee", "flat", "own"),
    [
        (7, 100, "20", 9, "8.8"),
        (-7, 100, "20", -9, "-8.8"),
        (30, 60, "12.55", 24, "26.235"),
        (100_000, 30_000, "0", 40_000_000, "50000000"),
        (2**31 - 1, 2**31 - 1, "0.01", 61489146855098941, "76853747425516788.6324"),
        (5, None, "20", None, None),
        (5, 60, None, 4, None),
    ],
)
def test_flat_fee_and_provider_fee_payouts(spark, price, seconds, fee, flat, own):
    schema = (
        "price_tokens int, duration_seconds int, platform_fee_percentage decimal(5,2)"
    )
    leg_df = frame(spark, schema, [(price, seconds, fee and Decimal(fee))])
    payouts_df = leg_df.select(
        billing.flat_fee_payout(), billing.deduct_provider_fee(billing.gross_tokens())
    )
    assert to_tuples(payouts_df) == [(flat, own and Decimal(own))]


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("2026-01-01 00:00:00.900", "2026-01-01 00:00:01.100", 1),
        ("2026-01-01 00:00:01.100", "2026-01-01 00:00:00.900", -1),
        ("2026-01-01 00:00:00.100", "2026-01-01 00:00:00.900", 0),
        ("2026-03-08 01:30:00", "2026-03-08 02:30:00", 3600),
        ("2026-11-01 00:30:00", "2026-11-01 02:30:00", 7200),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500", 1),
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59", 315537897599),
    ],
)
def test_call_duration_counts_wall_clock_second_boundaries(spark, start, end, seconds):
    rows = [(datetime.fromisoformat(start), datetime.fromisoformat(end))]
    call_df = frame(spark, "start_time timestamp_ntz, end_time timestamp_ntz", rows)
    assert to_tuples(call_df.select(billing.call_duration_seconds())) == [(seconds,)]


def test_calendar_periods_for_timestamp_in_dst_gap(spark):
    dst_gap_df = frame(spark, "t timestamp_ntz", [(datetime(2026, 3, 8, 2, 30),)])
    period_fns = (
        clock.hour_start,
        clock.week_start,
        clock.month_start,
        clock.month_label,
    )
    assert to_tuples(
        dst_gap_df.select(*(period_fn("t") for period_fn in period_fns))
    ) == [(datetime(2026, 3, 8, 2), date(2026, 3, 2), date(2026, 3, 1), "2026-03")]


def test_matches_any_ignores_only_case_and_trailing_spaces(spark):
    expected = {
        "ACTIVE  ": True,
        " active": False,
        "active\t": False,
        "active\xa0": False,
        None: None,
    }
    df = frame(spark, "status string", [(status,) for status in expected])
    assert (
        dict(to_tuples(df.select("status", matches_any("status", "active"))))
        == expected
    )


def test_tip_limits_are_inclusive_and_null_is_invalid(spark):
    expected = {None: False, 0: False, 1: True, 9999: True, 10000: False}
    df = frame(spark, "tip_amount_tokens int", [(amount,) for amount in expected])
    assert dict(to_tuples(df.select("*", billing.is_valid_tip_amount()))) == expected


_cell_strategy = st.one_of(
    st.text(" +-.019e\n", max_size=8),
    st.from_regex(r" ?[+-]?0{0,45}[0-9]{1,20}(\.[049]{1,45})? ?", fullmatch=True),
    st.from_regex(
        r"(0000|1582|2024|2026)-[01][02]-[0-3][09] [0-2][034]:[056][09]:[056][09](\.[0-9]{0,7})?",
        fullmatch=True,
    ),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_cell_strategy, min_size=40, max_size=60))
def test_try_cast_matches_python_reference(spark, cells):
    df = frame(spark, "cell string", [(cell,) for cell in cells])
    cast_df = df.selectExpr(
        *(try_cast_sql("cell", data_type) for data_type in CELL_TYPES)
    )
    for cell, actual in zip(cells, to_tuples(cast_df), strict=True):
        expected = (convert_cell(cell, data_type) for data_type in CELL_TYPES)
        assert actual == tuple(
            None if value is UNCONVERTIBLE else value for value in expected
        ), cell


def test_model_declares_51_constraints():
    names = [name for table in TABLES.values() for name in table.constraint_names]
    assert Counter(name[:2] for name in set(names)) == {
        "PK": 13,
        "UQ": 5,
        "FK": 19,
        "CK": 14,
    }


def test_parent_tables_load_before_child_tables():
    loaded = set()
    for level in load_order():
        assert all(
            key.parent in loaded for table in level for key in table.foreign_keys
        )
        loaded |= {table.name for table in level}
    assert loaded == set(TABLES)
