"""Helpers for building, writing and reading raw Parquet exports without Spark."""

import os
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[dict]

DEFAULT_TIMESTAMP = datetime(2026, 2, 2, 12)

# Valid defaults for required columns. The account details are synthetic test data.
_AUDIT_TIMESTAMPS = {"created_at": DEFAULT_TIMESTAMP, "updated_at": DEFAULT_TIMESTAMP}
_VALID_ROW_DEFAULTS = {
    "users": {
        "email_verify_status": False,
        "password": "not-a-real-hash",
        "status": "active",
        "type": "user",
        "phone_verify_status": False,
        **_AUDIT_TIMESTAMPS,
    },
    "members": {"token_balance": 0, "vip_level": 0},
    "providers": {
        "level": 1,
        "price": 10,
        "platform_fee_percentage": Decimal(20),
        "total_minutes": 0,
        "is_available": True,
        "is_verified": False,
        **_AUDIT_TIMESTAMPS,
    },
    "rooms": {
        "name": "room",
        "is_group": True,
        "service_fee": 0,
        "default_tip_amount": 0,
        "max_provider_count": 5,
        "status": "active",
        "service_type": "public",
        **_AUDIT_TIMESTAMPS,
    },
    "room_providers": {
        "status": "active",
        "tip_received": False,
        "tip_amount": 0,
        "joined_at": DEFAULT_TIMESTAMP,
        **_AUDIT_TIMESTAMPS,
    },
    "room_messages": {
        "message": "hello",
        "message_type": "text",
        "access": True,
        **_AUDIT_TIMESTAMPS,
    },
    "audio_calls": {
        "status": "ended",
        "start_time": DEFAULT_TIMESTAMP,
        "total_cost_tokens": 0,
        "artist_earnings_total": 0,
        "platform_earnings_total": 0,
        **_AUDIT_TIMESTAMPS,
    },
    "audio_call_providers": {
        "price_tokens": 10,
        "joined_at": DEFAULT_TIMESTAMP,
        **_AUDIT_TIMESTAMPS,
    },
    "tips": {
        "tip_type": "coins",
        "tip_amount_tokens": 10,
        "created_at": DEFAULT_TIMESTAMP,
    },
    "tag_catalog": {"sort_order": 0, "is_active": True, **_AUDIT_TIMESTAMPS},
    "tag_assignments": {},
    "inbound_rows": {"batch_kind": "insert", "received_at": datetime(2026, 7, 1)},
}

EXPORT_TABLES = list(_VALID_ROW_DEFAULTS)


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def export_schema(name: str) -> pa.Schema:
    return pq.read_schema(
        f"{get_sample_dir('sf0.001')}/{name}.parquet"
    ).remove_metadata()


def offset_timestamp(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return ``DEFAULT_TIMESTAMP`` shifted by the given offset."""
    return DEFAULT_TIMESTAMP + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_user_rows(*ids: int) -> Rows:
    return [
        {"id": n, "name": f"user {n}", "email": f"user{n}@example.test"} for n in ids
    ]


def make_submission(
    seq_no: int, batch_id: int, table: str, kind: str = "insert", **cells
) -> dict:
    return {
        "seq_no": seq_no,
        "batch_id": batch_id,
        "target_table": table,
        "batch_kind": kind,
        "received_at": datetime(2026, 7, 1) + timedelta(minutes=seq_no),
        "column_names": list(cells),
        "cells": [None if cell is None else str(cell) for cell in cells.values()],
    }


def add_table_file(export_dir: str | Path, name: str, rows: Rows) -> None:
    """Append a Parquet file to a table, filling omitted columns with a valid default or null."""
    table_dir = Path(export_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [{**_VALID_ROW_DEFAULTS[name], **row} for row in rows], export_schema(name)
    )
    pq.write_table(data, table_dir / f"file{len(list(table_dir.iterdir())):03}.parquet")


def write_export(export_dir: Path, tables: dict[str, Rows]) -> str:
    assert set(tables) <= set(EXPORT_TABLES)
    for name in EXPORT_TABLES:
        add_table_file(export_dir, name, tables.get(name, []))
    return str(export_dir)


def read_table(export_dir: str, name: str) -> Rows:
    return pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()


def read_export(export_dir: str) -> dict[str, Rows]:
    return {name: read_table(export_dir, name) for name in EXPORT_TABLES}


def run_sql(export_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each export table registered as a view of the same name."""
    with duckdb.connect() as conn:
        for name in EXPORT_TABLES:
            path = Path(export_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()
