"""Generate a small, seeded random export full of edge cases.

IDs are drawn from narrow ranges and timestamps from a coarse grid around a DST gap, midnight and
a month end, so that key collisions, ties and boundary values are common. All names, contact
details, chat messages and corrupted cells are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from callmetrics.model import TABLES, Field
from tests.support.exports import Rows

INT_MAX = 2**31 - 1

_ANCHOR_TIMESTAMPS = [
    datetime(2026, 3, 8, 1, 30),
    datetime(2026, 4, 30, 23),
    datetime(2026, 5, 31, 23),
]
_EDGE_CASE_INTS = [None, 0, -1, -7, 9999, 10000, INT_MAX, -INT_MAX - 1]
_EDGE_CASE_EMAILS = [
    None,
    "",
    "  ",
    "A@x.test",
    "a@x.test ",
    " a@x.test",
    "É@x.test",
    "é@x.test",
    "555",
]
_TEXTS = [
    "hi",
    "",
    " ",
    "NULL",
    'say "a, b"\nnext',
    "😀" * 20,
    "日本語のテキスト",
    "word " * 300,
]
_LONG_MAX_BOUNDARY_VALUES = [str(2**63), str(2**63 - 1)]
_EDGE_CASE_CELLS = {
    "bigint": [
        "",
        " 3 ",
        "+2",
        "0002",
        "1.0",
        "1e1",
        "٣",
        "3\n",
        "\t3",
        *_LONG_MAX_BOUNDARY_VALUES,
    ],
    "int": [
        "",
        "-0",
        "-5",
        "+7 ",
        "1 2",
        "7L",
        str(INT_MAX),
        str(INT_MAX + 1),
        str(-INT_MAX - 1),
    ],
    "boolean": ["true", "2", "01", " 1 ", "", "y"],
    "decimal": [
        "5.005",
        "4.994",
        "9.995",
        "999.995",
        "-0.005",
        ".5",
        "5.",
        "1e0",
        " +3 ",
        "NaN",
    ],
    "timestamp_ntz": [
        "2026-02-30 00:00:00",
        "2026-07-01",
        "2026-07-01T10:00:00",
        "2026-07-01 24:00:00",
        "2026-07-01 10:00:60",
        "2026-7-1 10:00:00",
        "2026-07-01 10:00:00Z",
        "2026-07-01 10:00:00.1234567",
        "0000-01-01 00:00:00",
        " 2024-02-29 23:59:59.5 ",
    ],
    "string": ["", "x" * 501, "Active  ", " active", "y" + " " * 600],
}


class _RowFactory(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.ids = {
            "users": [*range(1, 40), 2**40],
            "providers": [*range(1, 14), 2**35],
            "rooms": [*range(1, 12), 2**33],
            "audio_calls": [*range(1, 120), 2**50],
            "provider_tag_catalog": list(range(1, 6)),
            "room_tag_catalog": list(range(3, 9)),
        }

    def mostly(self, typical, edge_cases: list, probability: float = 0.06):
        return self.choice(edge_cases) if self.random() < probability else typical

    def ref(self, parent: str, *edge_cases: None) -> int | None:
        """Pick a foreign key value, leaving some parent rows near the end unreferenced."""
        ids = self.ids[parent]
        valid_id = self.choice([ids[0], ids[-1], *ids[: len(ids) * 2 // 3]])
        return self.mostly(valid_id, [777, *edge_cases])

    def time(self) -> datetime:
        micros = self.choice([0, 0, 0, 1, 100_000, 900_000, 999_999])
        anchor = self.choice(_ANCHOR_TIMESTAMPS)
        return anchor + timedelta(minutes=10 * self.randrange(13), microseconds=micros)

    def after(self, start: datetime | None) -> datetime | None:
        end = (start or self.time()) + timedelta(minutes=10 * self.randrange(5))
        return self.mostly(end, [None, None, self.time()], 0.3)

    def word(self, *values: str) -> str | None:
        value = self.choice(values)
        value = self.mostly(value, [value.upper(), f"{value}  "], 0.2)
        return self.mostly(value, [None, "", f" {value}", f"{value}\t", "z" * 21])

    def number(self, low: int, high: int) -> int | None:
        return self.mostly(self.randint(low, high), _EDGE_CASE_INTS)

    def flag(self) -> bool | None:
        return self.mostly(self.random() < 0.7, [None], 0.03)

    def stamps(self) -> dict:
        return {
            "created_at": self.time(),
            "updated_at": self.choice(_ANCHOR_TIMESTAMPS),
        }

    def redelivered(self, rows: Rows) -> Rows:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def user(self, user_id: int) -> dict:
        return {
            "id": user_id,
            "name": self.mostly(f"user {user_id}", [None, "é" * 100, "é" * 101]),
            "email": self.mostly(f"u{user_id}@x.test", _EDGE_CASE_EMAILS, 0.3),
            "email_verify_status": self.flag(),
            "status": self.word("active", "active", "deleted", "deleted", "suspended"),
            "type": self.word("user", "admin"),
            "country_code": self.choice(
                ["US", "us ", "de", "", " ", None, "all", "unknown"]
            ),
            "phone": self.mostly(
                None, ["", " ", "555", "555 ", "556", "557", "558", "559"], 0.5
            ),
            "phone_verify_status": self.flag(),
            **self.stamps(),
        }

    def member(self, member_id: int) -> dict:
        return {
            "id": member_id,
            "user_id": self.mostly(self.choice(self.ids["users"]), [None, 777]),
            "nickname": self.mostly("nick", ["n" * 101]),
            "token_balance": self.number(0, 500),
            "vip_level": self.mostly(self.randrange(3), [None, -1], 0.2),
        }

    def provider(self, provider_id: int) -> dict:
        typical_fees = [Decimal("20"), Decimal("12.55")]
        invalid_fees = [
            None,
            Decimal("100.01"),
            Decimal("-0.50"),
            Decimal("999.99"),
            Decimal("-999.99"),
        ]
        return {
            "id": provider_id,
            "user_id": self.mostly(
                self.choice(self.ids["users"]), [None, 777, 1, 1], 0.2
            ),
            "service_type": self.word("chess", "travel"),
            "level": self.number(1, 5),
            "price": self.number(6, 8),
            "platform_fee_percentage": self.mostly(
                self.choice(typical_fees), invalid_fees, 0.25
            ),
            "rating": self.mostly(
                Decimal(5), [None, Decimal("5.01"), Decimal("-0.50")], 0.2
            ),
            "total_minutes": self.number(0, 1),
            "is_available": self.flag(),
            **self.stamps(),
        }

    def room(self, room_id: int) -> dict:
        return {
            "id": room_id,
            "owner_user_id": self.mostly(self.ref("users"), [None, 1], 0.4),
            "name": self.mostly("room", [None, *_TEXTS], 0.3),
            "service_fee": self.number(0, 1),
            "max_provider_count": self.mostly(self.randint(1, 4), [None, 0, -1], 0.25),
            "status": self.word("active", "active", "closed", "dissolved"),
            "service_type": self.word("public", "private", "premium"),
            **self.stamps(),
        }

    def link(self) -> dict:
        joined_at = self.mostly(self.time(), [None])
        return {
            "room_id": self.ref("rooms"),
            "provider_id": self.ref("providers"),
            "user_id": self.ref("users", None),
            "status": self.word("active", "inactive", "removed"),
            "tip_amount": self.number(0, 50),
            "joined_at": joined_at,
            "left_at": self.after(joined_at),
            **self.stamps(),
        }

    def message(self, message_id: int) -> dict:
        return {
            "message_id": message_id,
            "room_id": self.ref("rooms", None),
            "user_id": self.ref("users", None),
            "message": self.mostly(self.choice(_TEXTS), [None]),
            "media": self.mostly(None, ["m" * 500, "m" * 501]),
            "message_type": self.word("text", "image", "gif", "gift", "system"),
            "access": self.flag(),
            "deleted_at": self.mostly(None, [self.time()], 0.2),
            **self.stamps(),
        }

    def call(self, call_id: int, provider_user_ids: list) -> dict:
        start = self.mostly(self.time(), [None])
        return {
            "id": call_id,
            "room_id": self.ref("rooms", None),
            "owner_user_id": self.mostly(self.ref("users", None), [1], 0.3),
            "provider_user_id": self.mostly(
                self.choice(provider_user_ids), [None, 777]
            ),
            "status": self.word(
                "ended", "ended", "ended", "active", "missed", "cancelled"
            ),
            "start_time": start,
            "end_time": self.after(start),
            "total_cost_tokens": self.number(0, 2),
            "artist_earnings_total": self.number(0, 1),
            "platform_earnings_total": self.number(0, 1),
            **self.stamps(),
        }

    def leg(self) -> dict:
        joined_at = self.mostly(self.time(), [None])
        return {
            "audio_call_id": self.mostly(self.ref("audio_calls"), [1, 2], 0.3),
            "provider_id": self.ref("providers"),
            "price_tokens": self.mostly(self.randint(6, 8), [None, 0, -7, 100_000]),
            "duration_seconds": self.mostly(
                self.choice([1, 100, 600, 1200]), _EDGE_CASE_INTS, 0.15
            ),
            "joined_at": joined_at,
            "left_at": self.after(joined_at),
            **self.stamps(),
        }

    def tip(self, tip_id: int, provider_user_ids: list) -> dict:
        return {
            "id": tip_id,
            "provider_id": self.ref("providers", None),
            "sender_user_id": self.mostly(
                self.ref("users", None), [2, 2, self.choice(provider_user_ids)], 0.5
            ),
            "tip_type": self.word("coins", "gift", "super_gift"),
            "tip_amount_tokens": self.mostly(
                self.choice([1, 50, 5000]), _EDGE_CASE_INTS, 0.15
            ),
            "created_at": self.time(),
        }

    def tag(self, tag_id: int, kind: str) -> dict:
        return {
            "id": tag_id,
            "tag_kind": kind,
            "name": self.mostly(
                f"tag{9 - tag_id}", [None, "Same", "same ", "a, b", "t" * 51], 0.4
            ),
            "color": self.mostly(None, ["c" * 21], 0.2),
            "sort_order": self.mostly(self.randrange(2), [None], 0.2),
            "is_active": self.flag(),
        }

    def assignment(self) -> dict:
        kind = self.mostly(self.choice(["provider", "room"]), ["Room", "other"])
        entity = "provider" if kind == "provider" else "room"
        tag = {"tag_id": self.randint(1, 7), "tag_kind": kind}
        return {**tag, f"{entity}_id": self.ref(f"{entity}s", None)}

    def cell(self, table_name: str, field: Field) -> str | None:
        table = TABLES[table_name]
        parents = {key.column: key.parent for key in table.foreign_keys} | {
            "id": "audio_calls"
        }
        allowed_values = {domain.column: domain.values for domain in table.domains}
        base_type = field.type.partition("(")[0]
        typical_values = {
            "bigint": self.choice(self.ids[parents.get(field.name, "users")]),
            "int": self.randint(1, 9),
            "boolean": self.randrange(2),
            "decimal": "4.5",
            "timestamp_ntz": self.time().isoformat(sep=" "),
            "string": self.choice(
                allowed_values.get(field.name) or [f"U{self.randrange(30, 60)}@x.test "]
            ),
        }
        return self.mostly(
            str(typical_values[base_type]),
            [None, None, *_EDGE_CASE_CELLS[base_type]],
            0.04,
        )

    def submitted_row(self, table_name: str, kind: str) -> dict:
        table = TABLES[table_name]
        if kind == "insert":
            required_columns = [
                f.name for f in table.submitted_fields if f.required and not f.default
            ]
        else:
            required_columns = table.primary_key.columns
        fields = [
            field
            for field in table.fields
            if field.name in required_columns
            or self.random() < (0.01 if field.assigned else 0.3)
        ]
        self.shuffle(fields)
        names = [f.name for f in fields]
        cells = [self.cell(table_name, f) for f in fields]
        malformed = [
            (names, cells[1:]),
            (names + names[:1], cells + cells[:1]),
            ([*names, "Status"], [*cells, "active"]),
            ([*names, None], [*cells, "1"]),
            ([], []),
        ]
        return dict(
            zip(("column_names", "cells"), self.mostly((names, cells), malformed, 0.03))
        )

    def inbound(self) -> Rows:
        operations = [(name, "insert") for name in TABLES] + [
            ("users", "change"),
            ("tips", "Insert"),
        ]
        operations += [("room_providers", "change"), ("audio_calls", "change")] * 3
        rows = []
        for _ in range(500):
            table, kind = self.choice(operations)
            batch = {
                "batch_id": self.randrange(2000),
                "target_table": self.mostly(table, ["Tips", "", "tag_catalog"], 0.02),
                "batch_kind": kind,
            }
            for _ in range(self.randint(1, 3)):
                metadata = {**batch, "received_at": self.time()}
                rows.append({**metadata, **self.submitted_row(table, kind)})
        self.shuffle(rows)
        return [{"seq_no": 3 * i, **row} for i, row in enumerate(rows)]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    factory = _RowFactory(seed)
    providers = [factory.provider(n) for n in factory.ids["providers"]]
    provider_user_ids = [row["user_id"] for row in providers[:9]]
    tag_ids_by_kind = {
        k: factory.ids[f"{k.lower()}_tag_catalog"] for k in ("provider", "room", "Room")
    }
    return {
        "users": [factory.user(n) for n in factory.ids["users"]],
        "members": [factory.member(n) for n in factory.sample(range(1, 100), 40)],
        "providers": providers,
        "rooms": [factory.room(n) for n in factory.ids["rooms"]],
        "room_providers": factory.redelivered([factory.link() for _ in range(80)]),
        "room_messages": factory.redelivered(
            [factory.message(7 * n) for n in range(400)]
        ),
        "audio_calls": factory.redelivered(
            [factory.call(n, provider_user_ids) for n in factory.ids["audio_calls"]]
        ),
        "audio_call_providers": factory.redelivered(
            [factory.leg() for _ in range(140)]
        ),
        "tips": factory.redelivered(
            [factory.tip(n, provider_user_ids) for n in range(1, 150)]
        ),
        "tag_catalog": [
            factory.tag(n, kind) for kind, ids in tag_ids_by_kind.items() for n in ids
        ],
        "tag_assignments": factory.redelivered(
            [factory.assignment() for _ in range(70)]
        ),
        "inbound_rows": factory.redelivered(factory.inbound()),
    }
