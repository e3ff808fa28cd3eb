"""Pure-Python reference implementations of the jobs that have no SQL equivalent.

Rows are processed sequentially, as in a single-node database. Each function named after a job
takes the export tables and returns that job's expected rows.
"""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from math import inf

from callmetrics.model import TABLES, Field, Key, Table
from tests.support.exports import Rows

ExportTables = dict[str, Rows]

LOAD_TIME = "2026-07-08 00:00:00"
UNCONVERTIBLE = object()

_CHECK_BOUNDS = {
    "CK_Member_Tokens": (0, inf),
    "CK_Member_VIP": (0, inf),
    "CK_Provider_Rating": (0, 5),
    "CK_Provider_Fee": (0, 100),
    "CK_ACP_Duration": (1, inf),
    "CK_Tip_Amount": (1, 9999),
}

# Columns that default to the load time, followed by the other defaults as raw submission strings.
_LOAD_TIME_COLUMNS = {"created_at", "updated_at", "joined_at", "start_time"}
_DEFAULTS = {
    table: dict(setting.split("=") for setting in settings.split())
    for table, settings in {
        "users": "email_verify_status=0 status=active type=user phone_verify_status=0",
        "members": "token_balance=0 vip_level=0",
        "providers": "level=1 price=0 platform_fee_percentage=20.00 total_minutes=0"
        " is_available=1 is_verified=0",
        "rooms": "is_group=1 service_fee=0 default_tip_amount=0 max_provider_count=5"
        " status=active service_type=public",
        "room_providers": "status=active tip_received=0 tip_amount=0",
        "room_messages": "message_type=text access=1",
        "provider_tag_catalog": "sort_order=0 is_active=1",
        "audio_calls": "status=active total_cost_tokens=0 artist_earnings_total=0"
        " platform_earnings_total=0",
        "audio_call_providers": "price_tokens=0",
        "tips": "tip_type=coins",
    }.items()
}


def extract_model_tables(export: ExportTables) -> ExportTables:
    """Return the 13 model tables, splitting the combined tag tables by ``tag_kind``."""
    tables = dict(export)
    for kind in ("provider", "room"):
        tables[f"{kind}_tag_catalog"] = [
            r for r in export["tag_catalog"] if r["tag_kind"] == kind
        ]
        assignments = [r for r in export["tag_assignments"] if r["tag_kind"] == kind]
        tables[f"{kind}_tag_assignments"] = [
            {**r, "room_tag_id": r["tag_id"]} for r in assignments
        ]
    return {
        name: [
            {column: row[column] for column in table.columns} for row in tables[name]
        ]
        for name, table in TABLES.items()
    }


def convert_cell(cell: str | None, kind: str):
    if cell is None or kind == "string":
        return cell
    text = cell.strip(" ")
    if kind in ("int", "bigint") and re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        limit = 2**31 if kind == "int" else 2**63
        return int(text) if -limit <= int(text) < limit else UNCONVERTIBLE
    if kind == "boolean" and text in ("0", "1"):
        return text == "1"
    if kind.startswith("decimal") and re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        limit = Decimal("999.995" if kind == "decimal(5,2)" else "9.995")
        in_range = -limit < Decimal(text) < limit
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else UNCONVERTIBLE
        )
    timestamp_pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"
    if kind == "timestamp_ntz" and re.fullmatch(timestamp_pattern, text, re.ASCII):
        try:
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else "")
            )
        except ValueError:
            return UNCONVERTIBLE
    return UNCONVERTIBLE


def _normalize_key(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def _key(row: dict, key: Key) -> tuple | None:
    values = tuple(_normalize_key(row.get(column)) for column in key.columns)
    return None if None in values else (key.name, *values)


def _get_failed_checks(row: dict, table: Table) -> list[str]:
    failed = [
        d.name
        for d in table.domains
        if _normalize_key(row[d.column]) not in (None, *d.values)
    ]
    for check in table.ranges:
        value, (low, high) = row[check.column], _CHECK_BOUNDS[check.name]
        if check.name == "CK_Tip_Amount" if value is None else not low <= value <= high:
            failed.append(check.name)
    return failed


def _violates_row_constraints(row: dict, table: Table, fields: list[Field]) -> bool:
    return (
        any(field.required and row[field.name] is None for field in fields)
        or any(
            len((row[f.name] or "").rstrip(" ")) > f.width for f in fields if f.width
        )
        or bool(_get_failed_checks(row, table))
    )


def _get_ids_by_table(tables: ExportTables) -> dict[str, set]:
    return {name: {row.get("id") for row in rows} for name, rows in tables.items()}


def _get_submissions(
    export: ExportTables, kind: str | None = None, table: str | None = None
) -> Rows:
    rows_by_seq_no = {row["seq_no"]: row for row in export["inbound_rows"]}
    return [
        row
        for _, row in sorted(rows_by_seq_no.items())
        if kind in (None, row["batch_kind"]) and table in (None, row["target_table"])
    ]


def _cells(row: dict) -> dict | None:
    """Return a submission's cells keyed by column name, or None if it is malformed."""
    table = TABLES.get(row["target_table"])
    names = row["column_names"]
    if table is None or not len(row["cells"]) == len(names) == len(
        set(names) & set(table.columns)
    ):
        return None
    if row["batch_kind"] == "insert" and table.assigned_id in names:
        return None
    return dict(zip(names, row["cells"]))


def _parse_submission(row: dict) -> dict | str:
    """Return a submission's typed values keyed by column name, or its rejection reason."""
    if (cells := _cells(row)) is None:
        return "malformed"
    types = TABLES[row["target_table"]].types
    values = {name: convert_cell(cell, types[name]) for name, cell in cells.items()}
    return "unconvertible" if UNCONVERTIBLE in values.values() else values


def _get_default_value(table: str, field: Field) -> str | None:
    return (
        LOAD_TIME
        if field.name in _LOAD_TIME_COLUMNS
        else _DEFAULTS.get(table, {}).get(field.name)
    )


def typed_scan(export: ExportTables):
    for name, rows in extract_model_tables(export).items():
        for ordinal, field in enumerate(TABLES[name].fields, start=1):
            null_count = sum(row[field.name] is None for row in rows)
            yield name, field.name, ordinal, field.type, len(rows), null_count


def integrity_audit(export: ExportTables):
    tables = extract_model_tables(export)
    ids = _get_ids_by_table(tables)
    for name, table in TABLES.items():
        rows = tables[name]
        violations = Counter(
            constraint for row in rows for constraint in _get_failed_checks(row, table)
        )
        for key in table.keys:
            key_counts = Counter(_key(row, key) for row in rows)
            violations[key.name] = sum(
                count for value, count in key_counts.items() if value and count > 1
            )
        for key in table.foreign_keys:
            valid_ids = ids[key.parent] | {None}
            violations[key.name] = sum(row[key.column] not in valid_ids for row in rows)
        for constraint in table.constraint_names:
            yield constraint, name, len(rows), violations[constraint], violations[
                constraint
            ] == 0


def build_loaded_tables(export: ExportTables) -> ExportTables:
    loaded: ExportTables = {}
    for name, rows in extract_model_tables(export).items():
        table, ids, existing_keys = TABLES[name], _get_ids_by_table(loaded), set()
        loaded[name] = []
        rows = sorted(rows, key=lambda row: row.get("user_id") or 0)
        for row in sorted(
            rows, key=lambda row: row.get(table.assigned_id or "created_at", 0)
        ):
            keys = {_key(row, key) for key in table.keys}
            is_orphan = any(
                row[key.column] not in ids[key.parent] for key in table.foreign_keys
            )
            if not (
                is_orphan
                or keys & existing_keys
                or _violates_row_constraints(row, table, table.fields)
            ):
                loaded[name].append(row)
                existing_keys |= keys
    return loaded


def rebuild_dataset(export: ExportTables):
    loaded = build_loaded_tables(export)
    for name, rows in extract_model_tables(export).items():
        distinct_count = len({tuple(row.values()) for row in rows})
        yield name, len(rows), len(rows) - distinct_count, distinct_count - len(
            loaded[name]
        ), len(loaded[name])


def _get_first_violation(row: dict, table: Table, ids: dict, existing_keys: set) -> str:
    overlong_fields = (
        f
        for f in table.fields
        if f.width and len((row[f.name] or "").rstrip(" ")) > f.width
    )
    return [
        *(f"NN_{f.name}" for f in table.fields if f.required and row[f.name] is None),
        *(f"LEN_{f.name}" for f in overlong_fields),
        *(
            check.name
            for check in table.checks
            if check.name in _get_failed_checks(row, table)
        ),
        *(
            key.name
            for key in table.foreign_keys
            if row[key.column] not in ids[key.parent]
        ),
        *(key.name for key in table.keys if _key(row, key) in existing_keys),
    ][0]


def rejection_root_causes(export: ExportTables):
    loaded = build_loaded_tables(export)
    root_causes = {}
    rejected_by_root = {}
    ids = _get_ids_by_table(loaded)
    for name, rows in extract_model_tables(export).items():
        table, valid_rows = TABLES[name], {tuple(row.items()) for row in loaded[name]}
        existing_keys = {_key(row, key) for row in loaded[name] for key in table.keys}
        for row in map(dict, {tuple(row.items()) for row in rows} - valid_rows):
            constraint = _get_first_violation(row, table, ids, existing_keys)
            row_key = "|".join(
                "" if row[c] is None else str(row[c]) for c in table.primary_key.columns
            )
            root, depth = (name, row_key, constraint), -1
            for key in table.foreign_keys:
                if key.name == constraint:
                    parent = key.parent, str(row[key.column])
                    root, depth = root_causes.get(parent, ((*parent, "absent"), 0))
            root_causes[name, row_key] = root, depth + 1
            tokens = (
                row.get("total_cost_tokens") or 0,
                row.get("tip_amount_tokens") or 0,
            )
            rejected_by_root.setdefault(root, []).append((depth + 1, *tokens))
    for root, rows in rejected_by_root.items():
        depths, call_tokens, tip_tokens = zip(*rows)
        yield *root, len(rows), sum(map(bool, depths)), max(depths), sum(
            call_tokens
        ), sum(tip_tokens)


def initial_load(export: ExportTables):
    new_ids = {}
    for name, rows in build_loaded_tables(export).items():
        table = TABLES[name]
        parent_tables = {key.column: key.parent for key in table.foreign_keys}
        if id_column := table.assigned_id:
            new_ids[name] = {
                row[id_column]: new_id for new_id, row in enumerate(rows, start=1)
            }
        for row in rows:
            pk_columns = table.primary_key.columns
            remapped = {
                c: str(new_ids[parent_tables.get(c, name)][row[c]])
                for c in (*pk_columns, *parent_tables)
            }
            parent_ids = "|".join(remapped[column] for column in parent_tables) or None
            yield name, "|".join(str(row[c]) for c in pk_columns), "|".join(
                remapped[c] for c in pk_columns
            ), parent_ids


def build_and_report(export: ExportTables):
    loaded = build_loaded_tables(export)
    report_counts = {
        "provider_earnings": len(loaded["providers"]),
        "active_room_overview": sum(
            _normalize_key(room["status"]) == "active" for room in loaded["rooms"]
        ),
        "member_room_activity": len(loaded["members"]),
        "finished_calls": sum(
            call["end_time"] is not None for call in loaded["audio_calls"]
        ),
    }
    yield from ((name, "table", len(rows)) for name, rows in loaded.items())
    yield from ((name, "report", count) for name, count in report_counts.items())


def conform_types(export: ExportTables):
    index_by_type = {"int": 0, "bigint": 0, "boolean": 1, "timestamp_ntz": 3}
    for row in _get_submissions(export):
        for name, cell in (_cells(row) or {}).items():
            data_type = TABLES[row["target_table"]].types[name]
            value = convert_cell(cell, data_type)
            typed_values = [None] * 4
            if is_convertible := value is not UNCONVERTIBLE:
                typed_values[index_by_type.get(data_type, 2)] = value
            if data_type != "string":
                yield row["seq_no"], name, row[
                    "target_table"
                ], cell, is_convertible, *typed_values


def fill_defaults(export: ExportTables):
    for row in _get_submissions(export, "insert"):
        if (cells := _cells(row)) is None:
            continue
        for field in TABLES[row["target_table"]].submitted_fields:
            default = _get_default_value(row["target_table"], field)
            origin = (
                "named" if field.name in cells else "default" if default else "absent"
            )
            value = cells.get(field.name, default)
            yield row["seq_no"], field.name, row["target_table"], value, origin


def stamped_tip_submissions(export: ExportTables):
    for row in _get_submissions(export, "insert", "tips"):
        if isinstance(values := _parse_submission(row), dict):
            created_at = values.get("created_at", datetime.fromisoformat(LOAD_TIME))
            yield row["seq_no"], created_at, "created_at" not in values


def _validate_batch(
    parsed: list, table: Table | None, ids: dict, existing_keys: set
) -> tuple[str, Rows]:
    for reason in ("malformed", "unconvertible"):
        if reason in parsed:
            return reason, []
    defaults = {
        f.name: convert_cell(_get_default_value(table.name, f), f.type)
        for f in table.fields
    }
    rows = [{**defaults, **values} for values in parsed]
    if any(
        _violates_row_constraints(row, table, table.submitted_fields) for row in rows
    ):
        return "rule", []
    if any(
        row[key.column] not in ids[key.parent]
        for row in rows
        for key in table.foreign_keys
    ):
        return "orphan", []
    keys = [value for row in rows for key in table.keys if (value := _key(row, key))]
    if len(set(keys) - existing_keys) < len(keys):
        return "duplicate", []
    existing_keys.update(keys)
    return "accepted", rows


def apply_batches(export: ExportTables) -> tuple[list[tuple], ExportTables]:
    """Apply the insert batches and return each batch's result and the inserted rows per table."""
    tables = extract_model_tables(export)
    ids = _get_ids_by_table(tables)
    existing_keys = {
        _key(row, key) for n, t in TABLES.items() for row in tables[n] for key in t.keys
    }
    max_ids = {
        name: max((row[table.assigned_id] for row in tables[name]), default=0)
        for name, table in TABLES.items()
        if table.assigned_id
    }
    batches = defaultdict(list)
    for row in _get_submissions(export, "insert"):
        batches[row["batch_id"], row["target_table"]].append(_parse_submission(row))

    batch_results = []
    inserted = {name: [] for name in TABLES}
    for (batch_id, name), parsed in sorted(batches.items()):
        status, rows = _validate_batch(parsed, TABLES.get(name), ids, existing_keys)
        first_id = max_ids[name] + 1 if rows and name in max_ids else None
        batch_results.append((batch_id, name, len(parsed), status, first_id))
        for row in rows:
            if name in max_ids:
                max_ids[name] += 1
                row[TABLES[name].assigned_id] = max_ids[name]
            inserted[name].append(row)
    return batch_results, inserted


def bulk_append(export: ExportTables):
    return apply_batches(export)[0]


def append_tip_batches(export: ExportTables):
    return apply_batches(export)[1]["tips"]


def upsert_room_providers(export: ExportTables):
    value_columns = ["user_id", "status", "tip_amount", "left_at"]

    def dedup_sort_key(record: dict) -> tuple:
        return datetime.max - record["updated_at"], *(
            (record[c] is not None, record[c]) for c in value_columns
        )

    records = {}
    for record in sorted(export["room_providers"], key=dedup_sort_key):
        records.setdefault(
            (record["room_id"], record["provider_id"]), {**record, "outcome": "kept"}
        )
    insert_defaults = dict(
        zip(value_columns, (None, "active", 0, None)), outcome="inserted"
    )
    for row in _get_submissions(export, "change", "room_providers"):
        values = _parse_submission(row)
        if isinstance(values, str):
            continue
        if None in (key := (values.get("room_id"), values.get("provider_id"))):
            continue
        record = records.setdefault(key, dict(insert_defaults))
        record.update(values, updated_at=row["received_at"])
        record["outcome"] = record["outcome"].replace("kept", "updated")
    for key, record in records.items():
        yield *key, *(
            record[name] for name in (*value_columns, "updated_at", "outcome")
        )


def stream_call_changes(export: ExportTables):
    calls = {call["id"]: {**call, "changes": 0} for call in export["audio_calls"]}
    for row in _get_submissions(export, "change", "audio_calls"):
        if isinstance(values := _parse_submission(row), dict) and (
            call := calls.get(values.get("id"))
        ):
            call.update(values, changes=call["changes"] + 1)
    for call in calls.values():
        start = call["start_time"]
        end = call["end_time"]
        seconds = None
        if start and end:
            duration = end.replace(microsecond=0) - start.replace(microsecond=0)
            seconds = int(duration.total_seconds())
        cost = call["total_cost_tokens"]
        yield call["id"], call["status"], start, end, cost, seconds, call["changes"]


def submitted_key_conflicts(export: ExportTables):
    tables = extract_model_tables(export)
    ids = _get_ids_by_table(tables)
    existing_keys = {
        _key(row, key) for n, t in TABLES.items() for row in tables[n] for key in t.keys
    }
    for submission in _get_submissions(export, "insert"):
        if isinstance(values := _parse_submission(submission), str):
            continue
        table = TABLES[submission["target_table"]]
        row = {
            f.name: convert_cell(_get_default_value(table.name, f), f.type)
            for f in table.fields
        } | values
        if _violates_row_constraints(row, table, table.submitted_fields):
            continue
        metadata = submission["seq_no"], submission["batch_id"], table.name
        for foreign_key in table.foreign_keys:
            if row[foreign_key.column] not in ids[foreign_key.parent]:
                yield *metadata, foreign_key.name, "orphan", str(
                    row[foreign_key.column]
                )
        for name, *key_values in existing_keys.intersection(
            filter(None, (_key(row, k) for k in table.keys))
        ):
            yield *metadata, name, "duplicate", "|".join(map(str, key_values))


def stream_overdue_calls(export: ExportTables):
    event_times = [call["created_at"] for call in export["audio_calls"]]
    event_times += [row["received_at"] for row in export["inbound_rows"]]
    max_event_time = max(event_times, default=None)
    end_times = defaultdict(list)
    for row in _get_submissions(export, "change", "audio_calls"):
        if isinstance(values := _parse_submission(row), dict):
            end_times[values.get("id")].append(values.get("end_time"))
    for call_id, call in {call["id"]: call for call in export["audio_calls"]}.items():
        if call["start_time"] and _normalize_key(call["status"]) in ("active", "ended"):
            deadline = call["start_time"] + timedelta(hours=4)
            end = min(
                filter(None, [call["end_time"], *end_times[call_id]]), default=None
            )
            if deadline < max_event_time and (end is None or end > deadline):
                yield call_id, call["owner_user_id"], deadline, end, (
                    "ended_late" if end else "open"
                )


def _count_references(tables: ExportTables) -> Counter:
    """Count the foreign key references to each (parent table, ID) pair."""
    foreign_keys = [
        (name, key) for name, table in TABLES.items() for key in table.foreign_keys
    ]
    return Counter(
        (key.parent, row[key.column])
        for name, key in foreign_keys
        for row in tables[name]
    )


def merge_duplicate_records(
    export: ExportTables,
) -> tuple[ExportTables, dict[tuple, int]]:
    """Return the merged tables and the survivor ID for each (table, ID) in a duplicate group."""
    tables = extract_model_tables(export)
    survivor_ids = {}
    for name, table in TABLES.items():
        groups = defaultdict(list)
        for row in tables[name]:
            for key in table.foreign_keys:
                row[key.column] = survivor_ids.get(
                    (key.parent, row[key.column]), row[key.column]
                )
            for key in table.unique_keys:
                groups[_normalize_key(row[key.columns[0]])].append(row)
        for value, rows in groups.items():
            if value not in (None, "") and len(rows) > 1:
                survivor = min(rows, key=lambda row: row["id"])
                survivor_ids.update({(name, row["id"]): survivor["id"] for row in rows})
                if balances := [
                    r["token_balance"]
                    for r in rows
                    if r.get("token_balance") is not None
                ]:
                    survivor["token_balance"] = sum(balances)
                duplicate_ids = {row["id"] for row in rows} - {survivor["id"]}
                tables[name] = [
                    row for row in tables[name] if row["id"] not in duplicate_ids
                ]
    return tables, survivor_ids


def merge_duplicates(export: ExportTables):
    tables, survivor_ids = merge_duplicate_records(export)
    refs_before = _count_references(extract_model_tables(export))
    refs_after = _count_references(tables)
    balances = {
        ("members", row["id"]): row["token_balance"] for row in tables["members"]
    }
    for row_key, survivor_id in survivor_ids.items():
        yield *row_key, survivor_id, refs_before[row_key], refs_after[
            row_key
        ], balances.get(row_key)


def edit_distance(a: str, b: str, max_distance: int) -> float:
    """Return the Levenshtein distance, or infinity if it exceeds ``max_distance``.

    Recursively tries a substitution, deletion and insertion at the first mismatch.
    """
    if abs(len(a) - len(b)) > max_distance:
        return inf
    mismatch = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch is None:
        return abs(len(a) - len(b))
    edits = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        edit_distance(a[mismatch + x :], b[mismatch + y :], max_distance - 1)
        for x, y in edits
    )


def mistyped_unique_values(export: ExportTables):
    tables = extract_model_tables(export)
    for name in ("users", "provider_tag_catalog", "room_tag_catalog"):
        texts = (
            (row["id"], _normalize_key(row.get("email", row["name"])))
            for row in tables[name]
        )
        values = [(row_id, text, set(text)) for row_id, text in texts if text]
        neighbors = defaultdict(list)
        clusters = {row_id: {row_id} for row_id, *_ in values}
        for (id_a, text_a, chars_a), (id_b, text_b, chars_b) in combinations(values, 2):
            if (
                len(chars_a - chars_b) <= 2
                and (distance := edit_distance(text_a, text_b, 2)) <= 2
            ):
                neighbors[id_a].append((distance, id_b))
                neighbors[id_b].append((distance, id_a))
                clusters.update(
                    dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
                )
        for row_id, matches in neighbors.items():
            yield name, row_id, min(clusters[row_id]), len(clusters[row_id]), *reversed(
                min(matches)
            )


def find_functional_dependencies(rows: Rows, columns: list[str], max_lhs_size: int = 2):
    """Brute-force the minimal keys and functional dependencies that at most 2% of rows violate."""
    discovered = set()
    for lhs_size in range(1, max_lhs_size + 1):
        for lhs in combinations(columns, lhs_size):
            subsets = {
                subset
                for size in range(lhs_size)
                for subset in combinations(lhs, size + 1)
            }
            keyed_rows = [
                (key, r) for r in rows if None not in (key := tuple(r[c] for c in lhs))
            ]
            for rhs in ["", *(column for column in columns if column not in lhs)]:
                if not keyed_rows or any(
                    {(subset, ""), (subset, rhs)} & discovered for subset in subsets
                ):
                    continue
                counts = Counter((key, row.get(rhs)) for key, row in keyed_rows)
                mode_counts = {
                    key: n if rhs else 1 for (key, _), n in counts.most_common()[::-1]
                }
                if 50 * (
                    violations := len(keyed_rows) - sum(mode_counts.values())
                ) <= len(keyed_rows):
                    discovered.add((lhs, rhs))
                    kind = "functional" if rhs else "key"
                    yield kind, ",".join(lhs), rhs, len(keyed_rows), violations


def discover_rules(export: ExportTables):
    tables = {
        name: [
            {c: _normalize_key(value) for c, value in row}
            for row in {tuple(r.items()) for r in rows}
        ]
        for name, rows in extract_model_tables(export).items()
    }
    id_columns = {
        name: table.assigned_id for name, table in TABLES.items() if table.assigned_id
    }
    ids = {
        name: {row[column] for row in tables[name]}
        for name, column in id_columns.items()
    }
    for name, table in TABLES.items():
        yield from (
            (name, *rule)
            for rule in find_functional_dependencies(tables[name], table.columns)
        )
        for column in (field.name for field in table.fields if field.type == "bigint"):
            values = [row[column] for row in tables[name] if row[column] is not None]
            for parent in id_columns.keys() - {name}:
                target = f"{parent}.{id_columns[parent]}"
                orphan_count = sum(value not in ids[parent] for value in values)
                if values and 50 * orphan_count <= len(values):
                    yield name, "inclusion", column, target, len(values), orphan_count


def member_report(tables: ExportTables) -> dict[int, tuple]:
    """Return the ``member_room_activity`` metrics keyed by user ID."""
    calls, tips, rooms, messages, active_providers = (
        defaultdict(dict) for _ in range(5)
    )
    for row in tables["audio_calls"]:
        calls[row["owner_user_id"]][row["id"]] = row["total_cost_tokens"] or 0
    for row in tables["tips"]:
        tips[row["sender_user_id"]][row["id"]] = row["tip_amount_tokens"] or 0
    for row in tables["rooms"]:
        rooms[row["owner_user_id"]][row["id"]] = (
            _normalize_key(row["status"]) == "active"
        )
    for row in tables["room_messages"]:
        if row["deleted_at"] is None:
            messages[row["room_id"]][row["message_id"]] = True
    for row in tables["room_providers"]:
        if _normalize_key(row["status"]) == "active":
            active_providers[row["room_id"]][row["provider_id"]] = True

    names = {row["id"]: row["name"] for row in tables["users"]}
    report = {}
    for member in sorted(tables["members"], key=lambda row: -row["id"]):
        if (user_id := member["user_id"]) in names:
            call_spend = sum(calls[user_id].values()) * max(len(tips[user_id]), 1)
            tip_spend = sum(tips[user_id].values()) * max(len(calls[user_id]), 1)
            report[user_id] = (
                *(
                    names[user_id],
                    member["vip_level"],
                    member["token_balance"],
                    len(calls[user_id]),
                ),
                *(call_spend, tip_spend, call_spend + tip_spend, len(rooms[user_id])),
                sum(rooms[user_id].values()),
                sum(len(messages[room]) for room in rooms[user_id]),
                len(
                    {
                        provider
                        for room in rooms[user_id]
                        for provider in active_providers[room]
                    }
                ),
            )
    return report


def _run_housekeeping_steps(export: ExportTables):
    """Yield the tables initially and after each housekeeping step.

    Only changes that affect the member report are applied.
    """
    yield (tables := extract_model_tables(export))

    columns = ["room_id", "provider_id", "user_id", "status"]
    tables["room_providers"] = [
        dict(zip(columns, row)) for row in upsert_room_providers(export)
    ]
    yield tables

    deleted_users = {
        user["id"]: user
        for user in tables["users"]
        if _normalize_key(user["status"]) == "deleted"
    }
    for user in deleted_users.values():
        user["name"] = None
    for message in tables["room_messages"]:
        if message["user_id"] in deleted_users:
            message["deleted_at"] = LOAD_TIME
    yield tables

    ref_counts = _count_references(tables)
    for name, status in {"rooms": "dissolved", "audio_calls": "cancelled"}.items():
        rows = tables[name]
        tables[name] = [
            r
            for r in rows
            if _normalize_key(r["status"]) != status or ref_counts[name, r["id"]]
        ]
    yield tables

    ref_counts = _count_references(tables | {"members": [], "providers": []})
    referenced_provider_users = {
        row["user_id"]
        for row in tables["providers"]
        if ref_counts["providers", row["id"]]
    }
    purged_ids = {
        user
        for user in deleted_users.keys() - referenced_provider_users
        if not ref_counts["users", user]
    }
    tables["users"] = [user for user in tables["users"] if user["id"] not in purged_ids]
    yield tables


def maintain_member_report(export: ExportTables):
    reports = list(map(member_report, _run_housekeeping_steps(export)))
    for step, (before, after) in enumerate(zip(reports, reports[1:]), start=1):
        for user_id, metrics in before.items():
            if user_id not in after:
                yield step, user_id, "removed", *[None] * len(metrics)
            elif after[user_id] != metrics:
                yield step, user_id, "updated", *after[user_id]
