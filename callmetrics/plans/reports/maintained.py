"""Incrementally maintain the member room activity report from changes to its source tables.

A change is a row with a signed ``weight``: an update retracts the old row and inserts the new one.
Sums can be updated directly from these deltas. Distinct counts need a reference count for each
value, so three state tables store those multiplicities; see Gupta, Mumick and Subrahmanian,
"Maintaining Views Incrementally" (1993). Deltas propagate through them in order:

1. ``acts`` counts the duplicates of each activity event (call, tip or live message). A delta is
   propagated only when an event's first copy is inserted or its last copy is deleted.
2. ``rooms`` stores each room's owner, live messages and active providers. Deltas are attributed to
   the owner, and an ownership change moves the room's messages and providers to the new owner.
3. ``users`` stores all inputs to a user's report row. Only affected users are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, sign, struct

from callmetrics.functions.aggregates import sum_or_zero
from callmetrics.operators.differences import net_row_weights
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import active, filter_live_messages
from callmetrics.plans.reports.members import spend_columns
from callmetrics.sources import Tables
from callmetrics.sources.dataset import declared_schema
from callmetrics.sources.parts import (
    PART_COLUMN,
    TOMBSTONE_COLUMN,
    WEIGHT_COLUMN,
    AppendTable,
    MultisetTable,
    UpsertTable,
    id_zone,
    make_id_filter,
)
from callmetrics.sources.scratch import workspace

SOURCE_TABLES = (
    "users",
    "members",
    "rooms",
    "room_providers",
    "room_messages",
    "audio_calls",
    "tips",
)

_ACCOUNT_SCHEMA = "member_name string, vip_level int, token_balance bigint"
_REPORT_SCHEMA = (
    f"user_id bigint, {_ACCOUNT_SCHEMA}, total_calls_made bigint, total_tokens_spent_on_calls bigint,"
    " total_tokens_spent_on_tips bigint, total_tokens_spent bigint, total_rooms_owned bigint,"
    " active_rooms_owned bigint, total_messages_in_rooms bigint,"
    " total_active_providers_in_rooms bigint"
)


class IncrementalMemberReport:
    """The ``member_room_activity`` report materialized in ``folder``, with legacy double counting.

    Steps are numbered and must be applied in order. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_state_table(name: str, key: str, *extra_fields: str) -> MultisetTable:
            schema = ", ".join(
                [f"{key} bigint, kind string, party bigint", *extra_fields]
            )
            return MultisetTable(spark, f"{folder}/counts/{name}", schema, key)

        self._spark = spark
        self._acts = make_state_table("acts", "act_id", "tokens int")
        self._rooms = make_state_table("rooms", "room_id")
        self._users = make_state_table("users", "user_id", _ACCOUNT_SCHEMA)
        zone = id_zone("user_id")
        self._rows = UpsertTable(
            spark, f"{folder}/rows", _REPORT_SCHEMA, ["user_id"], zone=zone
        )
        self._log = AppendTable(
            spark, f"{folder}/log", f"{_REPORT_SCHEMA}, {TOMBSTONE_COLUMN} boolean"
        )

    def steps(self) -> list[int]:
        """Return the numbers of the committed steps."""
        return self._log.parts()

    def read(self, step: int | None = None) -> DataFrame:
        """Return the report as of ``step``, defaulting to the last committed step."""
        return self._rows.read(
            before=1 + (max(self.steps(), default=-1) if step is None else step)
        )

    def history(self) -> DataFrame:
        """Return the rows ``updated`` or ``removed`` by each ``step_no`` after the first."""
        changelog = self._log.read(self.steps()[1:])
        change_expr = f"IF({TOMBSTONE_COLUMN}, 'removed', 'updated') AS change"
        value_cols = changelog.drop("user_id", TOMBSTONE_COLUMN, PART_COLUMN).columns
        return changelog.selectExpr(
            f"int({PART_COLUMN}) AS step_no", "user_id", change_expr, *value_cols
        )

    def start_from(self, tables: Tables) -> None:
        """Run the initial load (step 0), treating every source row as an insert."""
        self.apply(
            {
                name: tables[name].withColumn(WEIGHT_COLUMN, lit(1))
                for name in SOURCE_TABLES
            },
            0,
        )

    def apply(self, changes: Tables, step: int) -> None:
        """Apply weighted changes to any source tables, skipping a step that is already committed."""
        if step in self.steps():
            return
        deltas = {
            name: changes.get(name) or self._no_changes(name) for name in SOURCE_TABLES
        }
        if step == 0:
            self._fill(deltas)
        else:
            self._update(deltas, step)

    def _fill(self, deltas: Tables) -> None:
        """Write step 0. There is no prior state, so no merge with earlier counts is needed."""
        events = self._add_acts(deltas, 0).withColumn(
            WEIGHT_COLUMN, sign(WEIGHT_COLUMN).cast("bigint")
        )
        report = _report_rows(self._add_to_users(deltas, events, 0))
        rows = report.withColumn(TOMBSTONE_COLUMN, lit(False))
        self._rows.upsert(rows, 0)
        self._log.write(rows.limit(0), 0)

    def _update(self, deltas: Tables, step: int) -> None:
        with workspace(self._spark) as scratch:
            events = scratch.store(
                self._first_and_last_copies(self._add_acts(deltas, step), step)
            )
            user_filter = make_id_filter(
                self._add_to_users(deltas, events, step), "user_id"
            )
            recomputed = _report_rows(self._users.read(step + 1, user_filter))
            changed_rows = scratch.store(
                _diff_rows(self._rows.read(step, user_filter), recomputed)
            )
            self._rows.upsert(changed_rows, step)
            self._log.write(changed_rows, step)

    def _no_changes(self, name: str) -> DataFrame:
        return self._spark.createDataFrame(
            [], f"{declared_schema(name)}, {WEIGHT_COLUMN} int"
        ).limit(0)

    def _add_acts(self, deltas: Tables, step: int) -> DataFrame:
        """Write the net change in each event's multiplicity and return the stored deltas."""
        calls = deltas["audio_calls"]
        tips = deltas["tips"]
        messages = deltas["room_messages"]
        events = union_by_name(
            _select_with_kind(
                "call",
                calls,
                act_id="id",
                party="owner_user_id",
                tokens="total_cost_tokens",
            ),
            _select_with_kind(
                "tip",
                tips,
                act_id="id",
                party="sender_user_id",
                tokens="tip_amount_tokens",
            ),
            _select_with_kind(
                "message",
                filter_live_messages(messages),
                act_id="message_id",
                party="room_id",
            ),
        )
        return self._acts.add(net_row_weights(events.dropna(subset="party")), step)

    def _add_to_users(self, deltas: Tables, events: DataFrame, step: int) -> DataFrame:
        """Write each user's direct and owned-room deltas and return the stored deltas."""
        owner_deltas = self._credited_to_owners(deltas, events, step)
        return self._users.add(
            net_row_weights(
                union_by_name(_compute_direct_user_deltas(deltas, events), owner_deltas)
            ),
            step,
        )

    def _first_and_last_copies(self, event_deltas: DataFrame, step: int) -> DataFrame:
        """Return the distinct events that appear (weight 1) or disappear (weight -1) in this step."""
        prior_state = self._acts.read(
            step, make_id_filter(event_deltas, "act_id")
        ).withColumnRenamed(WEIGHT_COLUMN, "held")
        distinct_delta = sign(sum_or_zero("held") + sum_or_zero(WEIGHT_COLUMN)) - sign(
            sum_or_zero("held")
        )
        return (
            union_by_name(event_deltas, prior_state)
            .groupBy("act_id", "kind", "party", "tokens")
            .agg(distinct_delta.cast("bigint").alias(WEIGHT_COLUMN))
            .filter(f"{WEIGHT_COLUMN} != 0")
        )

    def _credited_to_owners(
        self, deltas: Tables, events: DataFrame, step: int
    ) -> DataFrame:
        """Write the room deltas and return the delta of the join between owners and room contents.

        Each side's delta is joined to the other side's state, and the weights are multiplied.
        """
        changes = union_by_name(
            _select_with_kind(
                "owner", deltas["rooms"], room_id="id", party="owner_user_id"
            ),
            _select_with_kind(
                "host",
                active(deltas["room_providers"]),
                room_id="room_id",
                party="provider_id",
            ),
            _select_with_kind(
                "message", events.filter("kind = 'message'"), room_id="party"
            ),
        )
        room_deltas = self._rooms.add(net_row_weights(changes), step)

        def join_owners(contents: DataFrame, owners: DataFrame) -> DataFrame:
            owner_weights = owners.filter("kind = 'owner'").selectExpr(
                "room_id", "party AS user_id", f"{WEIGHT_COLUMN} AS share"
            )
            return skew_safe_join(
                contents.filter("kind != 'owner'"), owner_weights, "room_id", "inner"
            ).selectExpr(
                "user_id",
                "kind",
                "party",
                f"{WEIGHT_COLUMN} * share AS {WEIGHT_COLUMN}",
            )

        if step == 0:
            return join_owners(room_deltas, room_deltas)
        prior_state = self._rooms.read(step, make_id_filter(room_deltas, "room_id"))
        return union_by_name(
            join_owners(room_deltas, union_by_name(prior_state, room_deltas)),
            join_owners(prior_state, room_deltas),
        )


def _select_with_kind(kind: str, rows: DataFrame, **columns: str) -> DataFrame:
    select_exprs = (
        f"{expr} AS {name}"
        for name, expr in {WEIGHT_COLUMN: WEIGHT_COLUMN, **columns}.items()
    )
    return rows.selectExpr(f"'{kind}' AS kind", *select_exprs)


def _compute_direct_user_deltas(deltas: Tables, events: DataFrame) -> DataFrame:
    """Return the deltas that apply to a user directly, rather than through a room's contents."""
    member_cols = {"vip_level": "vip_level", "token_balance": "bigint(token_balance)"}
    payments = events.filter("kind != 'message'").selectExpr(
        "party AS user_id",
        f"stack(2, kind, {WEIGHT_COLUMN}, kind || '_tokens', {WEIGHT_COLUMN} * tokens) AS (kind, {WEIGHT_COLUMN})",
    )
    return union_by_name(
        _select_with_kind("account", deltas["users"], user_id="id", member_name="name"),
        _select_with_kind(
            "member", deltas["members"], user_id="user_id", party="id", **member_cols
        ),
        _select_with_kind("room", deltas["rooms"], user_id="owner_user_id"),
        _select_with_kind(
            "active_room", active(deltas["rooms"]), user_id="owner_user_id"
        ),
        payments,
    )


def _report_rows(counts: DataFrame) -> DataFrame:
    alias_by_kind = {
        "call": "calls",
        "call_tokens": "call_tokens",
        "tip": "tips",
        "tip_tokens": "tip_tokens",
        "account": "accounts",
        "member": "member_rows",
        "room": "total_rooms_owned",
        "active_room": "active_rooms_owned",
        "message": "total_messages_in_rooms",
    }
    member_id = F.expr("IF(kind = 'member', party, NULL)")
    return (
        counts.groupBy("user_id")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{kind}', {WEIGHT_COLUMN}, 0)) AS {alias}")
                for kind, alias in alias_by_kind.items()
            ),
            F.expr(
                "count(IF(kind = 'host', party, NULL)) AS total_active_providers_in_rooms"
            ),
            F.max("member_name").alias("member_name"),
            *(
                min_by(name, member_id).alias(name)
                for name in ("vip_level", "token_balance")
            ),
        )
        .filter("accounts > 0 AND member_rows > 0")
        .select(
            *spend_columns(fanout=True),
            "total_rooms_owned",
            "active_rooms_owned",
            "total_messages_in_rooms",
            "total_active_providers_in_rooms",
        )
    )


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new or changed rows of ``after``, plus a tombstone for each deleted row."""
    value_struct = struct(*before.drop("user_id").columns)
    return (
        before.select("user_id", value_struct.alias("before"))
        .join(after.select("user_id", value_struct.alias("now")), "user_id", "full")
        .filter("NOT before <=> now")
        .selectExpr("user_id", "now.*", f"now IS NULL AS {TOMBSTONE_COLUMN}")
    )
