"""Join the call and leg streams into billing lines, regardless of which side arrives first.

A new leg is billed immediately if its call is in ``known_calls``. Otherwise it is buffered in
``early_legs`` until that call arrives. Both tables are partitioned by call id range and compacted
periodically, so a micro-batch reads a bounded number of parts, and only the zones it needs. A
stream-stream join would keep every call and leg in state, and could not split a skewed key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, monotonically_increasing_id

from callmetrics.functions.billing import flat_fee_payout, gross_tokens
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources.parts import (
    PART_COLUMN,
    TOMBSTONE_COLUMN,
    AppendTable,
    UpsertTable,
    id_zone,
    zone_pruning_predicate,
)
from callmetrics.sources.scratch import Snapshots
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream

_CALL_COLUMNS = ["audio_call_id", "room_id", "owner_user_id"]
_CALL_SCHEMA = "audio_call_id bigint, room_id bigint, owner_user_id bigint"
_LEG_COLUMNS = [
    "audio_call_id",
    "provider_id",
    "price_tokens",
    "duration_seconds",
    "leg_no",
]
_LEG_SCHEMA = (
    "audio_call_id bigint, provider_id bigint, price_tokens int, duration_seconds int,"
    " leg_no array<bigint>"
)


def billing_lines_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the billing lines table, with one row per distinct leg whose call has arrived."""
    schema = (
        "audio_call_id bigint, provider_id bigint, room_id bigint, owner_user_id bigint,"
        " duration_seconds int, gross_tokens bigint, artist_earn bigint"
    )
    return AppendTable(spark, f"{folder}/billing_lines", schema)


def build_billing_lines(matched_legs_df: DataFrame) -> DataFrame:
    """Build billing lines from legs already joined to their call's room and payer."""
    return matched_legs_df.select(
        "audio_call_id",
        "provider_id",
        "room_id",
        "owner_user_id",
        "duration_seconds",
        gross_tokens().alias("gross_tokens"),
        flat_fee_payout().alias("artist_earn"),
    )


class _CallLegJoiner:
    """Joins each micro-batch of new calls and legs into billing lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_state_table(name: str, schema: str, *extra_keys: str) -> UpsertTable:
            path = f"{folder}/{name}"
            zone = id_zone("audio_call_id")
            return UpsertTable(
                spark, path, schema, ["audio_call_id", *extra_keys], zone=zone
            )

        self._lines = billing_lines_table(spark, folder)
        self._known_calls = make_state_table("known_calls", _CALL_SCHEMA)
        self._early_legs = make_state_table("early_legs", _LEG_SCHEMA, "leg_no")
        self._arrivals = Snapshots(spark)
        self._outcomes = Snapshots(spark)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        leg_no = array(lit(batch_id), monotonically_increasing_id())
        staged_df = self._arrivals.save(batch_df.withColumn("leg_no", leg_no))
        calls_df = staged_df.filter("is_call").select(*_CALL_COLUMNS)
        legs_df = staged_df.filter("NOT is_call").select(*_LEG_COLUMNS)
        zone_predicate = zone_pruning_predicate(staged_df, "audio_call_id")

        def read_matching(table: UpsertTable, probe_df: DataFrame) -> DataFrame:
            ids_df = probe_df.select("audio_call_id").distinct()
            return table.read(
                batch_id,
                lambda df: skew_safe_join(
                    df.filter(zone_predicate), ids_df, "audio_call_id", "left_semi"
                ),
            )

        known_calls_df = union_by_name(
            calls_df, read_matching(self._known_calls, legs_df)
        ).withColumn("billed", lit(True))
        released_legs_df = read_matching(self._early_legs, calls_df).withColumn(
            TOMBSTONE_COLUMN, lit(True)
        )
        joined_df = self._outcomes.save(
            skew_safe_join(
                union_by_name(legs_df, released_legs_df),
                known_calls_df,
                "audio_call_id",
            )
        )

        self._known_calls.upsert(calls_df, batch_id)
        self._lines.write(build_billing_lines(joined_df.filter("billed")), batch_id)
        early_leg_changes_df = joined_df.filter(f"billed IS NULL OR {TOMBSTONE_COLUMN}")
        self._early_legs.upsert(
            early_leg_changes_df.select(*_LEG_COLUMNS, TOMBSTONE_COLUMN), batch_id
        )


def stream_call_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the call and leg streams into billing lines, with no limit on how late either arrives.

    Writes ``billing_lines``, ``known_calls`` and ``early_legs``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    calls_df = job.arriving("audio_calls").withColumnRenamed("id", "audio_call_id")
    events_df = union_by_name(
        calls_df.selectExpr(*_CALL_COLUMNS, "true AS is_call"),
        job.arriving("audio_call_providers").selectExpr("*", "false AS is_call"),
    )
    job.run(
        deduplicate_stream(events_df), "append", _CallLegJoiner(spark, job.folder).store
    )
    return billing_lines_table(spark, job.folder).read().drop(PART_COLUMN)
