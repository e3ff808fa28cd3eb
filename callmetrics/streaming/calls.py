"""Maintain the calls table from a stream of out-of-order partial updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from callmetrics.functions.billing import call_duration_seconds
from callmetrics.model.tables import AUDIO_CALLS
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import deduplicate_by_id
from callmetrics.plans.loading.merges import parse_changes
from callmetrics.plans.loading.submissions import (
    filter_table_changes,
    latest_column_update,
)
from callmetrics.sources.dataset import STORED_TYPES, declared_schema
from callmetrics.sources.parts import (
    AppendTable,
    UpsertTable,
    id_zone,
    zone_pruning_predicate,
)
from callmetrics.sources.scratch import Snapshots
from callmetrics.streaming.runner import TriggerConfig, StreamRun, deduplicate_stream

_UPDATABLE_COLUMNS = [field.name for field in AUDIO_CALLS.submitted_fields]


def current_calls_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of calls with all changes so far applied.

    Each updated column is stored with the ``seq_no`` that set it, so that a late change with a
    lower ``seq_no`` cannot overwrite it.
    """
    seq_no_schema = ", ".join(f"{name}_seq_no bigint" for name in _UPDATABLE_COLUMNS)
    schema = f"{declared_schema('audio_calls')}, changes bigint, {seq_no_schema}"
    return UpsertTable(spark, f"{folder}/calls", schema, ["id"], zone=id_zone("id"))


def rejected_changes_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the quarantine table of rejected call changes, with the reason in ``fault``."""
    schema = f"{declared_schema('inbound_rows')}, fault string"
    return AppendTable(spark, f"{folder}/quarantine", schema)


def apply_changes(calls_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply new, deduplicated changes to ``calls_df`` and return only the affected calls.

    Each column takes its value from the change with the highest ``seq_no`` that sets it, so arrival
    order does not matter.
    """
    updates_df = changes_df.groupBy("id").agg(
        count("*").alias("new_changes"),
        *(
            latest_column_update(name).alias(f"new_{name}")
            for name in _UPDATABLE_COLUMNS
        ),
    )
    value_exprs = (
        f"IF(new_{name} IS NULL OR new_{name}.seq_no < {name}_seq_no, {name}, new_{name}.value)"
        f" AS {name}"
        for name in _UPDATABLE_COLUMNS
    )
    seq_no_exprs = (
        f"greatest({name}_seq_no, new_{name}.seq_no) AS {name}_seq_no"
        for name in _UPDATABLE_COLUMNS
    )
    return calls_df.join(updates_df, "id").selectExpr(
        "id", *value_exprs, "changes + new_changes AS changes", *seq_no_exprs
    )


def stream_call_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply partial call updates as they arrive, in any order, and recompute the durations.

    Writes ``calls``, which is initialized from ``audio_calls``, and ``quarantine``.
    """
    job = StreamRun(spark, data_dir, output_dir, pace)
    calls_table = current_calls_table(spark, job.folder)
    quarantine_table = rejected_changes_table(spark, job.folder)
    calls_table.start_from(
        deduplicate_by_id(
            job.fixed["audio_calls"], "id", *_UPDATABLE_COLUMNS, expr("0L AS changes")
        )
    )
    change_snapshots = Snapshots(spark)
    call_snapshots = Snapshots(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = change_snapshots.save(parse_changes(batch_df, AUDIO_CALLS))
        valid_df = changes_df.filter("fault IS NULL")
        ids_df = valid_df.select("id").distinct()
        zone_predicate = zone_pruning_predicate(valid_df, "id")
        affected_calls_df = call_snapshots.save(
            calls_table.read(
                batch_id,
                lambda df: df.filter(zone_predicate).join(ids_df, "id", "left_semi"),
            )
        )
        calls_table.upsert(apply_changes(affected_calls_df, valid_df), batch_id)
        fault_expr = "coalesce(fault, IF(known, NULL, 'unknown_call')) AS fault"
        known_ids_df = affected_calls_df.selectExpr("id", "true AS known")
        validated_df = skew_safe_join(changes_df, known_ids_df, "id").selectExpr(
            *STORED_TYPES["inbound_rows"], fault_expr
        )
        quarantine_table.write(validated_df.filter("fault IS NOT NULL"), batch_id)

    raw_changes_df = filter_table_changes(job.arriving("inbound_rows"), AUDIO_CALLS)
    job.run(deduplicate_stream(raw_changes_df, "seq_no"), "append", process_batch)
    return calls_table.read().select(
        "id",
        "status",
        "start_time",
        "end_time",
        "total_cost_tokens",
        call_duration_seconds().alias("duration_seconds"),
        "changes",
    )
