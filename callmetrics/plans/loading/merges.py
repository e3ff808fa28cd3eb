"""Upsert submitted roster changes and recompute the providers' minutes counter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, negative, struct

from callmetrics.functions.aggregates import coalesce_zero
from callmetrics.functions.billing import to_whole_minutes
from callmetrics.functions.clock import to_decimal_seconds
from callmetrics.model import Table
from callmetrics.model.tables import PROVIDERS, ROOM_PROVIDERS
from callmetrics.operators.frames import run_concurrently
from callmetrics.plans.loading.submissions import (
    filter_table_changes,
    default_value_sql,
    latest_column_update,
    parse_submissions,
)
from callmetrics.plans.reports.providers import aggregate_leg_totals
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.scratch import materialize


def parse_changes(submitted_df: DataFrame, table: Table) -> DataFrame:
    """Parse changes to ``table``, flagging an incomplete primary key with the fault ``missing_key``."""
    missing_key_sql = " OR ".join(
        f"{name} IS NULL" for name in table.primary_key.columns
    )
    fault = expr(f"coalesce(fault, IF({missing_key_sql}, 'missing_key', NULL))")
    return parse_submissions(submitted_df, table).withColumn("fault", fault)


def get_latest_links(links_df: DataFrame) -> DataFrame:
    """Return the last updated row per room and provider, breaking ties by the smallest values."""
    key_columns = ROOM_PROVIDERS.primary_key.columns
    tiebreak_columns = ["user_id", "status", "tip_amount", "left_at"]
    other_columns = [
        name
        for name in ROOM_PROVIDERS.columns
        if name not in (*key_columns, *tiebreak_columns)
    ]
    age = negative(to_decimal_seconds("updated_at")).alias("age")
    return (
        links_df.groupBy(*key_columns)
        .agg(F.min(struct(age, *tiebreak_columns, *other_columns)).alias("link"))
        .select(*key_columns, "link.*")
        .select(*ROOM_PROVIDERS.columns)
    )


def merge_changes(
    target_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Upsert parsed changes in ``seq_no`` order into ``target_df``, which has one row per key.

    A change sets the columns it specifies, including explicit nulls, then sets ``updated_at`` to its
    ``received_at``. New keys start from the defaults as of their first change. Each row gets an
    ``outcome``: ``inserted``, ``updated`` or ``kept``. Reapplying the same changes alters no values.
    """
    key_columns = list(table.primary_key.columns)
    updatable_fields = [
        field
        for field in table.fields
        if field.name not in (*key_columns, "updated_at")
    ]
    updates_df = changes_df.groupBy(*key_columns).agg(
        min_by("received_at", "seq_no").alias("first_change_at"),
        max_by("received_at", "seq_no").alias("last_change_at"),
        *(
            latest_column_update(field.name).alias(f"new_{field.name}")
            for field in updatable_fields
        ),
    )
    value_exprs = (
        f"CASE WHEN new_{field.name} IS NOT NULL THEN new_{field.name}.value"
        f" WHEN is_stored THEN {field.name}"
        f" ELSE {default_value_sql(field, 'first_change_at')} END AS {field.name}"
        for field in updatable_fields
    )
    return (
        target_df.withColumn("is_stored", lit(True))
        .join(updates_df, key_columns, "full")
        .selectExpr(
            *key_columns,
            *value_exprs,
            "coalesce(last_change_at, updated_at) AS updated_at",
            "CASE WHEN last_change_at IS NULL THEN 'kept' WHEN is_stored THEN 'updated'"
            " ELSE 'inserted' END AS outcome",
        )
        .select(*table.columns, "outcome")
    )


def merge_roster_changes(tables: Tables) -> DataFrame:
    """Apply all valid changes and return one row per room and provider, with its ``outcome``."""
    changes_df = parse_changes(
        filter_table_changes(tables["inbound_rows"], ROOM_PROVIDERS), ROOM_PROVIDERS
    )
    target_df = get_latest_links(tables["room_providers"])
    return merge_changes(target_df, changes_df.filter("fault IS NULL"), ROOM_PROVIDERS)


def upsert_room_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the submitted changes into the room rosters, keyed on room and provider.

    Writes ``room_providers``. Invalid changes are written with their fault to
    ``quarantine/room_provider_changes``.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    dataset = Dataset(spark, data_dir)
    submitted_df = filter_table_changes(dataset["inbound_rows"], ROOM_PROVIDERS)
    changes_df = parse_changes(submitted_df, ROOM_PROVIDERS)
    merged_df = materialize(merge_roster_changes(dataset))

    invalid_df = (
        changes_df.filter("fault IS NOT NULL")
        .select(*submitted_df.columns, "fault")
        .distinct()
    )
    writes = [
        (merged_df.drop("outcome"), folder, "room_providers"),
        (invalid_df, f"{folder}/quarantine", "room_provider_changes"),
    ]
    run_concurrently(spark, lambda args: replace_table(*args), writes)
    refresh_views(spark, folder)
    return merged_df.drop("tip_received", "joined_at", "selected_at", "created_at")


def recompute_total_minutes(providers_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Recompute ``total_minutes`` from call legs, keeping the old value as ``stored_minutes``.

    Seconds are summed first and truncated to minutes once.
    """
    billed_seconds_df = aggregate_leg_totals(legs_df).selectExpr(
        "provider_id AS id", "seconds"
    )
    return (
        providers_df.withColumn("stored_minutes", col("total_minutes").cast("bigint"))
        .join(billed_seconds_df, "id", "left")
        .withColumn("total_minutes", to_whole_minutes(coalesce_zero("seconds")))
        .drop("seconds")
    )


def refresh_provider_minutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each provider's stale minutes counter from call legs and return old and new values.

    Writes ``providers`` with the counter as a bigint and all other columns unchanged.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    dataset = Dataset(spark, data_dir)
    recomputed_df = materialize(
        recompute_total_minutes(dataset["providers"], dataset["audio_call_providers"])
    )
    replace_table(recomputed_df.select(*PROVIDERS.columns), folder, "providers")
    refresh_views(spark, folder)
    return recomputed_df.selectExpr(
        "id AS provider_id",
        "stored_minutes",
        "total_minutes",
        "stored_minutes IS DISTINCT FROM total_minutes AS changed",
    )
