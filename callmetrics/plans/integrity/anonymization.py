"""PII redaction that preserves the rows referenced by calls, tips and rooms."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    when,
)

from callmetrics.functions.clock import timestamp_literal
from callmetrics.functions.text import normalize_text, matches_any
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.facts import DEFAULT_LOAD_TIME, deduplicate_by_id
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import (
    resolve_output_folder,
    require_no_existing_tables,
    replace_table,
)
from callmetrics.sources.scratch import materialize

ERASED_PLACEHOLDER = "[erased]"

# Columns to redact. Nullable columns are set to null, and required columns to a placeholder.
PII_COLUMNS = {
    "users": ("name", "email", "password", "phone"),
    "members": ("nickname",),
    "providers": ("display_name", "bio", "avatar_url"),
    "room_messages": ("message", "media", "gift_data"),
}


def anonymize(
    tables: Tables, run_time: datetime
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a summary per soft-deleted account, and the four tables with its PII redacted.

    The soft-deleted ids are materialized first, so messages are scanned without a shuffle as long
    as those ids are few enough to broadcast.
    """
    users = tables["users"]
    is_deleted = matches_any("status", "deleted").eqNullSafe(True)
    placeholder_email = concat(
        lit("user"),
        "id",
        lit(f"@{_find_unused_email_domain(users.filter(~is_deleted))}"),
    )
    deleted_accounts = materialize(
        users.filter(is_deleted)
        .select("id", placeholder_email)
        .toDF("user_id", "email")
    )
    deletion_flags = deleted_accounts.selectExpr("user_id", "true AS marked")

    def redact_table(name: str, **overrides: Column) -> DataFrame:
        df = tables[name]
        if name == "users":
            flagged_df = df.withColumn("marked", is_deleted)
        else:
            flagged_df = skew_safe_join(df, deletion_flags, "user_id")
        replacements = dict.fromkeys(PII_COLUMNS[name], lit(None)) | overrides
        updates = {
            c: when(col("marked"), value).otherwise(col(c))
            for c, value in replacements.items()
        }
        return flagged_df.withColumns(updates).select(*df.columns)

    message_overrides = {
        "message": lit(ERASED_PLACEHOLDER),
        "deleted_at": coalesce("deleted_at", timestamp_literal(run_time)),
    }
    redacted_tables = {
        "users": redact_table(
            "users", email=placeholder_email, password=lit(ERASED_PLACEHOLDER)
        ),
        "members": redact_table("members"),
        "providers": redact_table("providers"),
        "room_messages": redact_table("room_messages", **message_overrides),
    }
    return _summarize_anonymization(tables, deleted_accounts), redacted_tables


def anonymize_deleted_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Redact the PII and chat messages of soft-deleted accounts without removing any rows.

    Writes ``users``, ``members``, ``providers`` and ``room_messages``. The job is idempotent:
    running it on its own output changes nothing. It fails if the output folder already contains
    any of these tables, since the original PII would remain readable there.
    """
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    require_no_existing_tables(spark, output_folder, PII_COLUMNS)
    summary, redacted_tables = anonymize(Dataset(spark, data_dir), run_time)
    run_concurrently(
        spark,
        lambda name: replace_table(redacted_tables[name], output_folder, name),
        redacted_tables,
    )
    refresh_views(spark, output_folder)
    return summary


def _find_unused_email_domain(users: DataFrame) -> str:
    """Return the first of erased0.invalid, erased1.invalid, ... that no email in ``users`` uses."""
    suffix = regexp_extract(
        normalize_text("email"), r"@erased([0-9]{1,18})\.invalid$", 1
    )
    used_suffixes = users.select(suffix.try_cast("bigint").alias("number")).dropna()
    candidates = used_suffixes.selectExpr("number + 1 AS number").union(
        users.sparkSession.range(1)
    )
    return f"erased{candidates.subtract(used_suffixes).agg(F.min('number')).first()[0]}.invalid"


def _summarize_anonymization(tables: Tables, accounts: DataFrame) -> DataFrame:
    def select_account_rows(
        name: str, id_column: str, *extra_columns: Column
    ) -> DataFrame:
        account_rows = skew_safe_join(
            tables[name], accounts.select("user_id"), "user_id", "inner"
        )
        return deduplicate_by_id(
            account_rows, col(id_column).alias(name), "user_id", *extra_columns
        )

    messages = select_account_rows(
        "room_messages", "message_id", isnull("deleted_at").alias("was_live")
    )
    counts = (
        union_by_name(
            select_account_rows("members", "id"),
            select_account_rows("providers", "id"),
            messages,
        )
        .groupBy("user_id")
        .agg(
            count("members").alias("member_rows"),
            count("providers").alias("provider_rows"),
            count("room_messages").alias("messages"),
            count_if("was_live").alias("messages_hidden"),
        )
    )
    return accounts.join(counts, "user_id", "left").fillna(0)
