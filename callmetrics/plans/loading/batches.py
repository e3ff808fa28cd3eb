"""Validate insert batches. Each batch is accepted or rejected as a whole.

All batches are validated together, with the same outcome as applying them sequentially in
``batch_id`` order. Only batches that insert the same key depend on each other.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)

from callmetrics.functions.rules import violates_any_rule
from callmetrics.model import RowRule, Table
from callmetrics.operators.claims import find_losing_claimants
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join, deduplicate_rows
from callmetrics.plans.loading.key_index import (
    KeyIndex,
    get_natural_keys,
    encode_key,
    encode_parent_key,
)
from callmetrics.plans.loading.submissions import (
    parse_submissions,
    with_defaults,
    with_new_ids,
)
from callmetrics.sources.scratch import materialize

BATCH_KEY_COLUMNS = ["batch_id", "target_table"]
ACCEPTED = "accepted"

# In order of precedence: a batch gets the first verdict that applies to any of its rows.
VERDICTS = ["malformed", "unconvertible", "rule", "orphan", "duplicate", ACCEPTED]


def validate_batches(
    staged: DataFrame, row_results: DataFrame, index: KeyIndex, targets: Sequence[Table]
) -> DataFrame:
    """Add the batch ``verdict`` and a ``new_id`` to each staged row from ``inspect_rows``.

    Parents must be in the ``index``; rows accepted in the same load do not count as parents. Rows
    for a table that is not among ``targets`` are malformed.
    """
    verdicts = materialize(_validate_batches_independently(row_results, index))
    if any(get_natural_keys(table) for table in targets):
        verdicts = _resolve_batch_conflicts(verdicts, row_results)

    validated = skew_safe_join(
        staged.drop("target"), verdicts, BATCH_KEY_COLUMNS, "inner"
    )
    accepted = validated.filter(f"verdict = '{ACCEPTED}'").select(
        *BATCH_KEY_COLUMNS, "seq_no"
    )
    new_ids = with_new_ids(
        accepted, index.highest_ids(), targets, ["batch_id", "seq_no"]
    )
    return validated.join(new_ids.select("seq_no", "new_id"), "seq_no", "left")


def inspect_rows(
    submitted: DataFrame, targets: Sequence[Table], load_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows and their row-level validation results.

    Each result has the row's ``fault``, if any, and the ``keys`` it references or inserts.
    """
    is_target = col("target_table").isin([table.name for table in targets])
    deduplicated = deduplicate_rows(submitted, ["seq_no"], materialize)
    staged = materialize(
        deduplicated.withColumn("target", when(is_target, col("target_table"))),
        partition_by="target",
    )
    row_results = union_by_name(
        staged.filter("target IS NULL").selectExpr(
            *BATCH_KEY_COLUMNS, "seq_no", "'malformed' AS fault"
        ),
        *(
            _inspect_table_rows(staged.filter(f"target = '{t.name}'"), t, load_time)
            for t in targets
        ),
    )
    return staged, materialize(row_results)


def find_key_conflicts(row_results: DataFrame, index: KeyIndex) -> DataFrame:
    """Find each ``key`` that makes an otherwise valid row an orphan or a stored row's duplicate."""
    valid_rows = row_results.filter("fault IS NULL")
    row_keys = valid_rows.select(*BATCH_KEY_COLUMNS, "seq_no", inline("keys"))
    key_lookups = index.answered(
        row_keys.selectExpr("key", "claimed", "NOT claimed AS needed")
    )
    # Conflicts are usually few. Materializing them lets the planner see when it can skip a shuffle.
    conflicts = materialize(
        key_lookups.filter("IF(held, claimed, needed)").select("key", "held")
    )
    return (
        skew_safe_join(row_keys, conflicts, "key")
        .filter("claimed = (key IS NOT NULL AND held)")
        .withColumn("fault", expr("IF(claimed, 'duplicate', 'orphan')"))
    )


def _inspect_table_rows(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    foreign_keys = [
        (key.name, encode_parent_key(key), False) for key in table.foreign_keys
    ]
    natural_keys = [
        (key.name, encode_key(table, key), True) for key in get_natural_keys(table)
    ]
    key_structs = (
        struct(
            lit(name).alias("rule_name"),
            key.alias("key"),
            lit(claimed).alias("claimed"),
        )
        for name, key, claimed in foreign_keys + natural_keys
    )
    return with_defaults(parse_submissions(df, table), table, load_time).select(
        *BATCH_KEY_COLUMNS,
        "seq_no",
        coalesce(
            "fault",
            when(violates_any_rule(_rules_for_submitted_columns(table)), "rule"),
        ).alias("fault"),
        array(*key_structs).alias("keys"),
    )


def _rules_for_submitted_columns(table: Table) -> list[RowRule]:
    return [rule for rule in table.row_rules if rule.column != table.assigned_id]


def _validate_batches_independently(
    row_results: DataFrame, index: KeyIndex
) -> DataFrame:
    """Compute each batch's ``verdict``, ignoring conflicts with other batches."""
    table_conflicts = find_key_conflicts(row_results, index).select(
        *BATCH_KEY_COLUMNS, "fault"
    )
    in_batch_duplicates = (
        _extract_claimed_keys(row_results)
        .groupBy(*BATCH_KEY_COLUMNS, "key")
        .count()
        .filter("count > 1")
        .selectExpr(*BATCH_KEY_COLUMNS, "'duplicate' AS fault")
    )
    precedence = lit(VERDICTS)
    verdict_rank = F.min(array_position(precedence, coalesce("fault", lit(ACCEPTED))))
    return (
        union_by_name(
            row_results.select(*BATCH_KEY_COLUMNS, "fault"),
            table_conflicts,
            in_batch_duplicates,
        )
        .groupBy(*BATCH_KEY_COLUMNS)
        .agg(element_at(precedence, verdict_rank.cast("int")).alias("verdict"))
    )


def _extract_claimed_keys(row_results: DataFrame) -> DataFrame:
    return (
        row_results.filter("fault IS NULL")
        .select(*BATCH_KEY_COLUMNS, inline("keys"))
        .filter("claimed")
    )


def _resolve_batch_conflicts(verdicts: DataFrame, row_results: DataFrame) -> DataFrame:
    """Reject batches that insert the same key as an earlier accepted batch."""
    valid_batches = verdicts.filter(f"verdict = '{ACCEPTED}'")
    claimed_keys = skew_safe_join(
        _extract_claimed_keys(row_results),
        valid_batches,
        BATCH_KEY_COLUMNS,
        "left_semi",
    )
    rejected_batches = find_losing_claimants(
        claimed_keys.selectExpr("target_table AS queue", "batch_id AS claimant", "key")
    ).selectExpr("queue AS target_table", "claimant AS batch_id", "true AS lost")
    return verdicts.join(rejected_batches, BATCH_KEY_COLUMNS, "left").selectExpr(
        *BATCH_KEY_COLUMNS, "IF(lost, 'duplicate', verdict) AS verdict"
    )
