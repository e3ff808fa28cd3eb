"""Row deletion that preserves referential integrity.

Deleting a user cascades to their member and provider rows. Every other foreign key restricts
deletion of the referenced row, so a reference to a provider row also blocks deleting its user.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from callmetrics.functions.text import matches_any
from callmetrics.model import TABLES, ForeignKey, Table, references_to
from callmetrics.model.tables import USERS
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.reports.publish import refresh_views
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import (
    resolve_output_folder,
    require_no_existing_tables,
    replace_table,
)
from callmetrics.sources.scratch import materialize


def _find_blocking_references(
    tables: Tables, parent: Table, candidate_ids: DataFrame
) -> Iterator[tuple[Table, ForeignKey, DataFrame]]:
    """For each restricting foreign key, yield the child rows that reference a row to be deleted.

    ``candidate_ids`` maps the ``id`` of each row to be deleted to the ``parent_id`` at the root of
    its cascade.
    """
    for child, key in references_to(parent):
        target_keys = candidate_ids.withColumnRenamed("id", key.column)
        child_rows = skew_safe_join(
            tables[child.name], target_keys, key.column, "inner"
        )
        if key.cascades:
            yield from _find_blocking_references(
                tables, child, child_rows.select("id", "parent_id")
            )
        else:
            yield child, key, child_rows


def _materialize_candidate_ids(candidates: DataFrame) -> DataFrame:
    """Materialize the ids to delete so the planner knows whether they can be broadcast."""
    return materialize(candidates.select("id").distinct()).selectExpr(
        "id", "id AS parent_id"
    )


def find_delete_blockers(
    tables: Tables, parent: Table, candidates: DataFrame
) -> DataFrame:
    """Find references that block deleting the ``parent`` rows whose ``id`` is in ``candidates``.

    Returns one row per ``parent_id`` and ``rule_name``, with the number of distinct ``child_rows``.
    """
    return (
        union_by_name(
            *(
                child_rows.select("parent_id", *child.identity)
                .distinct()
                .selectExpr("parent_id", f"'{key.name}' AS rule_name")
                for child, key, child_rows in _find_blocking_references(
                    tables, parent, _materialize_candidate_ids(candidates)
                )
            )
        )
        .groupBy("parent_id", "rule_name")
        .agg(count("*").alias("child_rows"))
    )


def filter_soft_deleted_users(users: DataFrame) -> DataFrame:
    return users.filter(matches_any("status", "deleted"))


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report references that block hard-deleting each soft-deleted user or their provider row."""
    dataset = Dataset(spark, data_dir)
    blockers = find_delete_blockers(
        dataset, USERS, filter_soft_deleted_users(dataset["users"])
    )
    return blockers.withColumnRenamed("parent_id", "user_id")


def _find_purge_candidates(tables: Tables) -> dict[str, DataFrame]:
    return {
        "rooms": tables["rooms"].filter(matches_any("status", "dissolved")),
        "audio_calls": tables["audio_calls"].filter(matches_any("status", "cancelled")),
        "provider_tag_catalog": tables["provider_tag_catalog"],
        "room_tag_catalog": tables["room_tag_catalog"],
    }


def restrict_delete_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report references that block purging dissolved rooms, cancelled calls and catalog tags."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        *(
            find_delete_blockers(dataset, TABLES[name], candidates).selectExpr(
                f"'{name}' AS table_name", "*"
            )
            for name, candidates in _find_purge_candidates(dataset).items()
        )
    )


def decide_deletions(tables: Tables, parent: Table, candidates: DataFrame) -> DataFrame:
    """Return the ``outcome`` and the number of rows to remove for each candidate ``parent_id``."""
    blocking_references = (
        child_rows.selectExpr("parent_id", "true AS blocks")
        for _, _, child_rows in _find_blocking_references(
            tables, parent, _materialize_candidate_ids(candidates)
        )
    )
    return materialize(
        union_by_name(
            candidates.selectExpr("id AS parent_id", "false AS blocks"),
            *blocking_references,
        )
        .groupBy("parent_id")
        .agg(
            expr("IF(bool_or(blocks), 'blocked', 'deleted') AS outcome"),
            expr("IF(bool_or(blocks), 0, count(*)) AS rows_removed"),
        )
    )


def purge(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the outcome for each purge candidate, and the four tables after the purge."""
    candidates = _find_purge_candidates(tables)
    table_decisions = run_concurrently(
        spark, lambda t: decide_deletions(tables, TABLES[t], candidates[t]), candidates
    )
    outcomes, updated_tables = [], {}
    for name, decisions in zip(candidates, table_decisions):
        deleted_ids = decisions.filter("outcome = 'deleted'").selectExpr(
            "parent_id AS id"
        )
        updated_tables[name] = skew_safe_join(
            tables[name], deleted_ids, "id", "left_anti"
        )
        outcomes.append(decisions.selectExpr(f"'{name}' AS table_name", "*"))
    return union_by_name(*outcomes), updated_tables


def purge_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete unreferenced dissolved rooms, cancelled calls and catalog tags.

    Writes ``rooms``, ``audio_calls`` and both tag catalogs. References are checked against the
    input tables, so a room whose last call is deleted in this run is kept until the next run.
    """
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    outcomes, updated_tables = purge(spark, Dataset(spark, data_dir))
    run_concurrently(
        spark,
        lambda name: replace_table(updated_tables[name], output_folder, name),
        updated_tables,
    )
    refresh_views(spark, output_folder)
    return outcomes


def delete_users(
    tables: Tables, candidates: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete each candidate user independently; a blocked user keeps all of their rows.

    Returns the outcome per ``user_id``, and the affected tables after deletion.
    """
    decisions = decide_deletions(tables, USERS, candidates)
    decisions = decisions.selectExpr("parent_id AS user_id", "outcome")
    deleted_ids = decisions.filter("outcome = 'deleted'").select("user_id")

    outcomes = decisions
    updated_tables = {
        "users": tables["users"].join(deleted_ids.toDF("id"), "id", "left_anti")
    }
    for child, key in references_to(USERS):
        if key.cascades:
            child_rows = tables[child.name]
            deleted_keys = deleted_ids.toDF(key.column)
            updated_tables[child.name] = child_rows.join(
                deleted_keys, key.column, "left_anti"
            ).select(*child_rows.columns)
            removed_counts = (
                skew_safe_join(child_rows, deleted_keys, key.column, "left_semi")
                .groupBy(col(key.column).alias("user_id"))
                .agg(count("*").alias(f"{child.name}_removed"))
            )
            outcomes = outcomes.join(removed_counts, "user_id", "left")
    return outcomes.fillna(0), updated_tables


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hard-delete soft-deleted users and their role rows, unless other rows still reference them.

    Writes ``users``, ``members`` and ``providers``. No other table changes, so
    ``Dataset(spark, output_dir, data_dir)`` is the full dataset after deletion. Fails if the output
    folder already contains any of these tables, since the deleted rows would remain readable there.
    """
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    require_no_existing_tables(spark, output_folder, ["users", "members", "providers"])
    dataset = Dataset(spark, data_dir)
    outcomes, updated_tables = delete_users(
        dataset, filter_soft_deleted_users(dataset["users"])
    )
    run_concurrently(
        spark,
        lambda name: replace_table(updated_tables[name], output_folder, name),
        updated_tables,
    )
    refresh_views(spark, output_folder)
    return outcomes
