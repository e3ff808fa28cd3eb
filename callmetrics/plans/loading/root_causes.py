"""Root cause analysis for the rows rejected by a rebuild.

Rejections cascade: one misspelled status rejects an account, along with its rooms, their calls and
those calls' legs. The quarantine lists these descendants as orphans. Following each orphan's violated
foreign key upwards leads to the row that needs fixing, or to an id that is missing from the export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from callmetrics.functions.rules import row_key
from callmetrics.model import TABLES, Table, load_order
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.plans.loading.rebuild import validate_all
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.scratch import Workspace, workspace

# Placeholder rule name for a root row that is missing from the export.
ABSENT = "absent"

_ROOT_KEY_COLUMNS = ["root_table", "root_key"]
_TOKEN_COLUMNS = {"audio_calls": "total_cost_tokens", "tips": "tip_amount_tokens"}


def trace_rejections(scratch: Workspace, validated_tables: Tables) -> DataFrame:
    """Return each rejected row with its root's table, key and rule, and its ``depth`` below it.

    ``validated_tables`` holds tables with a ``broken_rule`` column, such as a stored quarantine.
    A row that violates anything but a foreign key is its own root. An orphan is traced through the
    foreign key it was rejected for. If several rejected parents share that id, the alphabetically
    first rule is used.

    Only keys are shuffled, once per level of the model, and a parent may have any number of rows.
    """
    rejected_df = scratch.store(
        union_by_name(
            *(
                _select_rejected_rows(validated_tables[name], TABLES[name])
                for name in validated_tables
            )
        )
    )
    parent_table_names = {
        fk.parent for table in TABLES.values() for fk in table.foreign_keys
    }
    parents_df = scratch.store(
        rejected_df.filter(col("table_name").isin(*sorted(parent_table_names)))
        .groupBy(*_ROOT_KEY_COLUMNS)
        .agg(F.min(struct("root_rule", "parent")).alias("above"))
    )
    resolved_dfs = []
    for _ in load_order()[1:]:
        resolved_dfs.append(rejected_df.filter("parent IS NULL"))
        unresolved_df = (
            rejected_df.filter("parent IS NOT NULL")
            .drop(*_ROOT_KEY_COLUMNS)
            .select("*", "parent.*")
        )
        updated_cols = {
            "root_rule": coalesce("above.root_rule", lit(ABSENT)),
            "parent": col("above.parent"),
            "depth": col("depth") + 1,
        }
        rejected_df = scratch.store(
            skew_safe_join(unresolved_df, parents_df, _ROOT_KEY_COLUMNS)
            .withColumns(updated_cols)
            .drop("above")
        )
    return union_by_name(*resolved_dfs, rejected_df).drop("parent")


def summarize_losses_by_root(traces_df: DataFrame) -> DataFrame:
    """Aggregate the rejected rows, dependent rows, and call and tip tokens for each root cause."""

    def sum_tokens_sql(table_name: str) -> str:
        return f"coalesce(sum(tokens) FILTER (WHERE table_name = '{table_name}'), 0)"

    return traces_df.groupBy(*_ROOT_KEY_COLUMNS, "root_rule").agg(
        expr("count(*) AS rows_lost"),
        expr("count_if(depth > 0) AS dependent_rows"),
        expr("max(depth) AS depth"),
        expr(f"{sum_tokens_sql('audio_calls')} AS call_tokens"),
        expr(f"{sum_tokens_sql('tips')} AS tip_tokens"),
    )


def rejection_root_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the root causes of a rebuild's rejections, with the rows and tokens lost to each.

    Each distinct rejected row is attributed to exactly one root, so the totals reconcile with the
    quarantine. A row with several violations is attributed to the first, but loads only once all
    are fixed. Writes ``rejection_traces`` with one row per rejected row, and loads no data.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    with workspace(spark) as scratch:
        traces_df = trace_rejections(
            scratch, validate_all(spark, scratch, Dataset(spark, data_dir))
        )
        return summarize_losses_by_root(
            replace_table(traces_df, folder, "rejection_traces")
        )


def _select_rejected_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the rejected rows, each as its own root, with the missing ``parent`` for orphans."""
    parent = lit(None).cast("struct<root_table string, root_key string>")
    for fk in table.foreign_keys:
        parent_ref = expr(
            f"struct('{fk.parent}' AS root_table, string({fk.column}) AS root_key)"
        )
        parent = when(col("broken_rule") == fk.name, parent_ref).otherwise(parent)
    return (
        validated_df.filter("broken_rule IS NOT NULL")
        .withColumn("parent", parent)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key(table)} AS row_key",
            "broken_rule",
            f"bigint({_TOKEN_COLUMNS.get(table.name, 'NULL')}) AS tokens",
            f"'{table.name}' AS root_table",
            f"{row_key(table)} AS root_key",
            "broken_rule AS root_rule",
            "0 AS depth",
            "parent",
        )
    )
