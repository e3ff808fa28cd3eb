"""Row-level diff between two loads of the dataset.

Rows are compared exactly on all stored columns: comparison is case-sensitive, whitespace-sensitive
and null-safe, and duplicate rows are counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, expr, inline, lit

from callmetrics.model import TABLES, Table
from callmetrics.operators.differences import net_row_weights, find_candidate_diff_rows
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources import Dataset, Tables
from callmetrics.sources.output import resolve_output_folder, replace_table
from callmetrics.sources.parts import WEIGHT_COLUMN
from callmetrics.sources.scratch import materialize

# Tag assignments use provider_id because a single range of tag ids would cover the whole table.
_RANGE_COLUMNS = {
    name: table.primary_key.columns[0] for name, table in TABLES.items()
} | {"provider_tag_assignments": "provider_id"}

_DIFF_KEY_COLUMNS = ["table_name", "row_key"]


def diff_tables(earlier: Tables, later: Tables) -> dict[str, DataFrame]:
    """Return the added and removed rows for each table in ``later``, with a signed ``weight``."""
    return {
        name: net_row_weights(df)
        for name, df in _find_diff_candidates(earlier, later).items()
    }


def compare_loads(
    spark: SparkSession, data_dir: str, later_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every key that a later load has added, removed or changed, and the columns that differ.

    ``rows_removed`` and ``rows_added`` count the rows remaining for a key after identical rows
    cancel out. Writes those rows in full to ``changes``, with the ``weight`` that
    ``apply_differences`` uses to transform the earlier table into the later one.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    datasets = Dataset(spark, data_dir), Dataset(spark, later_dir)
    # Opening a table validates its files, so open the tables concurrently.
    candidates = _find_diff_candidates(
        *(
            dict(zip(dataset, run_concurrently(spark, dataset.get, dataset)))
            for dataset in datasets
        )
    )

    def compare_table(table: Table) -> DataFrame:
        netted_df = materialize(
            candidates[table.name]
            .groupBy(*table.columns)
            .agg(
                F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
                expr(f"count_if({WEIGHT_COLUMN} < 0) AS earlier_rows"),
            )
        )
        diff_df = netted_df.filter(f"{WEIGHT_COLUMN} != 0").drop("earlier_rows")
        return _report_changed_keys(
            table, netted_df, replace_table(diff_df, f"{folder}/changes", table.name)
        )

    return union_by_name(*run_concurrently(spark, compare_table, TABLES.values()))


def _find_diff_candidates(earlier: Tables, later: Tables) -> dict[str, DataFrame]:
    return find_candidate_diff_rows(
        earlier, later, {name: _RANGE_COLUMNS[name] for name in later}
    )


def _row_key_columns(table: Table) -> list[Column]:
    key_parts = array(*table.primary_key.columns).cast("array<string>")
    return [
        lit(table.name).alias("table_name"),
        array_join(key_parts, "|", "").alias("row_key"),
    ]


def _cell_array(table: Table) -> Column:
    cell_structs = (
        f"named_struct('place', {position}, 'name', '{name}', 'value', string({name}))"
        for position, name in enumerate(table.columns)
    )
    return expr(f"array({', '.join(cell_structs)})")


def _report_changed_keys(
    table: Table, netted_df: DataFrame, diff_df: DataFrame
) -> DataFrame:
    """Build one table's change report from ``netted_df`` and its nonzero-weight rows, ``diff_df``."""
    key_changes = materialize(_summarize_key_changes(table, netted_df))
    is_unresolved = expr("change = 'changed' AND changed_columns IS NULL")
    if (
        unresolved_keys := key_changes.filter(is_unresolved).drop("changed_columns")
    ).isEmpty():
        return key_changes
    row_versions = diff_df.select(*_row_key_columns(table), "*")
    changed_columns = _find_changed_columns(
        table,
        skew_safe_join(
            row_versions,
            unresolved_keys.select(*_DIFF_KEY_COLUMNS),
            _DIFF_KEY_COLUMNS,
            "left_semi",
        ),
    )
    resolved_keys = unresolved_keys.join(
        changed_columns, _DIFF_KEY_COLUMNS, "left"
    ).fillna("", "changed_columns")
    return union_by_name(key_changes.filter(~is_unresolved), resolved_keys)


def _summarize_key_changes(table: Table, netted_df: DataFrame) -> DataFrame:
    """Return one row per differing key, with ``changed_columns`` where no value counts are needed.

    If a key's row count changed, every column's multiset of values changed too. If one row version
    replaced another, the two are compared column by column.
    """
    row_struct_sql = f"struct({', '.join(table.columns)})"
    column_diffs_sql = ", ".join(
        f"IF(_old.{c} <=> _new.{c}, NULL, '{c}')" for c in table.columns
    )
    changed_columns_sql = (
        "CASE WHEN change != 'changed' THEN NULL"
        f" WHEN rows_removed != rows_added THEN '{','.join(table.columns)}'"
        f" WHEN _versions = 2 THEN concat_ws(',', {column_diffs_sql}) END AS changed_columns"
    )
    return (
        netted_df.groupBy(*table.primary_key.columns)
        .agg(
            expr(
                "CASE 0 WHEN sum(earlier_rows) THEN 'added'"
                f" WHEN sum(earlier_rows + {WEIGHT_COLUMN}) THEN 'removed' ELSE 'changed' END AS change"
            ),
            expr(f"sum(greatest(-{WEIGHT_COLUMN}, 0)) AS rows_removed"),
            expr(f"sum(greatest({WEIGHT_COLUMN}, 0)) AS rows_added"),
            expr(f"count_if({WEIGHT_COLUMN} != 0) AS _versions"),
            expr(
                f"any_value(IF({WEIGHT_COLUMN} < 0, {row_struct_sql}, NULL), true) AS _old"
            ),
            expr(
                f"any_value(IF({WEIGHT_COLUMN} > 0, {row_struct_sql}, NULL), true) AS _new"
            ),
        )
        .filter("_versions > 0")
        .select(
            *_row_key_columns(table),
            "change",
            "rows_removed",
            "rows_added",
            expr(changed_columns_sql),
        )
    )


def _find_changed_columns(table: Table, row_versions: DataFrame) -> DataFrame:
    """Return each key's ``changed_columns``: those with a value whose net weight is nonzero."""
    changed_columns_sql = "array_join(sort_array(collect_set((place, name))).name, ',') AS changed_columns"
    cells = row_versions.select(
        *_DIFF_KEY_COLUMNS, WEIGHT_COLUMN, inline(_cell_array(table))
    )
    return (
        net_row_weights(cells)
        .groupBy(*_DIFF_KEY_COLUMNS)
        .agg(expr(changed_columns_sql))
    )
