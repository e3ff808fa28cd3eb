"""Parse ``inbound_rows``: rows submitted as parallel arrays of column names and text cells.

An ``insert`` contains a new row with a subset of its table's columns. A ``change`` contains a primary
key and new values. A null cell is an explicit null, which is not the same as omitting the column.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, when

from callmetrics.functions.cells import try_cast_sql
from callmetrics.model import NOW, TABLES, Field, Table
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.running import with_row_number
from callmetrics.sources import Tables


def filter_inserts(inbound_df: DataFrame) -> DataFrame:
    return inbound_df.filter("batch_kind = 'insert'")


def filter_table_changes(inbound_df: DataFrame, table: Table) -> DataFrame:
    return inbound_df.filter(f"batch_kind = 'change' AND target_table = '{table.name}'")


def is_well_formed(tables: Iterable[Table] = TABLES.values()) -> Column:
    """Check that a row targets one of ``tables`` and lists distinct, known columns with one cell each.

    An insert must not specify the id that the load assigns.
    """
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN IF(batch_kind = 'insert',"
        f" {_field_names_sql(table.submitted_fields)}, {_field_names_sql(table.fields)})"
        for table in tables
    )
    # The intersection drops duplicate, null and unknown names, so any of them reduces its size.
    known_count_sql = f"array_size(array_intersect(column_names, CASE target_table {when_clauses} END))"
    return expr(
        f"({known_count_sql} = size(column_names) AND size(cells) = size(column_names)) IS TRUE"
    )


def _field_names_sql(fields: Iterable[Field]) -> str:
    return "array(" + ", ".join(f"'{field.name}'" for field in fields) + ")"


def names(column: str) -> str:
    """Return a SQL predicate for whether a row specifies ``column``."""
    return f"array_contains(column_names, '{column}')"


def default_text(field: Field, load_time: datetime) -> str | None:
    """Return the default value of an omitted column as text."""
    return load_time.isoformat(sep=" ") if field.default == NOW else field.default


def default_value_sql(field: Field, now_sql: str) -> str:
    """Return SQL for an omitted column's typed default, using ``now_sql`` as the current time."""
    if field.default == NOW:
        return now_sql
    return f"CAST({'NULL' if field.default is None else repr(field.default)} AS {field.type})"


def parse_submissions(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns (null if omitted) and a ``fault`` column for invalid rows.

    The fault is ``malformed``, or ``unconvertible`` if a cell cannot be cast to its column's type.
    """
    # Reorder the cells to match the schema once. Looking them up inside each cast would make the
    # generated code too long for the JVM to compile, and several times slower.
    ordered_cells_sql = (
        f"transform({_field_names_sql(table.fields)},"
        " wanted -> get(cells, int(array_position(column_names, wanted)) - 1)) AS lined_up"
    )
    cell_exprs = {
        field: f"lined_up[{index}]" for index, field in enumerate(table.fields)
    }
    cast_exprs = [
        f"{try_cast_sql(cell, field.type)} AS {field.name}"
        for field, cell in cell_exprs.items()
    ]
    cast_failed_sql = " OR ".join(
        f"({field.name} IS NULL AND {cell} IS NOT NULL)"
        for field, cell in cell_exprs.items()
    )
    fault = when(~is_well_formed([table]), "malformed").when(
        expr(cast_failed_sql), "unconvertible"
    )
    return (
        df.selectExpr("*", ordered_cells_sql)
        .selectExpr("*", *cast_exprs)
        .withColumn("fault", fault)
        .drop("lined_up")
    )


def with_defaults(parsed_df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Fill the columns omitted from parsed rows with their defaults. Explicit nulls stay null."""
    now_sql = f"TIMESTAMP_NTZ '{load_time.isoformat(sep=' ')}'"
    defaults = {
        field.name: default_value_sql(field, now_sql)
        for field in table.fields
        if field.default
    }
    return parsed_df.withColumns(
        {
            name: expr(f"IF({names(name)}, {name}, {value})")
            for name, value in defaults.items()
        }
    )


def highest_ids(tables: Tables) -> DataFrame:
    """Return the maximum assigned id of each ``target_table`` as ``highest``."""
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS target_table", f"max({id_column}) AS highest")
            for name, df in tables.items()
            if (id_column := TABLES[name].assigned_id)
        )
    )


def with_new_ids(
    df: DataFrame, max_ids_df: DataFrame, targets: Iterable[Table], order_by: list[str]
) -> DataFrame:
    """Return the rows whose target table assigns ids, with ``new_id`` continuing from its maximum.

    Ids are consecutive in ``order_by`` order, regardless of how the rows are partitioned.
    """
    id_table_names = [table.name for table in targets if table.assigned_id]
    if not id_table_names:
        return df.limit(0).withColumn("new_id", lit(None).cast("bigint"))
    eligible_df = df.filter(col("target_table").isin(id_table_names))
    # Safe to broadcast: max_ids_df has at most one row per model table.
    return (
        with_row_number(eligible_df, ["target_table"], order_by, "place")
        .join(broadcast(max_ids_df), "target_table", "left")
        .selectExpr(*df.columns, "coalesce(highest, 0) + place AS new_id")
    )


def latest_column_update(column: str) -> Column:
    """Aggregate parsed changes to the ``seq_no`` and ``value`` of the latest one that sets ``column``.

    Null if none does. Taking the latest value per column is equivalent to applying the changes in
    sequence, but needs no sort, so it allows partial aggregation before the shuffle.
    """
    update_sql = f"named_struct('seq_no', seq_no, 'value', {column})"
    return expr(f"max(IF({names(column)}, {update_sql}, NULL))")
