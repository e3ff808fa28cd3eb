"""Export the dataset as text and restore it, with control totals for reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_set, count, expr, lit

from callmetrics.model import TABLES
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.sources import Dataset, SchemaError, Tables, folders
from callmetrics.sources.dataset import COUNTER_COLUMNS, table_path
from callmetrics.sources.output import (
    resolve_output_folder,
    replace_folder,
    replace_table,
    stage_table,
    promote_staged_folder,
)
from callmetrics.sources.scratch import workspace
from callmetrics.sources.text_files import (
    HEADER_MISMATCH,
    read_text,
    text_path,
    write_text,
)

_TOTAL_TYPE = "decimal(38,2)"

# SQL templates for a value's contribution to its column total. Other types are summed directly.
_CHECKSUM_SQL_BY_TYPE = {
    "string": "length({})",
    "boolean": "int({})",
    "timestamp_ntz": "CAST({} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18,6)) * 1000000",
}

# The type each column type is cast to for distinct counts. All other types are cast to string.
_DISTINCT_COUNT_TYPES = {
    **dict.fromkeys(("boolean", "int", "bigint"), "bigint"),
    "timestamp_ntz": "timestamp_ntz",
}


def export_tables(
    spark: SparkSession,
    tables: Tables,
    folder: str,
    text_format: str,
    compression: str | None = None,
) -> None:
    """Write all rows unchanged, and list the 64-bit counter columns in ``wide_columns.txt``."""

    def write_table(name: str) -> None:
        write_text(
            tables[name], text_path(folder, name, text_format), text_format, compression
        )

    run_concurrently(spark, write_table, tables)
    wide_columns = [
        f"{name}.{column}"
        for name in tables
        for column in COUNTER_COLUMNS.get(name, ())
        if (column, "bigint") in tables[name].dtypes
    ]
    wide_columns_df = spark.range(1, numPartitions=1).select(
        lit(" ".join(wide_columns))
    )
    replace_folder(wide_columns_df, f"{folder}/wide_columns.txt", file_format="text")


def compute_column_totals(
    tables: Tables, precomputed_sums: DataFrame | None = None
) -> DataFrame:
    """Compute per-column rows ``loaded``, ``null_count``, exact ``distinct_values`` and ``total``.

    The total sums numeric values, true booleans, string lengths in code points or timestamps in
    epoch microseconds. Columns of empty tables get zeros. Pass ``precomputed_sums`` to avoid a
    table scan when all metrics except ``distinct_values`` are already known.
    """

    def compute_sums(name: str) -> DataFrame:
        metrics_df = tables[name].select(_column_sum_aggregates(tables[name]))
        return metrics_df.selectExpr(f"'{name}' AS table_name", "inline(figures)")

    join_keys = ["table_name", "column_name"]
    return (
        (precomputed_sums or union_by_name(*map(compute_sums, tables)))
        .join(_count_distinct_values(tables), join_keys, "left")
        .fillna(0, "distinct_values")
        .select(*join_keys, "loaded", "null_count", "distinct_values", "total")
    )


def _column_sum_aggregates(df: DataFrame) -> Column:
    """Build the ``figures`` aggregate, an array of each column's additive metrics."""
    metrics_sql = ", ".join(
        f"struct('{c}' AS column_name, count(*) AS loaded, count(*) - count({c}) AS null_count,"
        f" nvl(sum(CAST({_CHECKSUM_SQL_BY_TYPE.get(dtype, '{}').format(c)} AS {_TOTAL_TYPE})), 0) AS total)"
        for c, dtype in df.dtypes
    )
    return expr(f"array({metrics_sql}) AS figures")


def _observed_sums_to_df(
    spark: SparkSession, metrics_by_table: Mapping[str, Sequence[Row]]
) -> DataFrame:
    """Convert each table's observed metrics to a literal DataFrame with one row per column."""
    values_sql = ", ".join(
        f"('{name}', '{column}', {row_count}L, {null_count}L, CAST('{total}' AS {_TOTAL_TYPE}))"
        for name, column_metrics in metrics_by_table.items()
        for column, row_count, null_count, total in column_metrics
    )
    return spark.sql(
        f"VALUES {values_sql} AS sums(table_name, column_name, loaded, null_count, total)"
    )


def _count_distinct_values(tables: Tables) -> DataFrame:
    """Count ``distinct_values`` for each column that has at least one non-null value.

    Each value is shuffled in its native type, and only once per group of up to 64 columns of a
    table: the ``holders`` bitmask records which columns contain it. Each type gets a separate scan
    of its own columns, since a task would otherwise hold the values of all types at once.
    """
    column_groups = [
        (name, df.dtypes[start : start + 64])
        for name, df in tables.items()
        for start in range(0, len(df.columns), 64)
    ]

    def count_by_bitmask(value_type: str) -> DataFrame | None:
        unpivoted_dfs = []
        for group_index, (name, columns) in enumerate(column_groups):
            cells_sql = ", ".join(
                f"struct(shiftleft(1L, {position}) AS holders, CAST({c} AS {value_type}) AS value)"
                for position, (c, dtype) in enumerate(columns)
                if _DISTINCT_COUNT_TYPES.get(dtype, "string") == value_type
            )
            if cells_sql:
                unpivot_exprs = (
                    f"{group_index} AS number",
                    f"inline(array({cells_sql}))",
                )
                unpivoted_dfs.append(tables[name].selectExpr(*unpivot_exprs))
        if not unpivoted_dfs:
            return None
        grouped = (
            union_by_name(*unpivoted_dfs)
            .dropna(subset="value")
            .groupBy("number", "value")
        )
        return (
            grouped.agg(bit_or("holders").alias("holders"))
            .groupBy("number", "holders")
            .count()
        )

    def column_lookup_sql(name: str, columns: list[tuple[str, str]]) -> str:
        structs = (
            f"struct('{name}' AS table_name, '{c}' AS column_name, {position} AS place)"
            for position, (c, _) in enumerate(columns)
        )
        return f"array({', '.join(structs)})"

    count_dfs = map(count_by_bitmask, ("bigint", "timestamp_ntz", "string"))
    return (
        union_by_name(*(df for df in count_dfs if df is not None))
        .selectExpr(
            "*",
            f"inline(array({', '.join(column_lookup_sql(*group) for group in column_groups)})[number])",
        )
        .filter("bit_get(holders, place) = 1")
        .groupBy("table_name", "column_name")
        .agg(F.sum("count").alias("distinct_values"))
    )


def export_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    text_format: str = "csv",
    compression: str | None = None,
) -> DataFrame:
    """Write the 13 tables as CSV or JSON Lines and return the control totals a restore must match.

    ``compression`` names a codec such as ``gzip``, which is detected automatically on restore.
    """
    tables = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir)
    export_tables(spark, tables, folder, text_format, compression)
    return compute_column_totals(tables)


def restore_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_format: str = "csv",
) -> DataFrame:
    """Load a text export with the declared types, quarantine malformed records, and return totals.

    Writes the 13 tables and ``quarantine``, which holds each malformed record's table, file, raw
    bytes and reason. Rows that only violate a model rule are loaded unchanged. Raises
    ``SchemaError``, before any table is replaced, if a CSV header has its columns out of order.

    Valid records are parsed, aggregated and written in a single pass. Only files that contain
    malformed records are reread, all in one pass, to build the quarantine table.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    wide_columns_path = f"{data_dir}/wide_columns.txt"
    wide_columns = (
        spark.read.text(wide_columns_path).first()[0].split()
        if folders.exists(spark, wide_columns_path)
        else []
    )

    def resolve_types(name: str) -> dict[str, str]:
        declared_types = TABLES[name].types
        return {
            c: "bigint" if f"{name}.{c}" in wide_columns else declared_types[c]
            for c in declared_types
        }

    def parse_table(name: str, files: list[str] | None = None) -> DataFrame:
        path = text_path(data_dir, name, text_format)
        return read_text(spark, path, resolve_types(name), text_format, files)

    def load_to_staging(name: str) -> tuple[str, list[Row], DataFrame]:
        files_observation = Observation()
        sums_observation = Observation()
        parsed_df = parse_table(name).observe(
            files_observation, collect_set("file").alias("damaged_files")
        )
        valid_df = parsed_df.filter("reason IS NULL").select(*TABLES[name].columns)
        path = stage_table(
            valid_df.observe(sums_observation, _column_sum_aggregates(valid_df)),
            folder,
            name,
            compression="zstd",
        )
        reparsed_df = parse_table(name, files_observation.get["damaged_files"]).select(
            "file", "raw_text", "reason"
        )
        return (
            path,
            sums_observation.get["figures"],
            reparsed_df.selectExpr(f"'{name}' AS table_name", "*"),
        )

    def promote_table(name: str, path: str) -> DataFrame:
        promote_staged_folder(spark, path, table_path(folder, name))
        schema = ", ".join(map(" ".join, resolve_types(name).items()))
        return spark.read.schema(schema).parquet(table_path(folder, name))

    with workspace(spark) as scratch:
        staged_paths, metrics, reparsed_dfs = zip(
            *run_concurrently(spark, load_to_staging, TABLES)
        )
        combined_df = scratch.store(union_by_name(*reparsed_dfs))
        quarantine_df = replace_table(
            combined_df.dropna(subset="reason"), folder, "quarantine"
        )
    if header_mismatch := quarantine_df.filter(
        col("reason") == HEADER_MISMATCH
    ).first():
        raise SchemaError(
            f"{header_mismatch.file}: the columns are not in their declared order"
        )
    restored_tables = {
        name: promote_table(name, path) for name, path in zip(TABLES, staged_paths)
    }

    quarantine_counts = quarantine_df.groupBy("table_name").agg(
        count("*").alias("quarantined")
    )
    totals = compute_column_totals(
        restored_tables, _observed_sums_to_df(spark, dict(zip(TABLES, metrics)))
    )
    return totals.join(quarantine_counts, "table_name", "left").fillna(0, "quarantined")
