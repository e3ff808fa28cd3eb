"""Read and write tables as lossless CSV or JSON Lines, isolating corruption to a single record.

Every record is exactly one line. This keeps large files splittable, and a record truncated inside a
quoted string cannot corrupt the records after it. Values use the same format as submitted data:
booleans as 0 and 1, and timestamps as ``YYYY-MM-DD HH:MM:SS.ffffff``.

CSV has a header and doubles its quotes. A null is an empty field and an empty string is ``""``.
Backslash, line feed, carriage return and NUL are written as ``\\\\``, ``\\n``, ``\\r`` and ``\\0``.
A JSON record includes every column, even if it is null.

Files can be compressed with gzip. Gzip is not splittable, so the number of records per file is
capped. Unlike a corrupt record, corruption in the compressed bytes makes the whole file unreadable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    get,
    is_valid_utf8,
    isnull,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from callmetrics.functions.cells import try_cast_sql
from callmetrics.sources.output import replace_folder

WRITER_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

_COMPRESSION_OPTIONS = {"zlib.compress.level": "THREE", "maxRecordsPerFile": 500_000}

# Rejection reason for a header line that lists the table's columns in a different order.
HEADER_MISMATCH = "other header"

_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}


def text_path(folder: str, table_name: str, text_format: str) -> str:
    if text_format not in WRITER_OPTIONS:
        raise ValueError(f"the format must be one of {', '.join(WRITER_OPTIONS)}")
    return f"{str(folder).rstrip('/')}/{table_name}.{text_format}"


def format_for_export(value: Column, data_type: str, text_format: str) -> Column:
    """Escape and cast ``value`` for Spark's CSV or JSON writer."""
    if data_type == "string" and text_format == "csv":
        for character, escape in {"\\": r"\\", **_ESCAPES}.items():
            value = replace(value, lit(character), lit(escape))
    return value.cast(
        {"boolean": "int", "timestamp_ntz": "string"}.get(data_type, data_type)
    )


def write_text(
    df: DataFrame, path: str, text_format: str, compression: str | None = None
) -> None:
    """Overwrite the directory ``path`` with ``df`` in the given text format."""
    columns = (
        format_for_export(col(name), dtype, text_format).alias(name)
        for name, dtype in df.dtypes
    )
    options = WRITER_OPTIONS[text_format]
    if compression:
        options = {**options, **_COMPRESSION_OPTIONS, "compression": compression}
    replace_folder(df.select(*columns), path, None, text_format, **options)


def read_text(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    text_format: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read all records, cast them to ``column_types`` and flag corrupt ones with a ``reason``.

    A corrupt record also has ``raw_text`` and ``file`` set. Its reason is ``not UTF-8``,
    ``malformed`` (not exactly one field per column), ``HEADER_MISMATCH``, or ``unconvertible``
    followed by the column that failed to cast. Materialize or observe the result before filtering
    it, or Spark repeats the parsing for every column in the predicate. ``files`` restricts the read
    to the given paths, as they appear in the ``file`` column.
    """
    columns = list(column_types)
    lines_df = spark.read.text(path).selectExpr(
        "value AS _line", "_metadata.file_path AS _file"
    )
    if files is not None:
        lines_df = lines_df.filter(col("_file").isin(*files) if files else lit(False))
    if text_format == "csv":
        lines_df = lines_df.filter(col("_line") != ",".join(columns))
    parsed_df = (
        _parse_csv_cells(lines_df, columns)
        if text_format == "csv"
        else _parse_json_cells(lines_df, columns)
    )

    cast_exprs = (
        f"{try_cast_sql(f'_cells[{i}]', column_types[name])} AS {name}"
        for i, name in enumerate(columns)
    )
    cast_failure_cases = " ".join(
        f"WHEN {name} IS NULL AND _cells[{i}] IS NOT NULL THEN 'unconvertible {name}'"
        for i, name in enumerate(columns)
    )
    is_reordered_header = (sort_array("_cells") == lit(sorted(columns))) & (
        col("_cells") != lit(columns)
    )
    reason = (
        when(~is_valid_utf8("_line"), "not UTF-8")
        .when(isnull("_cells"), "malformed")
        .when(isnull(columns[0]) & is_reordered_header, HEADER_MISMATCH)
        .otherwise(expr(f"CASE {cast_failure_cases} END"))
    )
    return (
        parsed_df.selectExpr("*", *cast_exprs)
        .withColumn("reason", reason)
        .selectExpr(
            *columns,
            "reason",
            "nvl2(reason, binary(_line), NULL) AS raw_text",
            "nvl2(reason, _file, NULL) AS file",
        )
    )


def _parse_csv_cells(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines with a strict regex, because Spark's CSV reader tolerates stray quotes."""

    def unescape(text: Column) -> Column:
        for character, escape in _ESCAPES.items():
            text = replace(text, lit(escape), lit(character))
        return text

    def parse_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        text = when(field.startswith('"'), unquoted).when(field != "", field)
        unescaped = array_join(transform(split(text, r"\\\\"), unescape), "\\")
        return when(field.contains("\\"), unescaped).otherwise(text)

    field_pattern = lit(r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),')
    fields = regexp_extract_all(concat("_line", lit(",")), field_pattern)
    is_well_formed = expr(
        f"size(_fields) = {len(columns)} AND array_join(_fields, ',') = _line"
    )
    cells = when(is_well_formed, transform("_fields", parse_field))
    return lines_df.withColumn("_fields", fields).withColumn("_cells", cells)


def _parse_json_cells(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line inside a JSON array, because Spark ignores anything after the first object."""
    objects = expr("from_json('[' || _line || ',{}]', 'array<map<string,string>>')")
    keys = sort_array(map_keys(get("_objects", 0)))
    is_well_formed = (size("_objects") == 2) & (keys == lit(sorted(columns)))
    cells = expr(
        "array(" + ", ".join(f"_objects[0]['{name}']" for name in columns) + ")"
    )
    return lines_df.withColumn("_objects", objects).withColumn(
        "_cells", when(is_well_formed, cells)
    )
