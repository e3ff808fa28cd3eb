"""Strict casting of raw string values to column types.

Spark's casts are more lenient than the input format allows (``1e3``, ``yes``, a date without a
time), so each value must match its type's regex before it is cast. Expressions are built as Spark
SQL strings because a load casts about a hundred columns, which is slow through the ``Column`` API.
"""

# Accepted input format for each type. Year 0000 is excluded because it is not a calendar year.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "boolean": "[01]",
    "decimal": "[+-]?[0-9]+([.][0-9]+)?",
    "timestamp_ntz": "(?!0000)[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}([.][0-9]{1,6})?",
}


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``data_type``, or null if invalid.

    Strings pass through unchanged. For other types, surrounding spaces are trimmed, decimals are
    rounded half away from zero to their scale, and out-of-range values become null.
    """
    if data_type == "string":
        return expr
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return rf"try_cast(IF({expr} RLIKE r'\A *{pattern} *\z', trim({expr}), NULL) AS {data_type})"
