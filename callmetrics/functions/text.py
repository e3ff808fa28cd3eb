"""Text normalization. Comparisons in the data model ignore only case and trailing spaces."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, rtrim, when

UNKNOWN = "unknown"


def normalize_text(column: str) -> Column:
    """Normalize text for comparison by trimming trailing spaces and applying Unicode lowercasing."""
    return lower(rtrim(column))


def matches_any(column: str, *values: str) -> Column:
    """Check whether the normalized text is one of the lowercase ``values``; null for null text."""
    return normalize_text(column).isin(*values)


def normalize_label(column: str, values: Sequence[str]) -> Column:
    """Return the normalized text if it is one of ``values``, otherwise ``unknown``."""
    return when(matches_any(column, *values), normalize_text(column)).otherwise(UNKNOWN)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
