"""Time-zone-independent arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert their input using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring, to_date, trunc

# The minimum timestamp. Offsets from it are never negative, so truncation always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_whole_seconds(time: str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01, dropping the fraction."""
    return expr(f"CAST({time} - {_EPOCH_SQL} AS BIGINT)")


def to_decimal_seconds(time: str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, as a decimal wide enough to sum safely."""
    return expr(f"CAST({time} - {_EPOCH_SQL} AS DECIMAL(28, 6))")


def seconds_between(start: str, end: str) -> Column:
    """Return the signed number of second boundaries crossed, e.g. 1 for 00.900 to 01.100."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def time_bucket(time: str, seconds: int) -> Column:
    """Return the index of the clock-aligned tumbling window of ``seconds`` containing ``time``."""
    return expr(f"CAST({time} - {_EPOCH_SQL} AS BIGINT) div {seconds}")


def hour_start(time: str) -> Column:
    return expr(
        f"CAST(to_date({time}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time}))"
    )


def week_start(time: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(to_date(time), "week")


def month_start(time: str) -> Column:
    return trunc(to_date(time), "month")


def month_label(time: str) -> Column:
    """Format the timestamp's month as ``YYYY-MM``."""
    return substring(to_date(time).cast("string"), 1, 7)
