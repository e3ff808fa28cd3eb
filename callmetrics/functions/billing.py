"""Billing calculations using integer and exact decimal arithmetic.

The two payout formulas differ intentionally. A call leg's ``artist_earn`` deducts a flat 20% and
truncates once, at the end. The earnings reports truncate each leg to whole tokens and then deduct
the provider-specific fee. For example, price 7 for 100 seconds at a 20% fee gives 9 and 8.8.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit

from callmetrics.functions.clock import seconds_between
from callmetrics.model.tables import TIPS

MONEY_TYPE = "decimal(38,4)"

# Spark reduces the scale when a result's precision would exceed 38 digits. These types keep net
# amounts, and sums or differences of a few of them, below that limit.
_WHOLE_TOKENS_TYPE = "decimal(28,0)"
_RATE_TYPE = "decimal(6,4)"


def call_duration_seconds() -> Column:
    """Return the call duration; null if either timestamp is null, negative if they are reversed."""
    return seconds_between("start_time", "end_time")


def gross_tokens(price_col: str = "price_tokens") -> Column:
    """Return a leg's cost at the per-minute price in ``price_col``, truncated toward zero."""
    return expr(f"CAST({price_col} AS BIGINT) * duration_seconds div 60")


def flat_fee_payout() -> Column:
    """Return a leg's payout after the flat 20% fee. The divisor is 75 because 0.8 / 60 = 1 / 75."""
    return expr("CAST(price_tokens AS BIGINT) * duration_seconds div 75")


def deduct_provider_fee(tokens: Column) -> Column:
    """Deduct the provider-specific fee from whole ``tokens``, unrounded; null if either is null."""
    payout_rate = expr(f"CAST((100 - platform_fee_percentage) * 0.01 AS {_RATE_TYPE})")
    return tokens.cast(_WHOLE_TOKENS_TYPE) * payout_rate


def to_whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, truncating toward zero."""
    return call_function("div", seconds, lit(60))


def widen_to_decimal(column: str) -> Column:
    """Cast an integer column to decimal to avoid 64-bit overflow when multiplying it."""
    return col(column).cast(_WHOLE_TOKENS_TYPE)


def is_valid_tip_amount() -> Column:
    """Check that the tip amount is non-null and within the allowed range. Never returns null."""
    return expr(f"NOT ({TIPS.check_on('tip_amount_tokens').broken_when})")
