"""The time cutoff that separates training data from the prediction period."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from callmetrics.functions.clock import timestamp_literal

DEFAULT_CUTOFF = datetime(2026, 6, 1)


def created_before(cutoff: datetime) -> Column:
    return col("created_at") < timestamp_literal(cutoff)
