"""Reproduce the join fan-out (double counting) in the legacy earnings and spend metrics.

The legacy definition joins a parent to two independent child tables before aggregating, so each
child's sum is multiplied by the other child's row count. Teams still compare against those metrics,
so the reports support them (``fanout=True``) alongside the corrected ones (``fanout=False``). Both
are computed from one aggregate per child; the fanned-out rows are never materialized.
"""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit


def fanout_factor(other_count_col: str, fanout: bool) -> Column:
    """Return how many times each row of one child is counted, given the other child's row count."""
    return greatest(other_count_col, lit(1)) if fanout else lit(1)
