"""Joins and filters that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr, lit
from pyspark.sql.types import IntegralType

_ROUTE = "_route"

# Maximum number of 64-bit cells in the blocked Bloom filter. Each key sets three bits in one cell.
_FILTER_CELLS = 1 << 19
_BLOOM_HASH_SHIFTS = (40, 46, 52)

# Number of keys at which the false positive rate reaches about 1%.
FILTER_KEYS = 4 * _FILTER_CELLS


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``table`` that is not.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from the join's own shuffle and the next step does not rely on its
    partitioning. Joining to an aggregate on the same key, or grouping by that key afterwards,
    silently disables this. Joining on a derived key forces a dedicated shuffle for the join.

    Spark still broadcasts a side that it measures as small. ``how`` must not keep unmatched rows
    of ``table``. The join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if len(keys) == 1 and isinstance(table.schema[keys[0]].dataType, IntegralType):
        # Bitwise NOT is one-to-one, so it can replace the key; a single integer key sorts fastest.
        derived_key = bitwise_not(keys[0])
        join_keys = [_ROUTE]
        keyed_table = table.withColumn(_ROUTE, derived_key).drop(*keys)
    else:
        derived_key = F.hash(*keys)
        join_keys = [_ROUTE, *keys]
        keyed_table = table.withColumn(_ROUTE, derived_key)
    return (
        rows.withColumn(_ROUTE, derived_key)
        .join(keyed_table, join_keys, how)
        .drop(_ROUTE)
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the ``rows`` that match ``keys_df`` on all its columns, plus some false positives.

    The keys are broadcast as a Bloom filter of bounded size, so ``rows`` is never shuffled. The
    false positive rate rises beyond a few million keys, but there are no false negatives. Matching
    is null-safe, and the columns must have the same types on both sides.
    """
    probed, might_contain = _probe_bloom_filter(rows, keys_df, "inner")
    return probed.filter(might_contain).drop("_cell", "_bits")


def deduplicate_rows(
    rows: DataFrame,
    key: Sequence[str],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop exact duplicates, shuffling full rows only where the ``key`` may be duplicated.

    ``rows`` is read three times. ``materialize_fn`` computes the duplicate keys once and returns a
    scan of the result.
    """
    duplicate_keys = materialize_fn(
        rows.groupBy(*key).count().filter("count > 1").drop("count")
    )
    probed, might_contain = _probe_bloom_filter(rows, duplicate_keys, "left")
    unique_rows = probed.filter(~might_contain.eqNullSafe(True)).select(*rows.columns)
    return unique_rows.unionByName(bloom_prefilter(rows, duplicate_keys).distinct())


def _probe_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to their Bloom filter cells, and the membership predicate."""
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    cell_index = expr(f"{hash_sql} & {_FILTER_CELLS - 1}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in _BLOOM_HASH_SHIFTS
        )
    )
    bloom_filter = keys_df.groupBy(cell_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_cell", cell_index).join(
        broadcast(bloom_filter), "_cell", how
    )
    return probed, bitmask.bitwiseAND(col("_bits")) == bitmask


def filter_to_value_range(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Keep the ``rows`` whose ``column`` lies between its minimum and maximum in ``keys_df``.

    The bounds are pushed down to the Parquet reader, so only the relevant range of a log ordered
    by that column is read. If ``keys_df`` is empty, no rows are read.
    """
    bounds = keys_df.agg(F.min(column), F.max(column)).first()
    return rows.filter(col(column).between(*map(lit, bounds)))


def with_existence_flags(rows: DataFrame, **held: DataFrame) -> DataFrame:
    """Add a flag per keyword argument: whether the row matches that table on all its columns.

    The tables may contain duplicates and be far larger than ``rows``. Each is first filtered to
    the keys in ``rows``, so if ``rows`` is small and materialized, they are never shuffled.
    """
    flagged = rows
    for flag, table in held.items():
        keys = table.columns
        # Use an inner join: a semi join would be repeated for each branch if the table is a union.
        matched_keys = skew_safe_join(
            table, rows.select(*keys).distinct(), keys, "inner"
        ).distinct()
        flagged = skew_safe_join(
            flagged, matched_keys.withColumn(flag, lit(True)), keys
        )
    return flagged.fillna(False, list(held))
