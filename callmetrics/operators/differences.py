"""Diff two versions of large tables without shuffling the unchanged rows.

Each version is reduced to one checksum per id range. Checksums are order-independent sums, so they
are aggregated map-side and identical rows cancel out. Only mismatched ranges are subdivided, and
only the mismatched ranges at the finest level are compared row by row. This is a Merkle tree; see
Merkle, "A Digital Signature Based on a Conventional Encryption Function" (1987).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from callmetrics.operators.frames import repeat_rows, union_by_name
from callmetrics.operators.joins import FILTER_KEYS, bloom_prefilter
from callmetrics.sources import Tables
from callmetrics.sources.parts import WEIGHT_COLUMN
from callmetrics.sources.scratch import materialize

# Range size at each tree level, in bits: 65,536 ids, then 16.
LEVELS = (16, 4)

_RANGE_KEYS = ["_table", "_range"]


def find_candidate_diff_rows(
    old_tables: Tables,
    new_tables: Tables,
    id_cols: Mapping[str, str],
    levels: Sequence[int] = LEVELS,
) -> dict[str, DataFrame]:
    """Return both versions' rows in mismatched ranges, with a ``weight`` of -1 (old) or 1 (new).

    ``id_cols`` maps each table to an integer column; null ids form a separate range. Each level
    takes one scan of the remaining candidate id span, for all tables together. The 128-bit
    checksums detect accidental changes and are not cryptographically secure.
    """
    signed_tables = {
        name: union_by_name(
            old_tables[name].withColumn(WEIGHT_COLUMN, lit(-1)),
            new_tables[name].withColumn(WEIGHT_COLUMN, lit(1)),
        )
        for name in id_cols
    }

    def with_range_keys(name: str, rows: DataFrame, bits: int) -> DataFrame:
        range_sql = f"bigint({id_cols[name]}) >> {bits}"
        return rows.selectExpr("*", f"'{name}' AS _table", f"{range_sql} AS _range")

    def build_span_filter(
        name: str, min_range: int | None, max_range: int | None, bits: int
    ) -> Column:
        id_col = col(id_cols[name])
        if min_range is None:
            return id_col.isNull()
        return id_col.isNull() | id_col.between(
            min_range << bits, ((max_range + 1) << bits) - 1
        )

    candidates = signed_tables
    for bits in levels:
        if not candidates:
            break
        mismatched = _find_mismatched_ranges(
            [with_range_keys(name, rows, bits) for name, rows in candidates.items()]
        )
        span_aggs = count("*"), F.min("_range"), F.max("_range")
        spans = mismatched.groupBy("_table").agg(*span_aggs).collect()
        # A saturated Bloom filter passes most rows, so in that case keep the coarser filters too.
        source = (
            candidates
            if sum(span[1] for span in spans) > FILTER_KEYS
            else signed_tables
        )
        in_span = {
            name: source[name].filter(build_span_filter(name, *span, bits))
            for name, _, *span in spans
        }
        ranges_by_table = {
            name: mismatched.filter(col("_table") == name) for name in in_span
        }
        candidates = {
            name: bloom_prefilter(
                with_range_keys(name, rows, bits), ranges_by_table[name]
            ).drop(*_RANGE_KEYS)
            for name, rows in in_span.items()
        }
    return {
        name: candidates.get(name, rows.limit(0))
        for name, rows in signed_tables.items()
    }


def net_row_weights(signed_df: DataFrame) -> DataFrame:
    """Sum ``weight`` per distinct row and drop rows whose net weight is zero."""
    summed = signed_df.groupBy(*signed_df.drop(WEIGHT_COLUMN).columns).agg(
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
    )
    return summed.filter(f"{WEIGHT_COLUMN} != 0")


def apply_differences(rows: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Apply a diff to ``rows``, adding or removing copies of each row according to ``weight``."""

    def expand_diff(sign: int) -> DataFrame:
        changes = diff_df.withColumn(WEIGHT_COLUMN, col(WEIGHT_COLUMN) * sign).filter(
            f"{WEIGHT_COLUMN} > 0"
        )
        return repeat_rows(changes, WEIGHT_COLUMN).select(*rows.columns)

    return rows.exceptAll(expand_diff(-1)).union(expand_diff(1))


def _find_mismatched_ranges(tables: Sequence[DataFrame]) -> DataFrame:
    sums = (
        union_by_name(*map(_with_row_hashes, tables))
        .groupBy(*_RANGE_KEYS)
        .sum("high1", "low1", "high2", "low2")
    )
    mismatch_sql = " OR ".join(
        f"`{name}` != 0" for name in sums.drop(*_RANGE_KEYS).columns
    )
    return materialize(sums.filter(mismatch_sql).select(*_RANGE_KEYS))


def _with_row_hashes(rows: DataFrame) -> DataFrame:
    """Compute two signed hashes per row, in 32-bit halves so billions sum without overflow."""
    # Spark's hash skips nulls, so without null flags a value moving to the next column is missed.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL"
        for name in rows.drop(WEIGHT_COLUMN, *_RANGE_KEYS).columns
    )
    hashed = rows.selectExpr(
        "*", *(f"xxhash64({n}, {hash_args}) AS _hash{n}" for n in (1, 2))
    )
    return hashed.selectExpr(
        *_RANGE_KEYS,
        *(f"{WEIGHT_COLUMN} * (_hash{n} >> 32) AS high{n}" for n in (1, 2)),
        *(f"{WEIGHT_COLUMN} * (_hash{n} << 32 >> 32) AS low{n}" for n in (1, 2)),
    )
