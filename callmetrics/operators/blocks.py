"""Count violations of many keys and functional dependencies at once, in blocks of adjacent rows.

A rule's violation count is the minimum number of rows to remove for it to hold exactly. Violations
within a block are also violations in the full table, so the sum over all blocks is a lower bound.
It is exact if no group spans multiple blocks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Arrow batches are buffered into a block until it reaches either of these limits.
_BLOCK_ROWS = 100_000
_BLOCK_BYTES = 32 << 20

# Maps each determinant to the (rule number, target) pairs to check. The target is empty for a key.
DependencyChecks = Mapping[tuple[str, ...], Sequence[tuple[int, str]]]


class CheckGroup(NamedTuple):
    """A set of dependency checks that run on the same subset of rows.

    Attributes:
        questions: The checks to run.
        condition: SQL predicate that selects the rows to check.
        gathered_by: Optional partition column. Rows with the same value are co-located in one
            block, so it should have no hot values.
        size: Estimated row count, used to allocate partitions.
        blurred: Target columns that are compared by a one-byte hash. Equal values stay equal, so a
            collision can hide a violation but never adds one.
    """

    questions: DependencyChecks
    condition: str = "true"
    gathered_by: str | None = None
    size: int = 1
    blurred: Sequence[str] = ()

    def columns(self) -> tuple[list[str], list[str]]:
        """Return the columns that the checks compare exactly and those they compare by hash."""
        targets = {
            target for rules in self.questions.values() for _, target in rules if target
        }
        used = targets.union(*self.questions)
        return sorted(used.difference(self.blurred)), [
            c for c in self.blurred if c in used
        ]


def count_block_violations(df: DataFrame, *check_groups: CheckGroup) -> DataFrame:
    """Count the ``rows`` checked and their within-block ``violations`` per task and rule ``number``.

    The ``check_groups`` share one scan and one shuffle, so either all or none of them must set
    ``gathered_by``.
    """
    df = _entries(df, check_groups)
    if is_partitioned := check_groups[0].gathered_by is not None:
        df = _partition_by_group(df, check_groups)
    max_rows, max_bytes = _BLOCK_ROWS, _BLOCK_BYTES
    check_specs = [(group.questions, *group.columns()) for group in check_groups]
    rule_ids = [
        n
        for group in check_groups
        for rules in group.questions.values()
        for n, _ in rules
    ]

    # These functions are nested so that executors don't need this package installed.
    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            block = pa.Table.from_batches([*buffered, batch])
            end = (
                len(block) if len(block) >= max_rows or block.nbytes >= max_bytes else 0
            )
            if end and is_partitioned:
                group_ids = block["_group"].to_numpy()
                end = int(np.searchsorted(group_ids, group_ids[-1]))
            if end:
                yield block.slice(0, end)
            buffered = block.slice(end).to_batches() if end < len(block) else []
        if buffered:
            yield pa.Table.from_batches(buffered)

    def encode(values: pa.Array) -> np.ndarray:
        """Dictionary-encode values from 1 in order of appearance, with nulls as 0."""
        return (
            values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )

    def count_mode_rows(group_ids: np.ndarray, values: np.ndarray) -> int:
        pairs = np.sort(group_ids << 32 | values)
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        group_starts = np.flatnonzero(np.diff(pairs[run_starts] >> 32, prepend=-1))
        return np.maximum.reduceat(
            np.diff(run_starts, append=len(pairs)), group_starts
        ).sum()

    def check_block(block: pa.Table, spec_index: int) -> Iterator[tuple[int, int]]:
        checks, exact_cols, hashed_cols = check_specs[spec_index]
        block = block.filter(block["_tally"].to_numpy() == spec_index)
        codes = {
            column: encode(block[column].combine_chunks()) for column in exact_cols
        }
        for n, column in enumerate(hashed_cols):
            codes[column] = block[f"_word{n // 8}"].to_numpy() >> 8 * (n % 8) & 255
        for determinant, rules in checks.items():
            checked = np.flatnonzero(
                np.all([codes[column] for column in determinant], axis=0)
            )
            group_ids = codes[determinant[0]][checked]
            for column in determinant[1:]:
                group_ids = encode(
                    pa.array(group_ids * (len(block) + 1) + codes[column][checked])
                )
            sizes = np.bincount(group_ids)
            # Single-row groups cannot violate a rule.
            is_duplicate = sizes[group_ids] > 1
            indices = checked[is_duplicate]
            group_ids = group_ids[is_duplicate]
            for _, target in rules:
                num_valid = (
                    count_mode_rows(group_ids, codes[target][indices])
                    if target
                    else (sizes > 1).sum()
                )
                yield len(checked), len(indices) - num_valid

    def check_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(rule_ids), 2), np.int64)
        for block in iter_blocks(batches):
            sums += [
                counts
                for i in range(len(check_specs))
                for counts in check_block(block, i)
            ]
        yield pa.record_batch(
            {"number": rule_ids, "rows": sums[:, 0], "violations": sums[:, 1]}
        )

    return df.mapInArrow(
        check_partition, "number bigint, rows bigint, violations bigint"
    )


def _entries(df: DataFrame, check_groups: Sequence[CheckGroup]) -> DataFrame:
    """Explode each row into one row per matching check group, whose index is in ``_tally``.

    Columns that a check group does not use are null in its rows.
    """
    cases = defaultdict(list, {name: [] for name in df.columns})
    for index, group in enumerate(check_groups):
        exact_cols, hashed_cols = group.columns()
        for name, value in (*zip(exact_cols, exact_cols), *_words(hashed_cols)):
            cases[name].append(f"WHEN {index} THEN {value}")
    matches_sql = ", ".join(
        f"IF({group.condition}, {n}, NULL)" for n, group in enumerate(check_groups)
    )
    exprs = (
        f"CASE _tally {' '.join(whens)} END AS {name}"
        for name, whens in cases.items()
        if whens
    )
    return (
        df.selectExpr("*", f"explode(array({matches_sql})) AS _tally")
        .dropna(subset="_tally")
        .selectExpr("_tally", *exprs)
    )


def _partition_by_group(
    entries_df: DataFrame, check_groups: Sequence[CheckGroup]
) -> DataFrame:
    """Repartition and sort by ``_group``, a hash bucket of each check group's partition column.

    Each check group gets its own range of buckets, and therefore of partitions, because its rows
    would compress worse if mixed with those of other check groups.
    """
    whens, total = [], 0
    for n, group in enumerate(check_groups):
        whens.append(
            f"WHEN {n} THEN {total} + pmod(xxhash64({group.gathered_by}), {group.size})"
        )
        total += group.size
    bucket_sql = f"CASE _tally {' '.join(whens)} END"
    max_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Use at least two, since Spark runs a union of single-partition inputs in one task.
    num_partitions = min(max_partitions, 2 + total // _BLOCK_ROWS)
    return (
        entries_df.repartitionById(
            num_partitions, expr(f"int({bucket_sql} * {num_partitions} div {total})")
        )
        .withColumn("_group", expr(bucket_sql))
        .sortWithinPartitions("_group")
    )


def _words(columns: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL of each 64-bit word, packing one-byte hashes of up to eight columns."""
    for start in range(0, len(columns), 8):
        chunk = enumerate(columns[start : start + 8])
        packed = " | ".join(
            f"shiftleft(xxhash64({c}) & 255, {8 * n})" for n, c in chunk
        )
        yield f"_word{start // 8}", packed
