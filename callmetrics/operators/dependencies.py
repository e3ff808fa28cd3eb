"""Discover approximate keys, functional dependencies and inclusion dependencies.

The search is level-wise, from single columns to wider determinants, and prunes candidates that a
narrower rule already implies; see Huhtala et al., "TANE" (1999).

A table is shuffled once per non-key column rather than once per candidate. A determinant's pivot is
its highest-cardinality column. Partitioning by a pivot co-locates the complete groups of all its
determinants, so their rules are checked together, and several pivots share a scan. Rows with a hot
pivot value are not shuffled; counting them in place gives a lower bound that refutes most
candidates. For the remaining candidates, those rows are partitioned by the determinant's next
column, and any rows still left are counted by aggregations that combine hot values map-side.
Every reported count is exact, and only a few numbers per candidate and the hashes of the hot values
are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, when, xxhash64

from callmetrics.operators.blocks import CheckGroup, count_block_violations
from callmetrics.operators.frames import run_concurrently, union_by_name
from callmetrics.sources import Tables
from callmetrics.sources.scratch import Workspace

# A value is hot if it exceeds both the minimum row count and 1 / _MAX_HOT_VALUES of the table,
# which caps the number of hot values per column.
_HOT_VALUE_MIN_ROWS = 10_000
_MAX_HOT_VALUES = 10_000

# Don't repartition by a later pivot with this few distinct values: its groups combine map-side.
_LOW_CARDINALITY_THRESHOLD = 100

# The type that each column type is cast to for comparison. All others are compared as strings.
_COMPARISON_TYPES = {
    **dict.fromkeys(("boolean", "tinyint", "smallint", "int", "bigint"), "bigint"),
    "timestamp_ntz": "timestamp_ntz",
}


class Rule(NamedTuple):
    table_name: str
    kind: str
    determinant: tuple[str, ...]
    target: str
    rows_checked: int  # rows with no null in the determinant
    violations: (
        int  # minimum number of checked rows to remove for the rule to hold exactly
    )

    def holds(self, tolerance: Fraction) -> bool:
        return (
            self.rows_checked > 0 and self.violations <= tolerance * self.rows_checked
        )


class _Candidate(NamedTuple):
    """A candidate functional dependency, or a candidate key if ``target`` is empty."""

    table: str
    determinant: tuple[str, ...]
    target: str = ""


# Candidates keyed by rule number, grouped by their leading pivots.
_CandidatesByPivot = Mapping[tuple[str, ...], Mapping[int, _Candidate]]


class _Counts(NamedTuple):
    rows: int = 0
    violations: int = 0

    def plus(self, other: "_Counts") -> "_Counts":
        return _Counts(self.rows + other.rows, self.violations + other.violations)


class _ColumnProfile(NamedTuple):
    """Statistics for a column's non-null values."""

    rows: int = 0
    distinct: int = 0
    frequent: Sequence[int] = ()  # hashes of the hot values
    frequent_rows: int = 0


class DependencySearch:
    """Dependency discovery over deduplicated tables.

    Values are compared exactly, and a null target counts as a value. The input tables are
    materialized once, and ``tables`` holds them in the normalized form used for comparison.
    """

    def __init__(self, work: Workspace, tables: Tables, tolerance: Fraction) -> None:
        self._spark = next(iter(tables.values())).sparkSession
        self._tolerance = tolerance

        def materialize(rows: DataFrame) -> tuple[DataFrame, int]:
            observation = Observation()
            observed_df = _hash_long_strings(rows).observe(
                observation, count("*").alias("rows")
            )
            return work.store(observed_df, compression="zstd"), observation.get["rows"]

        stored_dfs, row_counts = zip(
            *run_concurrently(self._spark, materialize, tables.values())
        )
        self.tables = dict(zip(tables, stored_dfs))
        self._sizes = dict(zip(tables, row_counts))
        self.refuted: dict[_Candidate, int] = (
            {}
        )  # lower bound on each candidate's violations

    def minimal_rules(self, max_width: int = 2) -> Iterator[Rule]:
        """Return the keys and dependencies that hold and that no key or narrower rule implies."""
        searches = [
            _TableSearch(name, df, self._sizes[name], self._tolerance)
            for name, df in self.tables.items()
        ]
        results = run_concurrently(
            self._spark, lambda search: search.minimal_rules(max_width), searches
        )
        for search in searches:
            self.refuted.update(search.refuted)
        return chain.from_iterable(results)


class _TableSearch:
    def __init__(
        self, name: str, rows: DataFrame, size: int, tolerance: Fraction
    ) -> None:
        self._name = name
        self._rows = rows
        self._types = dict(rows.dtypes)
        self._tolerance = tolerance
        self._size = size
        self._profiles = dict.fromkeys(self._types, _ColumnProfile())
        self._least: dict[_Candidate, _Counts] = (
            {}
        )  # total rows and a lower bound on violations
        self._gathered: dict[_Candidate, _Counts] = defaultdict(
            _Counts
        )  # from co-located groups
        self._left: dict[_Candidate, str] = (
            {}
        )  # SQL predicate for the remaining rows, if any
        self._holding: dict[_Candidate, Rule] = {}
        self.refuted: dict[_Candidate, int] = {}

    def minimal_rules(self, max_width: int) -> list[Rule]:
        for width in range(1, max_width + 1):
            if width == 1:
                self._decide(self._profile())
            # Two levels share a pass, which saves more than pruning between them would.
            if width % 2:
                self._bound(
                    self._candidates(*range(width, min(width + 1, max_width) + 1)),
                    depth=1,
                )
            for depth in range(2, width + 1):
                self._bound(
                    [c for c in self._candidates(width) if self._gains(c, depth)], depth
                )
            self._decide([c for c in self._candidates(width) if not c.target])
            self._decide(self._candidates(width))
        return list(self._holding.values())

    def _candidates(self, *widths: int) -> list[_Candidate]:
        """Return the candidates of the given widths that are not yet decided or implied."""

        def is_implied(candidate: _Candidate) -> bool:
            keys = [
                _Candidate(self._name, subset)
                for subset in _nonempty_subsets(candidate.determinant)
            ]
            narrower = [key._replace(target=candidate.target) for key in keys]
            return any(rule in self._holding for rule in keys + narrower)

        candidates = (
            _Candidate(self._name, determinant, target)
            for width in widths
            for determinant in combinations(self._types, width)
            if all(self._profiles[column].rows for column in determinant)
            for target in ("", *self._types)
            if target not in determinant
        )
        return [c for c in candidates if c not in self.refuted and not is_implied(c)]

    def _decide(self, candidates: Sequence[_Candidate]) -> None:
        """Compute exact counts for the still viable ``candidates``, then accept or refute each."""
        viable = [c for c in candidates if self._rule(c).holds(self._tolerance)]
        for candidate in viable:
            if candidate.target in self._blurred(self._pivots(candidate)[0]):
                self._gathered[candidate], self._left[candidate] = _Counts(), "true"
        if remaining := {c: self._left[c] for c in viable if c in self._left}:
            totals_df = (
                self._groups(remaining)
                .groupBy("number")
                .agg(F.sum("rows"), F.sum("violations"))
            )
            totals = defaultdict(
                _Counts, {row[0]: _Counts(*row[1:]) for row in totals_df.collect()}
            )
            for rule_id, candidate in enumerate(remaining):
                self._least[candidate] = self._gathered[candidate].plus(totals[rule_id])
        for candidate in candidates:
            if (rule := self._rule(candidate)).holds(self._tolerance):
                self._holding[candidate] = rule
            else:
                self.refuted[candidate] = rule.violations

    def _rule(self, candidate: _Candidate) -> Rule:
        table, determinant, target = candidate
        kind = "functional" if target else "key"
        return Rule(table, kind, determinant, target, *self._least[candidate])

    def _profile(self) -> list[_Candidate]:
        """Profile every column and return the single-column candidate keys, now fully counted."""
        keys = [_Candidate(self._name, (column,)) for column in self._types]
        groups_df = self._groups(dict.fromkeys(keys, "true"))
        value_cols = groups_df.drop("number", "rows", "violations").columns
        is_hot = col("rows") > max(_HOT_VALUE_MIN_ROWS, self._size // _MAX_HOT_VALUES)
        # Spark's hash skips nulls, so the value columns of other types don't affect it.
        hot_hashes = collect_list(when(is_hot, xxhash64(*value_cols)))
        hot_row_count = F.sum(when(is_hot, col("rows")).otherwise(0))
        profiles_df = groups_df.groupBy("number").agg(
            F.sum("rows"), count("*"), hot_hashes, hot_row_count
        )
        for rule_id, *profile in profiles_df.collect():
            self._profiles[keys[rule_id].determinant[0]] = _ColumnProfile(*profile)
        for key, (row_count, distinct_count, *_) in zip(keys, self._profiles.values()):
            self._least[key] = _Counts(row_count, row_count - distinct_count)
        return keys

    def _pivots(self, candidate: _Candidate) -> tuple[str, ...]:
        """Return the determinant's columns in descending order of cardinality."""
        return tuple(
            sorted(candidate.determinant, key=lambda c: -self._profiles[c].distinct)
        )

    def _gains(self, candidate: _Candidate, depth: int) -> bool:
        """Return whether the remaining rows are worth repartitioning by the pivot at ``depth``."""
        is_high_cardinality = (
            self._profiles[self._pivots(candidate)[depth - 1]].distinct
            > _LOW_CARDINALITY_THRESHOLD
        )
        return (
            is_high_cardinality
            and candidate in self._left
            and self._rule(candidate).holds(self._tolerance)
        )

    def _bound(self, candidates: Sequence[_Candidate], depth: int) -> None:
        """Update the lower bounds on violations by partitioning on the pivot at ``depth``.

        Only rows with a hot value in every earlier pivot are counted.
        """
        if not candidates:
            return
        by_pivots = defaultdict(dict)
        for rule_id, candidate in enumerate(candidates):
            by_pivots[self._pivots(candidate)[:depth]][rule_id] = candidate
        counts_df = union_by_name(
            *self._counts_gathered(by_pivots), *self._counts_in_place(by_pivots)
        )
        totals_df = counts_df.groupBy("number", "gathered").sum("rows", "violations")
        totals = defaultdict(
            _Counts, {row[:2]: _Counts(*row[2:]) for row in totals_df.collect()}
        )
        for rule_id, candidate in enumerate(candidates):
            self._gathered[candidate] = self._gathered[candidate].plus(
                totals[rule_id, True]
            )
            self._least[candidate] = self._gathered[candidate].plus(
                totals[rule_id, False]
            )
            self._left.pop(candidate, None)
            if totals[rule_id, False].rows:
                self._left[candidate] = self._all_frequent(
                    self._pivots(candidate)[:depth]
                )

    def _counts_gathered(self, by_pivots: _CandidatesByPivot) -> Iterator[DataFrame]:
        """Yield counts for the rows whose last pivot is not hot, partitioned by that pivot.

        Pivots share a scan and a shuffle, capped at as many rows as there are distinct values in
        the column profiles, so that sharing does not make these the largest tasks of the search.
        """
        check_groups = [
            self._tally(pivots, candidates) for pivots, candidates in by_pivots.items()
        ]
        max_scan_rows = sum(profile.distinct for profile in self._profiles.values())
        scans: list[list[CheckGroup]] = []
        for group in sorted((g for g in check_groups if g.size), key=lambda g: -g.size):
            scans_with_capacity = (
                scan
                for scan in scans
                if sum(g.size for g in scan) + group.size <= max_scan_rows
            )
            if scan := next(scans_with_capacity, None):
                scan.append(group)
            else:
                scans.append([group])
        for scan in scans:
            yield count_block_violations(self._rows, *scan).selectExpr(
                "*", "true AS gathered"
            )

    def _tally(
        self, pivots: tuple[str, ...], candidates: Mapping[int, _Candidate]
    ) -> CheckGroup:
        *earlier_pivots, pivot = pivots
        checks = defaultdict(list)
        for rule_id, (_, determinant, target) in candidates.items():
            checks[determinant].append((rule_id, target))
        predicate = f"{self._all_frequent(earlier_pivots)} AND NOT {self._all_frequent([pivot])}"
        non_hot_rows = self._profiles[pivot].rows - self._profiles[pivot].frequent_rows
        size = min(
            [
                non_hot_rows,
                *(self._profiles[column].frequent_rows for column in earlier_pivots),
            ]
        )
        hashed_cols = self._blurred(pivots[0])
        return CheckGroup(
            checks, f"{pivot} IS NOT NULL AND {predicate}", pivot, size, hashed_cols
        )

    def _counts_in_place(self, by_pivots: _CandidatesByPivot) -> Iterator[DataFrame]:
        """Yield counts for the rows with hot pivot values, in a single scan without a shuffle.

        Each determinant gets an extra flag column that is null in all other rows, excluding them.
        """
        flags, checks = {}, defaultdict(list)
        for pivots, candidates in by_pivots.items():
            if self._profiles[pivots[-1]].frequent:
                flag = f"_frequent{len(flags)}"
                flags[flag] = expr(f"IF({self._all_frequent(pivots)}, 1Y, NULL)")
                for rule_id, (_, determinant, target) in candidates.items():
                    checks[(*determinant, flag)].append((rule_id, target))
        if flags:
            counts_df = count_block_violations(
                self._rows.withColumns(flags), CheckGroup(checks)
            )
            yield counts_df.selectExpr("*", "false AS gathered")

    def _blurred(self, pivot: str) -> list[str]:
        """Return the columns to compare by a one-byte hash when partitioning by ``pivot``.

        These are well-populated columns of higher cardinality than ``pivot``, which are expensive
        to shuffle and unlikely to be targets.
        """
        return [
            column
            for column, profile in self._profiles.items()
            if profile.distinct > self._profiles[pivot].distinct
            and 4 * profile.rows > self._size
        ]

    def _all_frequent(self, columns: Sequence[str]) -> str:
        """Build a SQL predicate for rows that have a hot value in all of ``columns``."""
        hot_hashes = {
            c: ", ".join(f"{value_hash}L" for value_hash in self._profiles[c].frequent)
            for c in columns
        }
        predicates = (
            f"xxhash64({c}) IN ({hashes})" if hashes else "false"
            for c, hashes in hot_hashes.items()
        )
        return f"({' AND '.join(predicates) or 'true'})"

    def _groups(self, candidates: Mapping[_Candidate, str]) -> DataFrame:
        """Count ``rows`` and ``violations`` per candidate ``number`` and determinant value.

        ``candidates`` maps each candidate to a SQL predicate for the rows to count. They must all
        have the same width and be either all keys or all functional dependencies.
        """
        columns = [
            [name for name in (*c.determinant, c.target) if name] for c in candidates
        ]
        # Use one slot per position and type, since numbers and timestamps are smaller than strings.
        slots = sorted(
            {
                (n, self._types[c])
                for rule_cols in columns
                for n, c in enumerate(rule_cols)
            }
        )
        flags = {
            sql: f"_counts{n}"
            for n, sql in enumerate(dict.fromkeys(candidates.values()))
        }

        def build_struct_sql(rule_id: int, condition: str) -> str:
            slot_cols = {(n, self._types[c]): c for n, c in enumerate(columns[rule_id])}
            slot_exprs = (
                f"CAST({slot_cols.get((n, t), 'NULL')} AS {t}) AS {t}{n}"
                for n, t in slots
            )
            not_null_sql = " AND ".join(
                f"{c} IS NOT NULL" for c in columns[rule_id][:width]
            )
            fields = ", ".join([f"{rule_id} AS number", *slot_exprs])
            return f"IF({flags[condition]} AND {not_null_sql}, struct({fields}), NULL)"

        first = next(iter(candidates))
        width = len(first.determinant)
        structs_sql = ", ".join(
            build_struct_sql(*item) for item in enumerate(candidates.values())
        )
        counts_df = (
            self._rows.filter(" OR ".join(flags))
            .selectExpr("*", *(f"{sql} AS {flag}" for sql, flag in flags.items()))
            .selectExpr(f"inline(array({structs_sql}))")
            .dropna(subset="number")
            .groupBy("number", *(f"{dtype}{n}" for n, dtype in slots))
            .agg(count("*").alias("rows"))
        )
        if not first.target:
            return counts_df.selectExpr("*", "rows - 1 AS violations")
        return counts_df.groupBy(
            "number", *(f"{dtype}{n}" for n, dtype in slots if n < width)
        ).agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("violations"),
        )


def find_inclusion_dependencies(
    tables: Tables,
    columns: Sequence[tuple[str, str]],
    targets: Sequence[tuple[str, str]],
) -> Iterator[Rule]:
    """Yield an inclusion rule, with its violation count, from each of ``columns`` to each target.

    ``columns`` holds (table, column) pairs and ``targets`` is a subset of them. Each table is
    scanned once and aggregated to one row per distinct value and column; a window partitioned by
    value then finds the targets that contain it. No rule is produced for a column that has no value
    in common with a target or is in the same table.
    """
    structs_by_table = defaultdict(list)
    for column_id, (table, column) in enumerate(columns):
        structs_by_table[table].append(
            f"struct({column} AS value, {column_id} AS number)"
        )
    values_df = union_by_name(
        *(
            tables[t].selectExpr(f"inline(array({', '.join(structs)}))")
            for t, structs in structs_by_table.items()
        )
    )
    target_id_expr = when(
        col("number").isin([columns.index(t) for t in targets]), col("number")
    )
    matches_df = (
        values_df.dropna()
        .groupBy("value", "number")
        .count()
        .withColumn(
            "targets", collect_list(target_id_expr).over(Window.partitionBy("value"))
        )
        .selectExpr(
            "number", "count", "explode(array_union(targets, array(number))) AS target"
        )
        .groupBy("number", "target")
        .sum("count")
    )
    match_counts = {
        (column_id, target_id): matched
        for column_id, target_id, matched in matches_df.collect()
    }
    for (column_id, target_id), matched in match_counts.items():
        (table, column), checked = (
            columns[column_id],
            match_counts[column_id, column_id],
        )
        if columns[target_id][0] != table:
            target_name = ".".join(columns[target_id])
            yield Rule(
                table, "inclusion", (column,), target_name, checked, checked - matched
            )


def _nonempty_subsets(columns: Sequence[str]) -> Iterator[tuple[str, ...]]:
    for size in range(1, len(columns) + 1):
        yield from combinations(columns, size)


def _hash_long_strings(rows: DataFrame) -> DataFrame:
    """Replace long strings with their SHA-256 and cast other columns to their comparison type.

    The digest is doubled in length so that it cannot equal a string that is left unhashed.
    """

    def build_comparison_sql(column: str, dtype: str) -> str:
        if dtype == "string":
            return f"IF(octet_length({column}) < 128, {column}, repeat(sha2({column}, 256), 2))"
        return f"CAST({column} AS {_COMPARISON_TYPES.get(dtype, 'string')})"

    return rows.selectExpr(
        *(f"{build_comparison_sql(c, dtype)} AS {c}" for c, dtype in rows.dtypes)
    )
