"""Key existence index whose lookup cost scales with the number of keys queried, not table size.

The index has one entry per key per data file. Entries are hash-bucketed and stored in small row
groups with Bloom filters, so a small lookup opens few buckets and reads only the matching row
groups. A manifest identifies each indexed file by path, size and modification time. New or modified
files are indexed when first seen and entries for deleted files are ignored, so the index stays
correct regardless of which job appends to, overwrites or deletes from a table.

New entries are written as a new part, which is compacted with the most recent parts unless they are
much larger. Both the number of parts and the number of times a file is indexed are thus logarithmic.
"""

from collections.abc import Iterable, Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    expr,
    lit,
    pmod,
    xxhash64,
)

from callmetrics.functions.rules import serialize_key
from callmetrics.model import TABLES, ForeignKey, Key, Table, references_to
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join, bloom_prefilter
from callmetrics.sources import Dataset
from callmetrics.sources.parts import PART_COLUMN, AppendTable

# Maximum number of keys to push down to the Parquet reader. Larger lookups only prune buckets.
_PUSHED_KEYS = 2000

_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.bloom.filter.enabled#code": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}

_ENTRIES_SCHEMA = "key string, code bigint, file_id bigint, bucket int"
_MANIFEST_SCHEMA = (
    "target_table string, path string, size bigint, file_id bigint, home bigint, buckets bigint,"
    " highest bigint"
)


class _ManifestEntry(NamedTuple):
    """A manifest row describing one data file."""

    target_table: str
    path: str
    size: int
    file_id: int
    home: int | None = None  # number of the part that stores the file's index entries
    buckets: int | None = None  # bucket count of that part
    highest: int | None = None  # maximum assigned id in the file


def get_natural_keys(table: Table) -> Sequence[Key]:
    """Return the keys supplied by submitters, excluding assigned ids, which cannot collide."""
    return table.unique_keys if table.assigned_id else table.keys


def encode_key(table: Table, key: Key) -> Column:
    """Prefix a row's key value with the key name so that all tables' keys can share one column."""
    return concat(lit(f"{key.name}:"), serialize_key(table, key))


def encode_parent_key(foreign_key: ForeignKey) -> Column:
    """Return the ``encode_key`` value of the parent row that a foreign key references."""
    return concat(
        lit(f"{TABLES[foreign_key.parent].primary_key.name}:"), foreign_key.column
    )


class KeyIndex:
    """Key index stored in ``folder``, with one bucket per ``bucket_bytes`` of data files."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = 256 << 20
    ) -> None:
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._entries = AppendTable(spark, f"{folder}/entries", _ENTRIES_SCHEMA)
        self._manifests = AppendTable(spark, f"{folder}/manifests", _MANIFEST_SCHEMA)
        self._files = [_ManifestEntry(*row) for row in self._manifest().collect()]

    def refresh(self, tables: Dataset, targets: Iterable[Table]) -> None:
        """Sync the index with the files of ``targets`` and their parents. Call before any lookup."""
        table_names = {
            n for t in targets for n in (t.name, *(fk.parent for fk in t.foreign_keys))
        }
        listing_df = union_by_name(
            *(
                tables.files(name).selectExpr(*_file_identity_sql(name))
                for name in table_names
            )
        )
        # Safe to collect: one row per file, and Spark has already listed the files on the driver.
        current_files = {
            row.file_id: _ManifestEntry(*row) for row in listing_df.collect()
        }
        retained_files = [
            f
            for f in self._files
            if f.file_id in current_files or f.target_table not in table_names
        ]
        new_files = [
            current_files[file_id]
            for file_id in current_files.keys()
            - {file.file_id for file in retained_files}
        ]
        if not new_files and len(retained_files) == len(self._files):
            return

        files_to_compact = _select_files_to_compact(
            [file for file in retained_files if file.file_id in current_files],
            new_files,
        )
        next_part = max(self._manifests.parts(), default=-1) + 1
        files = [
            *set(retained_files).difference(files_to_compact),
            *self._index(tables, new_files + files_to_compact, next_part),
        ]
        columns = {
            name: [getattr(file, name) for file in files]
            for name in _ManifestEntry._fields
        }
        manifest_df = self._spark.createDataFrame(pa.table(columns), _MANIFEST_SCHEMA)
        self._manifests.write(manifest_df.coalesce(1), next_part)
        self._entries.retire({f.home for f in self._files} - {f.home for f in files})
        self._files = files

    def held(self, lookup_df: DataFrame) -> DataFrame:
        """Return the distinct ``key`` values in ``lookup_df`` that exist in the stored tables."""
        return self.answered(lookup_df.select("key")).filter("held").select("key")

    def answered(self, lookup_df: DataFrame) -> DataFrame:
        """Return each distinct ``key`` in ``lookup_df``, with ``held`` true if it already exists.

        Any other columns are treated as boolean flags and ORed per key. Lookup keys and index
        entries are matched in a single aggregation.
        """
        requested_df = lookup_df.dropna(subset="key").withColumn("asked", lit(True))
        file_ids_df = self._manifest().select("file_id")
        live_entries_df = skew_safe_join(
            self.candidates(requested_df), file_ids_df, "file_id", "inner"
        )
        combined_df = union_by_name(
            requested_df, live_entries_df.selectExpr("key", "true AS held")
        )
        flag_aggs = (
            expr(f"bool_or({c} IS TRUE) AS {c}")
            for c in combined_df.drop("key").columns
        )
        return combined_df.groupBy("key").agg(*flag_aggs).filter("asked").drop("asked")

    def candidates(self, lookup_df: DataFrame) -> DataFrame:
        """Return the index entries that may match the keys in ``lookup_df``."""
        hashes_df = lookup_df.select(xxhash64("key").alias("code"))
        # The first rows of a large lookup usually exceed the pushdown limit, which avoids a shuffle.
        for sample_df in (
            hashes_df.limit(4 * _PUSHED_KEYS),
            hashes_df.distinct().limit(_PUSHED_KEYS + 1),
        ):
            sample_rows = sample_df.collect()
            sampled_hashes = {key_hash for (key_hash,) in sample_rows}
            if (
                len(sampled_hashes) > _PUSHED_KEYS
                or len(sample_rows) < 4 * _PUSHED_KEYS
            ):
                break
        use_pushdown = len(sampled_hashes) <= _PUSHED_KEYS

        def read_part(part_number: int, num_buckets: int) -> DataFrame:
            buckets = {key_hash % num_buckets for key_hash in sampled_hashes}
            if not use_pushdown and len(buckets) < num_buckets:
                buckets = hashes_df.agg(
                    collect_set(pmod("code", lit(num_buckets)))
                ).first()[0]
            return self._entries.read([part_number]).filter(
                _in_list_sql("bucket", buckets)
            )

        parts = {(file.home, file.buckets) for file in self._files}
        entries_df = union_by_name(
            self._entries.read([]), *(read_part(*part) for part in parts)
        )
        return (
            entries_df.filter(_in_list_sql("code", sampled_hashes))
            if use_pushdown
            else bloom_prefilter(entries_df, hashes_df)
        )

    def highest_ids(self) -> DataFrame:
        """Return the maximum assigned id of each ``target_table`` as ``highest``."""
        return (
            self._manifest()
            .groupBy("target_table")
            .agg(F.max("highest").alias("highest"))
        )

    def _manifest(self) -> DataFrame:
        return self._manifests.read(self._manifests.parts()[-1:]).drop(PART_COLUMN)

    def _index(
        self, tables: Dataset, files: Sequence[_ManifestEntry], part_number: int
    ) -> list[_ManifestEntry]:
        """Write the index entries for ``files`` as one part and return their manifest rows."""
        if not files:
            return []
        paths_by_table: dict[str, list[str]] = {}
        for file in files:
            paths_by_table.setdefault(file.target_table, []).append(file.path)
        rows = union_by_name(
            *(
                _extract_index_keys(tables[name], TABLES[name], paths)
                for name, paths in paths_by_table.items()
            )
        )

        num_buckets = ceil(sum(file.size for file in files) / self._bucket_bytes)
        keys_df = rows.selectExpr("explode(keys) AS key", "file_id").dropna()
        entries_df = keys_df.selectExpr(
            "*", "xxhash64(key) AS code", f"pmod(code, {num_buckets}) AS bucket"
        )
        self._entries.write(
            entries_df.hint("rebalance", "bucket"),
            part_number,
            "bucket",
            **_PARQUET_WRITE_OPTIONS,
        )
        max_id_by_file = dict(rows.groupBy("file_id").max("assigned").collect())
        return [
            f._replace(
                home=part_number,
                buckets=num_buckets,
                highest=max_id_by_file.get(f.file_id),
            )
            for f in files
        ]


def _file_identity_sql(name: str) -> list[str]:
    """Return SQL expressions for the first four manifest columns."""
    path, size, mtime = (
        f"_metadata.file_{suffix}" for suffix in ("path", "size", "modification_time")
    )
    file_id = f"xxhash64('{name}', {path}, {size}, {mtime}) AS file_id"
    return [f"'{name}' AS target_table", path, size, file_id]


def _extract_index_keys(
    rows: DataFrame, table: Table, paths: Sequence[str]
) -> DataFrame:
    """For each row in ``paths``, return the ``keys`` a submitted row could reference or duplicate."""
    if len(paths) < len(rows._jdf.inputFiles()):
        rows = rows.filter(col("_metadata.file_path").isin(paths))
    keys = table.keys if references_to(table) else get_natural_keys(table)
    return rows.select(
        array(*(encode_key(table, key) for key in keys))
        .cast("array<string>")
        .alias("keys"),
        expr(f"bigint({table.assigned_id or 'NULL'}) AS assigned"),
        expr(_file_identity_sql(table.name)[-1]),
    )


def _select_files_to_compact(
    indexed_files: Sequence[_ManifestEntry], new_files: Sequence[_ManifestEntry]
) -> list[_ManifestEntry]:
    """Select files from the newest parts while each part is at most twice the size of all newer data."""
    selected_files: list[_ManifestEntry] = []
    for part_number in sorted({file.home for file in indexed_files}, reverse=True):
        part_files = [file for file in indexed_files if file.home == part_number]
        if sum(file.size for file in part_files) > 2 * sum(
            file.size for file in (*new_files, *selected_files)
        ):
            break
        selected_files += part_files
    return selected_files


def _in_list_sql(column: str, values: Iterable[int]) -> str:
    literals = ", ".join(f"{value}L" for value in values)
    return f"{column} IN ({literals})" if literals else "false"
