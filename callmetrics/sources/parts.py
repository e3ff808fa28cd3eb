"""Parquet tables written as numbered parts, so that retrying a batch is idempotent.

Each batch of a job (a micro-batch or a load) owns one ``part=<number>`` directory. A retried batch
overwrites its own part, and readers skip incomplete parts. A part can be subpartitioned by
``zone``, so that a batch reads only the partitions it needs.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct

from callmetrics.sources import folders
from callmetrics.sources.output import replace_folder, retire

PART_COLUMN = "part"
TOMBSTONE_COLUMN = "removed"
WEIGHT_COLUMN = "weight"
ZONE_COLUMN = "zone"


def id_zone(column: str) -> Column:
    """Assign ranges of about a million ids round-robin to 256 zones, even for sparse or large ids."""
    return expr(f"int(shiftright({column}, 20) & 255)")


def zone_pruning_predicate(rows: DataFrame, id_column: str) -> Column:
    """Return a predicate that prunes zones with none of these ids and files below the minimum id."""
    zones, min_id = rows.agg(collect_set(id_zone(id_column)), F.min(id_column)).first()
    return col(ZONE_COLUMN).isin(zones) & (col(id_column) >= lit(min_id))


def make_id_filter(rows: DataFrame, id_column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters an ``id_zone``-partitioned table to the ids in ``rows``.

    ``rows`` should already be materialized.
    """
    ids_df = rows.select(id_column).distinct()
    zone_predicate = zone_pruning_predicate(rows, id_column)
    return lambda df: df.filter(zone_predicate).join(ids_df, id_column, "left_semi")


class AppendTable:
    """A table to which each batch appends rows. ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, {PART_COLUMN} bigint"

    def write(
        self,
        rows: DataFrame,
        part: int,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        replace_folder(rows, self._folder(part), partition_by, **options)

    def retire(self, parts: Iterable[int]) -> None:
        for part in parts:
            retire(self._spark, self._folder(part))

    def parts(self, before: int | None = None) -> list[int]:
        """List the complete parts in order. Batches run serially, so only the last can be incomplete."""
        dir_names = folders.list_child_names(self._spark, self._path)
        all_parts = [
            int(name.partition("=")[2])
            for name in dir_names
            if name.startswith(f"{PART_COLUMN}=")
        ]
        parts = sorted(part for part in all_parts if before is None or part < before)
        if parts and not folders.is_write_complete(
            self._spark, self._folder(parts[-1])
        ):
            parts.pop()
        return parts

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the given ``parts`` (by default all complete ones), including the ``part`` column."""
        paths = [
            self._folder(part) for part in (self.parts() if parts is None else parts)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def _folder(self, part: int) -> str:
        return f"{self._path}/{PART_COLUMN}={part}"


class UpsertTable:
    """A merge-on-read table with one current row per key, which batches upsert or delete.

    A batch writes only the rows it changes, and readers take each key's row from the highest part.
    A full snapshot is written every ``snapshot_every`` batches, which bounds the number of parts a
    read has to merge. Parts older than the last two snapshots are no longer needed. ``zone`` is an
    integer expression that partitions the rows, so that reads can use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 50,
        zone: Column | None = None,
    ) -> None:
        schema = schema if zone is None else f"{schema}, {ZONE_COLUMN} int"
        self._zone = zone
        self._key = list(key)
        self._snapshot_every = snapshot_every
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, {TOMBSTONE_COLUMN} boolean"
        )

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial snapshot that precedes batch 0, unless a snapshot already exists."""
        if not self._snapshots.parts():
            self._write(self._snapshots, rows, -1)

    def upsert(self, rows: DataFrame, part: int) -> None:
        """Upsert one batch's rows, at most one per key. A true ``removed`` column deletes the key."""
        self._write(self._changes, rows, part)
        if (
            part + 1
        ) % self._snapshot_every == 0 and part not in self._snapshots.parts():
            self._write(self._snapshots, self.read(), part)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        ``narrow`` filters the stored versions before the merge, to avoid shuffling the rest of the
        table. If it keeps one version of a key, it must keep all later versions too.
        """
        snapshot_parts = self._snapshots.parts(before)[-1:]
        change_parts = [
            part
            for part in self._changes.parts(before)
            if part > max(snapshot_parts, default=-1)
        ]
        snapshot_df = self._snapshots.read(snapshot_parts)
        versions_df = snapshot_df.unionByName(
            self._changes.read(change_parts), allowMissingColumns=True
        )
        columns = snapshot_df.drop(PART_COLUMN, ZONE_COLUMN).columns
        value_struct = struct(
            *(name for name in columns if name not in self._key), TOMBSTONE_COLUMN
        )
        return (
            (narrow(versions_df) if narrow else versions_df)
            .groupBy(*self._key)
            .agg(max_by(value_struct, PART_COLUMN).alias("latest"))
            .select(*self._key, "latest.*")
            .filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
            .select(*columns)
        )

    def _write(self, table: AppendTable, rows: DataFrame, part: int) -> None:
        if self._zone is None:
            table.write(rows, part)
        else:
            table.write(
                rows.withColumn(ZONE_COLUMN, self._zone).hint("rebalance", ZONE_COLUMN),
                part,
                ZONE_COLUMN,
            )


class MultisetTable:
    """A multiset stored as distinct rows with a ``weight``, to which each batch adds signed deltas.

    A batch writes only its own deltas, and readers sum them on top of the latest snapshot. A
    snapshot is written every ``snapshot_every`` batches. Rows are partitioned into zones by
    ``id_column``; rows with a null id are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_column: str,
        snapshot_every: int = 50,
    ) -> None:
        schema = f"{schema}, {WEIGHT_COLUMN} bigint, {ZONE_COLUMN} int"
        self._id_column = id_column
        self._snapshot_every = snapshot_every
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(spark, f"{path}/changes", schema)

    def add(self, rows: DataFrame, part: int) -> DataFrame:
        """Write one batch's signed deltas and return them as read back from storage."""
        self._write(self._changes, rows.dropna(subset=self._id_column), part)
        if (
            part + 1
        ) % self._snapshot_every == 0 and part not in self._snapshots.parts():
            self._write(self._snapshots, self.read(part + 1), part)
        return self._changes.read([part]).drop(PART_COLUMN, ZONE_COLUMN)

    def read(
        self, before: int, narrow: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the rows with a nonzero weight as of the start of batch ``before``."""
        snapshot_parts = self._snapshots.parts(before)[-1:]
        change_parts = [
            part
            for part in self._changes.parts(before)
            if part > max(snapshot_parts, default=-1)
        ]
        weighted_df = self._snapshots.read(snapshot_parts).unionByName(
            self._changes.read(change_parts)
        )
        return (
            (narrow(weighted_df) if narrow else weighted_df)
            .groupBy(*weighted_df.drop(PART_COLUMN, ZONE_COLUMN, WEIGHT_COLUMN).columns)
            .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
            .filter(f"{WEIGHT_COLUMN} != 0")
        )

    def _write(self, table: AppendTable, rows: DataFrame, part: int) -> None:
        zoned_df = rows.withColumn(ZONE_COLUMN, id_zone(self._id_column))
        table.write(zoned_df.hint("rebalance", ZONE_COLUMN), part, ZONE_COLUMN)
