"""Incremental exact deduplication of each new batch against all previous batches."""

import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from callmetrics.llm.texts import select_id_and_text
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources import folders
from callmetrics.sources.output import retire, archive_incomplete_write
from callmetrics.sources.scratch import materialize, workspace

# The index directory name encodes the bucket count and the generation (number of compactions).
_VERSION_PATTERN = re.compile(r"buckets-(?P<buckets>\d+)(?:-(?P<generation>\d+))?")
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_(\d+)\.")

_OUTPUT_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text after lowercasing A-Z."""
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(when(is_ascii, lower(text)).otherwise(ascii_lowered), 256))


class DigestIndex:
    """A persistent table mapping each ``digest`` seen to the ``keep_id`` of the retained document.

    The Parquet files are bucketed and sorted by digest, so a sort-merge join shuffles only the new
    digests. The number of ``buckets`` is fixed when the index is created and defaults to the
    session's number of shuffle partitions. Concurrent writers are not supported.

    Each append adds a file to every bucket, and Spark re-sorts multi-file buckets on every join.
    After ``compact``, joins use the stored sort order instead.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int | None = None
    ) -> None:
        matches = filter(
            None,
            map(_VERSION_PATTERN.fullmatch, folders.list_child_names(spark, base_dir)),
        )
        versions = [
            (int(match["generation"] or 0), int(match["buckets"])) for match in matches
        ]
        initial_version = 0, int(
            buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._generation, self.buckets = max(versions, default=initial_version)
        self._spark = spark
        self._folder = base_dir.rstrip("/")

    @property
    def _path(self) -> str:
        return self._path_of(self._generation)

    def _path_of(self, generation: int) -> str:
        return f"{self._folder}/buckets-{self.buckets}" + (
            f"-{generation}" if generation else ""
        )

    def admit(self, docs: DataFrame, instalments: int = 1) -> DataFrame:
        """Insert new digests into the index and map each document to its retained copy.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of copies within ``docs``),
        ``kept`` and ``digest``. Texts are duplicates if they are identical after lowercasing A-Z.
        A document from an earlier batch takes precedence; otherwise the largest ``doc_id`` is
        kept. The operation is idempotent, so a failed run can be retried.

        For a backfill, ``instalments`` splits the input into that many sub-batches by descending
        id. Each is shuffled and appended separately, and the result is the same.

        Null text is treated as empty. Rows with a null id are dropped, duplicate rows count once,
        and different texts sharing an id are separate documents. Empty input gives empty output.
        """
        valid_docs = select_id_and_text(docs).dropna(subset="doc_id")
        keep_id = F.max("doc_id").alias("keep_id")
        with workspace(self._spark) as scratch, self.opened() as index_table:
            digests = scratch.store(
                valid_docs.select("doc_id", text_digest(col("text")).alias("digest"))
            )
            for batch in _split_by_descending_id(digests, instalments):
                # Materialize, or Spark would join before aggregating and shuffle every duplicate.
                entries = scratch.store(batch.groupBy("digest").agg(keep_id))
                archive_incomplete_write(self._spark, self._path)
                self.unseen(entries, index_table).write.insertInto(index_table)
                scratch.discard(entries)

            doc_digests = digests.distinct()
            group_sizes = doc_digests.groupBy("digest").agg(
                count("*").alias("group_size")
            )
            groups = group_sizes.join(
                self._spark.table(index_table).hint("merge"), "digest"
            )
            return materialize(
                skew_safe_join(doc_digests, groups, "digest", "inner").selectExpr(
                    "doc_id",
                    "keep_id",
                    "group_size",
                    "doc_id = keep_id AS kept",
                    "digest",
                )
            )

    def unseen(self, entries: DataFrame, index_table: str) -> DataFrame:
        """Return the ``entries`` missing from ``index_table``, in one sorted partition per bucket."""
        existing_digests = self._spark.table(index_table).select("digest").hint("merge")
        return entries.join(existing_digests, "digest", "left_anti")

    def compact(self, files_per_bucket: int = 1) -> bool:
        """Rewrite each bucket as one sorted file if any has more than ``files_per_bucket`` files.

        Returns whether compaction ran. The compacted index is written to a staging directory and
        committed with a single rename, so a failed run leaves a complete index. The old files are
        then moved to ``_replaced``.
        """
        file_names = folders.list_child_names(self._spark, self._path)
        file_counts = Counter(
            match[1] for match in map(_BUCKET_FILE_PATTERN.match, file_names) if match
        )
        if max(file_counts.values(), default=0) <= files_per_bucket:
            return False
        old_path = self._path
        staging_path = f"{self._folder}/_incoming/{uuid.uuid4().hex}"
        with self._table_at(old_path) as source, self._table_at(staging_path) as target:
            # Grouping by the bucket column makes one task read each bucket, without a shuffle.
            entries = self._spark.table(source).groupBy("digest").agg(F.max("keep_id"))
            entries.write.insertInto(target)
        folders.move(self._spark, staging_path, self._path_of(self._generation + 1))
        self._generation += 1
        retire(self._spark, old_path)
        return True

    @contextmanager
    def opened(self) -> Iterator[str]:
        """Yield a table name for the index, temporarily enabling bucketed scan output ordering."""
        previous_value = self._spark.conf.get(_OUTPUT_ORDERING_CONF)
        self._spark.conf.set(_OUTPUT_ORDERING_CONF, "true")
        try:
            with self._table_at(self._path) as table_name:
                yield table_name
        finally:
            self._spark.conf.set(_OUTPUT_ORDERING_CONF, previous_value)

    @contextmanager
    def _table_at(self, path: str) -> Iterator[str]:
        """Temporarily register ``path`` as a table, since Spark reads bucketing only from the catalog."""
        fs, hadoop_path = folders.resolve_hadoop_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        escaped_uri = fs.makeQualified(hadoop_path).toString().replace("'", "\\'")
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (digest binary, keep_id bigint) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_uri}'"
        )
        try:
            yield table_name
        finally:
            # The table is external, so this removes the catalog entry but keeps the data files.
            self._spark.sql(f"DROP TABLE {table_name}")


def select_retained_rows(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document kept by ``DigestIndex.admit``.

    Nearly all ids are unique, so most rows are selected by id alone. Digests are recomputed only
    to disambiguate rows that share an id. The id sets are materialized first, so no text is
    shuffled as long as they are small.
    """
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row")).dropna()
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    excluded_ids = materialize(
        dedup_results.filter("NOT kept").select("doc_id").union(duplicate_ids)
    )
    unique_id_rows = skew_safe_join(rows, excluded_ids, "doc_id", "left_anti")

    join_keys = ["doc_id", "digest"]
    text = coalesce("row.text", lit(""))
    shared_id_rows = skew_safe_join(
        rows, duplicate_ids, "doc_id", "left_semi"
    ).withColumn("digest", text_digest(text))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("row.text"))
    deduplicated = shared_id_rows.withColumn("turn", row_number).filter("turn = 1")
    resolved_rows = deduplicated.join(
        dedup_results.filter("kept").select(*join_keys), join_keys
    )
    return unique_id_rows.select("row.*").union(resolved_rows.select("row.*"))


def _split_by_descending_id(digests: DataFrame, num_batches: int) -> list[DataFrame]:
    if num_batches == 1:
        return [digests]
    quantiles = digests.approxQuantile(
        "doc_id", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        (lit(quantile) > col("doc_id")).cast("int") for quantile in quantiles
    )
    return (
        [digests.filter(batch_index == i) for i in range(num_batches)]
        if quantiles
        else []
    )
