"""Web pages stored as WARC records in seekable Zstandard bundles, with payload deduplication.

An archive is a folder containing ``bundles`` and an ``index`` that maps each record id to its
bundle, frame and offset within the frame. Tasks write bundles directly, one frame at a time, and
give each a content-based name once it is complete. Spark commits the index and readers rely on it
exclusively, so orphaned files from failed or retried tasks are never read.

The folder must be on a file system that Arrow can also access: a shared mount, HDFS, S3, GCS or
Azure.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)

from callmetrics.llm.seekable import (
    CorruptArchiveError,
    SeekableWriter,
    read_frame,
    read_seek_table,
)
from callmetrics.llm.texts import Columns, map_batches
from callmetrics.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    parse_records,
    encode_response,
    encode_revisit,
)
from callmetrics.operators.frames import union_by_name
from callmetrics.operators.joins import skew_safe_join
from callmetrics.sources import folders
from callmetrics.sources.dataset import table_path
from callmetrics.sources.scratch import Workspace, workspace

NO_URL = "about:blank"

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string,"
    " refers_to_id string, payload_digest string, payload binary"
)

# Target decompressed bytes per read task, and the number of adjacent frames partitioned together.
_TASK_BYTES = 64 << 20
_FRAMES_PER_RUN = 8


class ArchiveLayout(NamedTuple):
    frame_bytes: int = (
        1 << 20
    )  # uncompressed; determines the cost of fetching one record
    bundle_bytes: int = 1 << 30  # compressed
    level: int = 3


class WebArchive:
    """A write-once archive in ``folder`` that supports full scans and record lookups."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index = table_path(folder, "index")
        # Hadoop uses the s3a:// scheme, while Arrow expects s3://.
        bundles_uri = folders.qualify_path(spark, f"{folder}/bundles").replace(
            "s3a://", "s3://"
        )
        self._bundles = quote(bundles_uri, safe=":/@")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        revisit_from_bytes: int = 0,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> None:
        """Write one record per ``page_id``, ``url`` and ``html``. Fails if the archive exists.

        Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
        largest id becomes the response and the others become revisits. Ties go to the URL that
        sorts last. A naive ``captured_at`` is treated as UTC.

        Null html is treated as empty, and a null or empty URL becomes ``about:blank``. Spaces,
        control characters and non-ASCII characters in URLs are percent-encoded. Rows with a null id
        are dropped, duplicate rows are stored once, and distinct pages sharing an id each get a
        record. A page larger than a frame gets its own frame. Empty input produces an empty
        archive, and other columns are ignored.
        """
        if captured_at.tzinfo:
            captured_at = captured_at.astimezone(timezone.utc)
        date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        folder = self._bundles
        pages = pages.select(
            col("page_id").cast("long"),
            coalesce(nullif("url", lit("")), lit(NO_URL)).alias("url"),
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        ).dropna(subset="page_id")

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            records = (_encode_row(row, date) for row in _rows(batches))
            for first in records:
                yield _write_bundle(chain([first], records), folder, layout)

        with workspace(self._spark) as scratch:
            deduplicated = _deduplicate_payloads(scratch, pages, revisit_from_bytes)
            map_batches(deduplicated, write_partition, _INDEX_SCHEMA).write.parquet(
                self._index
            )

    def index(self) -> DataFrame:
        """Read the index of the archive.

        Returns ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` within the frame and
        ``length``.
        """
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index)

    def records(self, ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those matching the ``record_id`` or ``page_id`` column of ``ids``.

        Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``payload_digest``,
        and a response's ``payload`` or a revisit's ``refers_to_id``. Only frames containing a
        requested record are read. Unknown and duplicate ids are ignored. A frame or payload
        checksum mismatch fails the read with an error naming the bundle.
        """
        entries, folder = self.index(), self._bundles
        if ids is not None:
            entries = entries.join(ids.distinct(), ids.columns)
        frames = entries.groupBy("bundle", "frame").agg(
            collect_list(array("offset", "length")).alias("places"),
            F.max(col("offset") + col("length")).alias("reach"),
        )

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bundle, rows in groupby(_rows(batches), itemgetter("bundle")):
                with _opened(folder, bundle) as file:
                    seek_table = read_seek_table(file)
                    for row in rows:
                        content = read_frame(file, seek_table[row["frame"]])
                        slices = (
                            content[pos : pos + size]
                            for pos, size in sorted(row["places"])
                        )
                        yield list(zip(*parse_records(b"".join(slices))))

        # Partition by decompressed size. Spark would otherwise size tasks by these index rows,
        # which are tiny compared with the data they reference.
        tasks_by_size = (frames.agg(F.sum("reach")).first()[0] or 0) // _TASK_BYTES
        num_partitions = max(tasks_by_size, self._spark.sparkContext.defaultParallelism)
        partitioned = frames.repartition(
            num_partitions, "bundle", expr(f"frame div {_FRAMES_PER_RUN}")
        )
        return map_batches(
            partitioned.sortWithinPartitions("bundle", "frame"),
            read_partition,
            _RECORDS_SCHEMA,
        )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Join each revisit to its response's ``inherited_cols`` and page id (as ``refers_to``).

    These columns are null if the response is not in ``records``.
    """
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = records.filter(col("record_type") == REVISIT).drop(*inherited_cols)
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *inherited_cols
    )
    return union_by_name(responses, skew_safe_join(revisits, originals, "refers_to_id"))


def _deduplicate_payloads(
    scratch: Workspace, pages: DataFrame, min_bytes: int
) -> DataFrame:
    """Return responses with their ``payload``, and revisits with its digest, size and ``original``.

    Duplicates are detected by SHA-256, since SHA-1 is vulnerable to collision attacks. Revisit ids
    are materialized first, so pages are not shuffled when there are few revisits, and are shuffled
    once otherwise. Payloads are rehashed only for duplicate ids, to distinguish their rows.
    """
    sha256 = unhex(sha2("payload", 256))
    join_keys = ["page_id", "url", "sha256"]
    metadata_cols = {
        "sha1": unhex(F.sha1("payload")),
        "payload_bytes": length("payload"),
    }
    digests = scratch.store(
        pages.withColumns({"sha256": sha256, **metadata_cols}).drop("payload")
    )
    page_key = struct("page_id", "url")
    groups = digests.groupBy("sha256").agg(
        F.max(page_key).alias("original"), count("*").alias("rows")
    )
    duplicate_digests = groups.filter("rows > 1").drop("rows")
    is_revisit = (page_key != col("original")) & (col("payload_bytes") >= min_bytes)
    revisits = scratch.store(
        skew_safe_join(digests, duplicate_digests, "sha256", "inner")
        .filter(is_revisit)
        .distinct()
    )

    duplicate_ids = scratch.store(
        digests.groupBy("page_id").count().filter("count > 1").drop("count")
    )
    dup_id_pages = skew_safe_join(
        pages, duplicate_ids, "page_id", "left_semi"
    ).withColumn("sha256", sha256)
    dup_id_responses = scratch.store(
        skew_safe_join(
            dup_id_pages, revisits.select(*join_keys), join_keys, "left_anti"
        ).distinct()
    )
    handled_ids = scratch.store(
        revisits.select("page_id").union(duplicate_ids), replacing=digests
    )
    return union_by_name(
        skew_safe_join(pages, handled_ids, "page_id", "left_anti"),
        dup_id_responses,
        revisits,
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _encode_row(row: dict, date: str) -> tuple[Capture, bytes]:
    sha1 = row["sha1"] or hashlib.sha1(row["payload"]).digest()
    capture = Capture(row["page_id"], row["url"], sha1, date)
    if row["original"] is None:
        return capture, encode_response(capture, row["payload"])
    return capture, encode_revisit(
        capture, capture._replace(**row["original"]), row["payload_bytes"]
    )


def _write_bundle(
    records: Iterator[tuple[Capture, bytes]], folder: str, layout: ArchiveLayout
) -> Columns:
    """Write records until the bundle is full, and return their index entries."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    entries = []
    with fs.open_output_stream(temp_path, compression=None) as sink:
        writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
        for capture, record in records:
            entries.append(
                (capture.record_id, capture.page_id, *writer.add(record), len(record))
            )
            if writer.written >= layout.bundle_bytes:
                break
        bundle_name = f"{TaskContext.get().partitionId():05}-{writer.finish()}.warc.zst"
    fs.move(temp_path, f"{path}/{bundle_name}")
    record_ids, page_ids, *location_cols = zip(*entries)
    return record_ids, page_ids, pa.repeat(bundle_name, len(entries)), *location_cols


@contextmanager
def _opened(folder: str, bundle: str) -> Iterator[pa.NativeFile]:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{bundle}") as file:
        try:
            yield file
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{bundle}: {error}") from error
