"""Detect the distinct schemas among a Parquet table's files by reading their footers."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sample_file_per_schema(spark: SparkSession, path: str) -> DataFrame:
    """Return the first ``file`` for each distinct schema. Executors read only the file footers.

    A file that Arrow cannot open is treated as having a unique schema, so it is never skipped.
    """

    # Nested, so that executors do not need this package installed.
    def read_schema_signature(file: str) -> str:
        try:
            fs, fs_path = pyarrow.fs.FileSystem.from_uri(quote(file, safe=":/@"))
            schema = pq.read_metadata(fs_path, filesystem=fs).schema
        except (OSError, pa.ArrowException):
            return file
        return ", ".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in schema)

    def add_schema_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.array(
                map(read_schema_signature, batch["path"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "layout": signatures})

    files_df = spark.read.format("binaryFile").load(path).select("path")
    signatures_df = files_df.mapInArrow(
        add_schema_signatures, "path string, layout string"
    )
    return (
        signatures_df.groupBy("layout").agg(F.min("path").alias("file")).select("file")
    )
