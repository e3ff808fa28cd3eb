"""Write a job's tables to its output folder.

Existing output is never deleted. New data is staged next to the old and promoted only once it is
complete, so a failed job leaves the table unchanged. The old data is archived in a ``_replaced``
folder, which Parquet readers skip; its retention is up to whoever runs the jobs.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from callmetrics.sources import folders
from callmetrics.sources.dataset import table_path
from callmetrics.sources.scratch import new_folder

# Restarts detect completed writes by the _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return ``output_dir``, or a new scratch folder for a dry run if it is ``None``.

    The input folder is rejected, since a table cannot be replaced while it is being read.
    """
    if output_dir is None:
        return new_folder(spark)
    if folders.is_same_path(spark, str(data_dir), str(output_dir)):
        raise ValueError(
            f"the output folder must differ from the input folder {data_dir}"
        )
    return str(output_dir).rstrip("/")


def require_no_existing_tables(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> None:
    """Raise if any of the tables exist, as erasure jobs must not leave data in ``_replaced``."""
    if existing_tables := [
        name for name in table_names if folders.exists(spark, table_path(folder, name))
    ]:
        raise FileExistsError(
            f"{folder} already holds {', '.join(existing_tables)}; erase into a new folder"
        )


def replace_folder(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Replace the contents of ``path`` with ``rows``, passing ``options`` to the Spark writer."""
    spark = rows.sparkSession
    write_path = (
        _unique_sibling_path(path, "_incoming") if folders.exists(spark, path) else path
    )
    writer = rows.write.option(_SUCCESS_MARKER_KEY, True).options(**options)
    writer.save(write_path, file_format, partitionBy=partition_by)
    if write_path != path:
        promote_staged_folder(spark, write_path, path)


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace table ``name`` in ``folder`` with ``rows`` and return it read back from storage."""
    path = table_path(folder, name)
    replace_folder(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_table(rows: DataFrame, folder: str, name: str, **options: object) -> str:
    """Write ``rows`` to a staging path next to table ``name`` and return that path."""
    staging_path = _unique_sibling_path(table_path(folder, name), "_incoming")
    replace_folder(rows, staging_path, **options)
    return staging_path


def promote_staged_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Archive the contents of ``path`` and move the fully written ``staging_path`` into place."""
    retire(spark, path)
    folders.move(spark, staging_path, path)


def replace_partition(rows: DataFrame, path: str, column: str, value: object) -> None:
    """Replace the ``column=value`` partition with ``rows``, or drop it if ``rows`` is empty."""
    spark = rows.sparkSession
    partition = f"{column}={value}"
    staging_path = _unique_sibling_path(f"{path}/partitions", "_incoming")
    rows.write.parquet(staging_path, partitionBy=column)
    retire(spark, f"{path}/{partition}")
    if folders.exists(spark, f"{staging_path}/{partition}"):
        folders.move(spark, f"{staging_path}/{partition}", f"{path}/{partition}")


def retire(spark: SparkSession, path: str) -> None:
    """Archive any existing output at ``path`` in the sibling ``_replaced`` folder."""
    if folders.exists(spark, path):
        folders.move(spark, path, _unique_sibling_path(path, "_replaced"))


def append_to_table(rows: DataFrame, folder: str, name: str) -> None:
    path = table_path(folder, name)
    archive_incomplete_write(rows.sparkSession, path)
    rows.write.parquet(path, mode="append")


def archive_incomplete_write(spark: SparkSession, path: str) -> None:
    """Archive a killed write's task output, which Hadoop would commit along with the next write."""
    if folders.exists(spark, temporary_path := f"{path}/_temporary"):
        folders.move(spark, temporary_path, _unique_sibling_path(path, "_incoming"))


def copy_table_if_absent(rows: DataFrame, folder: str, name: str) -> None:
    """Initialize table ``name`` from ``rows``, unless an earlier run already finished writing it."""
    path = table_path(folder, name)
    if not folders.is_write_complete(rows.sparkSession, path):
        replace_folder(rows, path)


def _unique_sibling_path(path: str, sibling_folder: str) -> str:
    """Return a unique timestamped path in ``sibling_folder`` for another version of ``path``."""
    parent, _, name = path.rpartition("/")
    unique_prefix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return f"{parent}/{sibling_folder}/{unique_prefix}-{name}"
