"""Sources, state store settings and triggers shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callmetrics.session import is_local
from callmetrics.sources import Dataset
from callmetrics.sources.output import resolve_output_folder

_STATE_STORE = "spark.sql.streaming.stateStore"

# Use RocksDB, as state is never evicted and would outgrow the heap. Session settings take precedence.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    ``files_per_batch`` caps the files per micro-batch. Without ``every`` the job processes the
    available files and stops; with an interval such as ``"1 minute"`` it polls until it is stopped.
    """

    files_per_batch: int = 1000
    every: str | None = None


class StreamRun:
    """One run of a streaming job, reading ``data_dir`` and writing output and state to ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        trigger_config: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, data_dir, output_dir)
        self.fixed = Dataset(spark, data_dir)
        self._data_dir = str(data_dir).rstrip("/")
        self._pace = trigger_config

    def arriving(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, using its declared schema."""
        reader = self.spark.readStream.schema(self.fixed[table_name].schema)
        reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self._data_dir}/{{{table_name}.parquet}}")

    def run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed."""
        interval = self._pace.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Each partition opens its own state stores, so the default 200 is too many for one machine.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with _apply_default_settings(self.spark, settings):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the session has not set. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate a stream without a watermark, so duplicates are dropped however late they arrive.

    Rows are compared on ``key_columns``, or on all columns if none are given.
    """
    return stream_df.dropDuplicates(list(key_columns or stream_df.columns))
