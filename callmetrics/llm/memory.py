"""Utilities for limiting executor memory usage, which is shared by the JVM and Python workers."""

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 7 << 20

# Parameter ids for glibc's mallopt, and the amount of freed memory the allocator may retain.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3
_RETAINED_MEMORY_BYTES = 32 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times in transit, in off-heap memory that Spark does not limit.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)


def reuse_worker_memory() -> None:
    """Let this worker retain some freed memory for reuse until ``release_worker_memory`` is called.

    Otherwise, a loop over short-lived arrays of about a megabyte returns each one to the OS and
    spends half its time on page faults for the next allocation.
    """
    if mallopt := getattr(ctypes.pythonapi, "mallopt", None):
        mallopt(_M_TRIM_THRESHOLD, _RETAINED_MEMORY_BYTES)
        mallopt(_M_MMAP_THRESHOLD, _RETAINED_MEMORY_BYTES)


def release_worker_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Request a full garbage collection on the executors by running one small task per core.

    A JVM heap that grew during sorts and joins does not shrink until a full GC, even when nearly
    empty, which leaves no memory for the next job's Python workers.
    """
    cores = spark.sparkContext.defaultParallelism
    gc_requests = spark.range(cores, numPartitions=cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    )
    gc_requests.write.format("noop").mode("append").save()
