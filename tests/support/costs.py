"""Capture task input, shuffle and output metrics from a local Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRIC_NAMES = (
    "recordsRead",
    "shuffleRecordsWritten",
    "shuffleBytesWritten",
    "recordsWritten",
)


@contextmanager
def task_costs(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that holds the executor metric deltas once the ``with`` block exits."""
    source = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counters = {name: source.metricRegistry().counter(name) for name in _METRIC_NAMES}
    metrics = {name: counter.getCount() for name, counter in counters.items()}
    yield metrics
    metrics.update(
        {name: counter.getCount() - metrics[name] for name, counter in counters.items()}
    )
