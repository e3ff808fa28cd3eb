from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from callmetrics.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.exports import write_export
from tests.support.sessions import MULTI_PARTITION_CONF, create_isolated_session

# Disable the optimizing JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        "callmetrics tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Lets the many short-lived sessions share their generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def spread(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables with many partitions and no broadcast joins."""
    return create_isolated_session(spark, MULTI_PARTITION_CONF)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def export(tmp_path: Path):
    """Return a function that writes the given tables to a new directory, with the others empty."""
    export_dirs = (tmp_path / f"export{i}" for i in range(100))
    return lambda **tables: write_export(next(export_dirs), tables)


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")
