"""Path and folder utilities backed by the same Hadoop file system that Spark uses."""

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the name, size and modification time of every file at or below ``path``.

    If Arrow cannot list the files, returns a new random value on every call.
    """
    try:
        fs, fs_path = pyarrow.fs.FileSystem.from_uri(
            quote(qualify_path(spark, path), safe=":/@")
        )
        file_infos = [fs.get_file_info(fs_path)]
        if not file_infos[0].is_file:
            file_infos = fs.get_file_info(
                pyarrow.fs.FileSelector(fs_path, recursive=True)
            )
    except (OSError, pa.ArrowException):
        return uuid.uuid4().int
    return hash(frozenset((info.path, info.size, info.mtime_ns) for info in file_infos))


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths refer to the same location once fully qualified."""
    return qualify_path(spark, first_path) == qualify_path(spark, second_path)


def move(spark: SparkSession, source_path: str, new_path: str) -> None:
    fs, source = resolve_hadoop_path(spark, source_path)
    _, target = resolve_hadoop_path(spark, new_path)
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {source_path} to {new_path}")
