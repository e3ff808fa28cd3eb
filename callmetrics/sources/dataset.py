"""Typed access to a folder of tables.

A table is stored at ``<folder>/<name>.parquet``, as one file or a folder of files. Raw exports stack
the two tag catalogs in ``tag_catalog`` and their assignments in ``tag_assignments``; this library
writes the four tables separately. Both layouts are read through the same interface.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from callmetrics.model import TABLES
from callmetrics.model.tables import PROVIDER_TAG_CATALOG
from callmetrics.sources import folders
from callmetrics.sources.footers import sample_file_per_schema

# Tables by name: a ``Dataset``, or a plain dict of DataFrames from any other source.
Tables = Mapping[str, DataFrame]

# Column types of every table that a data folder can contain.
STORED_TYPES: dict[str, dict[str, str]] = {
    **{name: table.types for name, table in TABLES.items()},
    "tag_catalog": {"id": "bigint", "tag_kind": "string", **PROVIDER_TAG_CATALOG.types},
    "tag_assignments": {
        "tag_id": "bigint",
        "tag_kind": "string",
        "provider_id": "bigint",
        "room_id": "bigint",
    },
    "inbound_rows": {
        "seq_no": "bigint",
        "batch_id": "bigint",
        "target_table": "string",
        "batch_kind": "string",
        "received_at": "timestamp_ntz",
        "column_names": "array<string>",
        "cells": "array<string>",
    },
}

# Other stored types accepted for each declared type. Zoned timestamps are read as UTC wall time.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "decimal(5,2)": ("decimal(4,2)", "decimal(3,2)"),
    "timestamp_ntz": ("timestamp",),
}

# Counters that are 32-bit in exports and 64-bit in this library's output. Read as stored.
COUNTER_COLUMNS = {"providers": ("total_minutes",), "members": ("token_balance",)}


@dataclass(frozen=True)
class _StackedSource:
    """The location of a model table within a stacked export."""

    export: str
    tag_kind: str
    renamed: dict[str, str] = field(default_factory=dict)


_STACKED_SOURCES = {
    "provider_tag_catalog": _StackedSource("tag_catalog", "provider"),
    "room_tag_catalog": _StackedSource("tag_catalog", "room"),
    "provider_tag_assignments": _StackedSource("tag_assignments", "provider"),
    "room_tag_assignments": _StackedSource(
        "tag_assignments", "room", {"tag_id": "room_tag_id"}
    ),
}


class SchemaError(ValueError):
    """Raised when a stored table lacks a declared column or stores it with an incompatible type."""


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> str:
    return _to_ddl(STORED_TYPES[name])


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


class Dataset(Tables):
    """A mapping of the model tables, opened lazily with their declared schemas.

    Given several folders, each table is read from the first that contains it, so the output of a
    job that rewrites a few tables can overlay its input. ``inbound_rows`` is also available by name.
    """

    def __init__(self, spark: SparkSession, *data_dirs: str) -> None:
        self._spark = spark
        self._data_dirs = data_dirs
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in STORED_TYPES:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def files(self, name: str) -> DataFrame:
        """Return one row per source file of the table, with Spark's ``_metadata`` column."""
        path, _ = self._place(name)
        return self._spark.read.format("binaryFile").load(path)

    def _place(self, name: str) -> tuple[str, str]:
        """Resolve the table's path and the name it is stored under."""
        candidate_names = (
            [name, _STACKED_SOURCES[name].export]
            if name in _STACKED_SOURCES
            else [name]
        )
        for folder, stored_name in product(self._data_dirs, candidate_names):
            if folders.exists(self._spark, path := table_path(folder, stored_name)):
                return path, stored_name
        raise FileNotFoundError(
            f"no table {name} in {', '.join(map(str, self._data_dirs))}"
        )

    def _open(self, name: str) -> DataFrame:
        path, stored_name = self._place(name)
        schema = _verified_schema(
            self._spark, path, stored_name, folders.fingerprint(self._spark, path)
        )
        df = self._spark.read.schema(schema).parquet(path)
        if stored_name == name:
            return df
        filtered_df = df.filter(f"tag_kind = '{_STACKED_SOURCES[name].tag_kind}'")
        return filtered_df.withColumnsRenamed(
            _STACKED_SOURCES[name].renamed
        ).selectExpr(*TABLES[name].columns)


@lru_cache(maxsize=256)
def _verified_schema(spark: SparkSession, path: str, name: str, version: int) -> str:
    """Validate every file's schema and return the table's read schema, cached per ``version``."""
    column_types = dict(STORED_TYPES[name])
    for file, file_types in _iter_file_schemas(spark, path):
        column_types.update(
            (c, "bigint")
            for c in COUNTER_COLUMNS.get(name, ())
            if file_types.get(c) == "bigint"
        )
        verify_types(file, file_types, column_types)
    return _to_ddl(column_types)


def _iter_file_schemas(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield a sample file and its column types for each distinct schema in the table."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        # Treat a folder with no files yet as an empty table.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return
    if len(files := df._jdf.inputFiles()) == 1:
        yield files[0], dict(df.dtypes)
    else:
        # Safe to collect: usually one row, and at most one per file already listed on the driver.
        for (file,) in sample_file_per_schema(spark, path).collect():
            yield file, dict(spark.read.parquet(file).dtypes)


def verify_types(
    path: str, actual_types: Mapping[str, str], declared_types: Mapping[str, str]
) -> None:
    """Reject an incompatible stored schema. Spark would silently read a missing column as nulls."""
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in declared_types.items()
        if actual_types.get(column) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
