"""Table readers and writers for any file system that Spark supports."""

from callmetrics.sources.dataset import Dataset, SchemaError, Tables

__all__ = ["Dataset", "SchemaError", "Tables"]
