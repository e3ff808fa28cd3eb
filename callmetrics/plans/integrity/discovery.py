"""Data profiling to discover the constraints that hold in the data, declared or not."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from callmetrics.functions.text import normalize_text
from callmetrics.model import TABLES
from callmetrics.operators.dependencies import (
    DependencySearch,
    find_inclusion_dependencies,
)
from callmetrics.operators.frames import run_concurrently
from callmetrics.operators.joins import deduplicate_rows
from callmetrics.sources import Dataset
from callmetrics.sources.scratch import workspace

_RULES_SCHEMA = (
    "table_name string, kind string, determinant string, target string, rows_checked bigint,"
    " violations bigint"
)


def discover_rules(
    spark: SparkSession,
    data_dir: str,
    tolerance: Fraction = Fraction(2, 100),
    max_determinant_size: int = 2,
) -> DataFrame:
    """Discover approximate keys, functional dependencies and inclusion dependencies.

    A rule holds if its violation rate is at most ``tolerance`` among rows with no null in the
    determinant. Determinants have up to ``max_determinant_size`` columns, and only minimal ones are
    returned. An ``inclusion`` means that an id column's values are a subset of another table's
    assigned ids. Exact duplicate rows count once, and string comparison ignores case and trailing
    spaces.
    """
    dataset = Dataset(spark, data_dir)
    id_fields = [
        (t.name, field)
        for t in TABLES.values()
        for field in t.fields
        if field.type == "bigint"
    ]
    with workspace(spark) as scratch:

        def normalize_table(name: str) -> DataFrame:
            normalized_columns = {
                c: normalize_text(c)
                for c, dtype in dataset[name].dtypes
                if dtype == "string"
            }
            deduplicated_df = deduplicate_rows(
                dataset[name], TABLES[name].primary_key.columns, scratch.store
            )
            return deduplicated_df.withColumns(normalized_columns)

        tables = dict(zip(dataset, run_concurrently(spark, normalize_table, dataset)))
        search = DependencySearch(scratch, tables, tolerance)
        inclusion_dependencies = find_inclusion_dependencies(
            search.tables,
            [(name, field.name) for name, field in id_fields],
            [(name, field.name) for name, field in id_fields if field.assigned],
        )
        rules = [
            *search.minimal_rules(max_determinant_size),
            *(rule for rule in inclusion_dependencies if rule.holds(tolerance)),
        ]
    rows = [
        tuple(rule._replace(determinant=",".join(rule.determinant)))
        for rule in sorted(rules)
    ]
    return spark.createDataFrame(rows, _RULES_SCHEMA)
