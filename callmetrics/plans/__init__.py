"""Batch jobs, grouped by domain.

Most jobs have two parts: a DataFrame transformation that contains the logic, and an entry point
taking ``(spark, data_dir)`` that applies it to a directory of tables. A ``.sql`` file next to the
code provides a DuckDB reference query, and the tests check that both return the same result.
"""
