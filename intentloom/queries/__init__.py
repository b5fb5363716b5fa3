"""Predefined jobs over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new directory under the
session's ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
