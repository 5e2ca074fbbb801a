"""Predefined jobs that run on a directory of the standard tables. Each takes ``(spark, data_dir)``.

The jobs show how to combine the library's components. Those that write use a new scratch namespace or directory
and return the written data. ``sql/`` contains equivalent DuckDB queries for many of them, used by the tests.
"""
