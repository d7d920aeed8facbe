"""Predefined queries over a directory of the service's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
