"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables defined in `tuneloom.sources.tables`. Jobs write any output to the session's scratch
directory. Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as an independent check.
"""
