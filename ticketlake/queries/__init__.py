"""Predefined queries over a directory of help desk source tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The directory is treated as read-only: queries that
write data use the session's work directory. Each module has a ``*_sql`` counterpart with independent
DuckDB SQL implementations, which the tests use as a reference for the Spark results.
"""
