"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write tables also take ``output``, the directory of a :class:`halfstar.storage.store.Store`.
If it is omitted, the tables are written to scratch storage and kept for the lifetime of the application.

Each ``*_sql`` module holds DuckDB reference queries for the job module of the same name. The
tests compare their results.
"""
