"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables of :mod:`shelfstat.schemas` as ``<name>.parquet``. Queries that run
a job write its outputs to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is an independent DuckDB
reference implementation that the tests compare with the Spark result.
"""
