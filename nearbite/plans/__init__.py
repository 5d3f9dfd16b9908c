"""Batch jobs.

Every job is a function ``job(spark, data, ...)`` that returns its result as a DataFrame. ``data`` specifies the input
table locations (see :mod:`nearbite.sources.tables`). A job that also writes files takes an ``output`` directory and
writes a ``report.json`` there; the default is a temporary directory under ``spark.checkpoint.dir``.

Each module's companion ``<module>_sql`` holds equivalent DuckDB queries, which the tests use as a reference.
"""
