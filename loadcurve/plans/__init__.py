"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A data directory holds one ``<table>.parquet`` file or directory per table in ``loadcurve.schemas``.
A store's directory can also be used as the data directory for the demand and weather reports.

Queries that write take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, an equivalent DuckDB statement is
defined next to it as ``<NAME>_SQL``, and the tests check that both return the same result.
"""
