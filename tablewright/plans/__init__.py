"""The house price and store demand jobs.

A function taking ``(spark, data_dir)`` is a named query: it reads its tables from ``data_dir`` and
returns a DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir``;
each has a corresponding job function that takes an explicit output directory.
Each ``*_sql`` module provides DuckDB SQL equivalents of the exact queries in its companion module,
used as reference implementations in tests.
"""
