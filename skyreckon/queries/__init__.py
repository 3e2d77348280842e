"""Predefined queries over a directory of accident tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job
write its outputs to a new directory under ``spark.checkpoint.dir``.

A query module's companion ``<topic>_sql`` module holds equivalent DuckDB SQL for the queries that
can be expressed in SQL. The tests compare the Spark and DuckDB results.
"""
