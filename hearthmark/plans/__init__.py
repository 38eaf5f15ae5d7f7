"""Batch jobs and reports.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also accept ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB
queries that the tests use as reference implementations.
"""
