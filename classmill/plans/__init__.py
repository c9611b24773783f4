"""Predefined jobs over the tables in `sources.tables`, and the model training workflow.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that also write files
take an `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`. The `*_sql`
modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
