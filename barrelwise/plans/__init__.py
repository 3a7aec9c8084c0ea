"""Batch jobs and reports, one package per domain.

In each package, the transformations take and return DataFrames. The `queries` module binds them to
the tables in a data directory as functions of `(spark, data_dir)`, and the `sql` directory holds
equivalent DuckDB queries that the tests use as a reference.
"""
