"""Batch jobs: each reads its tables from ``data_dir`` and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, they use a temporary directory
that exists for the lifetime of the Spark application.

A job module's ``*_sql`` counterpart holds the equivalent DuckDB reference queries used in tests.
"""
