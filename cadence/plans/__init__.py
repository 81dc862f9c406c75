"""The named jobs. Each job is a function of ``(spark, data_dir)`` that reads the
loaded tables from ``data_dir`` and returns its result as a DataFrame.

Modules that can state their result in plain SQL keep that SQL beside the job as
a ``*_SQL`` constant, written for DuckDB over the same tables; the test-suite
runs both and compares them.
"""
