"""The runnable jobs, grouped by subject.

A job is a function ``(spark, input_dir, settings)`` that runs a pipeline and returns its result as a DataFrame.
Each module has a matching ``_sql`` module of DuckDB reference queries, which the tests compare the results against.
"""
