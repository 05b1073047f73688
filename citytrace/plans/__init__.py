"""Runnable jobs: each reads the telemetry tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; the parameters carry the
defaults a monitoring team would start from. Where a job's result can be
stated in SQL, the module defines that SQL next to the job as a constant
named for what it computes; the tests run it on DuckDB over the same tables.
"""
