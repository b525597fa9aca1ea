"""Batch jobs, organized into one package per subject area.

Functions taking `(spark, location)` read from a directory of Parquet tables or a published warehouse.
Each package's `sql.py` contains the DuckDB reference queries that tests use to verify the results.
"""
