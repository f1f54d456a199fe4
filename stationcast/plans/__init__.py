"""Batch jobs.

Every job is called as ``job(spark, data_dir, location=None, **options)`` and returns a DataFrame. ``data_dir``
contains the input tables and is read-only. ``location`` is the warehouse directory that the job writes to, which
also holds the output of earlier jobs. If it is omitted, the job uses a new directory.

Each ``*_sql`` module contains DuckDB reference queries that independently verify the corresponding job module.
"""
