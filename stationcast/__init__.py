"""Bike-share availability on Spark: ingestion, forecasts, dashboards and audits.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and persisted tables, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.1.0"
