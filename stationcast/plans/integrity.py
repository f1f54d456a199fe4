"""Key uniqueness and referential integrity checks for the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.catalogue import flag_known_stations
from stationcast.operators.integrity import (
    count_by_key,
    find_orphan_snapshots,
    summarize_key,
)
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "key_violations",
    "repeated_keys",
    "orphan_snapshots",
    "forecast_station_check",
]


def key_violations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count the null and duplicate values of every primary and natural key, including keys with no violations."""
    return _audit_all_keys(Warehouse(spark, data_dir, location), summarize_key)


def repeated_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List the duplicate key values counted by ``key_violations``, so that they can be fixed."""

    def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        duplicates = count_by_key(df, key_columns).filter(
            ~F.col("has_null") & (F.col("copies") > 1)
        )
        return duplicates.select(
            F.concat_ws(",", *key_columns).alias("key_value"), "copies"
        )

    return _audit_all_keys(Warehouse(spark, data_dir, location), find_duplicate_keys)


def orphan_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find the snapshots whose station is not in the catalogue.

    Matching is case- and whitespace-sensitive. Null station ids are allowed.
    """
    warehouse = Warehouse(spark, data_dir, location)
    return find_orphan_snapshots(
        warehouse.snapshots.read(), warehouse.stations.read()
    ).select("id", "station_id", "date")


def forecast_station_check(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count the logged forecasts per station and horizon, and flag whether each station is in the catalogue."""
    warehouse = Warehouse(spark, data_dir, location)
    forecast_log = warehouse.forecasts.read()
    totals = forecast_log.groupBy("station_id", "horizon").agg(
        F.count("*").alias("forecasts"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    flagged = flag_known_stations(totals, warehouse.stations.read())
    return flagged.select(
        "station_id", "horizon", "known", "forecasts", "first_time", "last_time"
    )


def _audit_all_keys(
    warehouse: Warehouse, audit: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    table_keys = [
        ("stations", warehouse.stations, ["station_id"]),
        ("bike_snapshots", warehouse.snapshots, ["id"]),
        ("bike_snapshots", warehouse.snapshots, ["station_id", "date"]),
        ("weather", warehouse.weather, ["id"]),
        ("weather", warehouse.weather, ["date"]),
        ("forecast_log", warehouse.forecasts, ["station_id", "horizon", "time"]),
    ]
    audit_results = [
        audit(table.read(), key).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            "*",
        )
        for name, table, key in table_keys
    ]
    return reduce(DataFrame.unionByName, audit_results)
