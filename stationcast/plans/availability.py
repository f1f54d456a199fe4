"""Bike availability by station and time.

Unless noted otherwise, jobs use the first snapshot per catalogued station and minute, dropping it if its count is
null. A station is considered empty when its count is 0 or less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.horizons import WEATHER_VALIDITY
from stationcast.operators.as_of import asof_join_backward
from stationcast.operators.periods import HOUR, with_period_start
from stationcast.operators.quantiles import compute_integer_quantiles
from stationcast.operators.readings import (
    get_minute_counts,
    filter_valid_snapshots,
    deduplicate_weather,
)
from stationcast.operators.timelines import find_empty_spells
from stationcast.schemas import BIKE_COUNT_COLUMN
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "station_hourly_profile",
    "empty_station_spells",
    "availability_with_weather",
    "approx_count_quantiles",
    "approx_reporting_stations",
]

# Each HyperLogLog sketch has 2**14 registers, giving a standard error of 0.8%.
_SKETCH_BITS = 14
_SATURDAY = 5


def station_hourly_profile(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each station's availability statistics by hour of day, separately for weekdays and weekends."""
    counts = _counts(Warehouse(spark, data_dir, location))
    time_keys = [
        (F.weekday("slot") >= _SATURDAY).alias("is_weekend"),
        F.hour("slot").alias("hour_of_day"),
    ]
    return counts.groupBy("station_id", *time_keys).agg(
        F.count("*").alias("readings"),
        F.avg("bikes").alias("mean_bikes"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.avg((F.col("bikes") <= 0).cast("double")).alias("empty_share"),
    )


def empty_station_spells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find the periods in which a station had no bikes. A non-empty reading ends a period; a reporting gap does not."""
    warehouse = Warehouse(spark, data_dir, location)
    return find_empty_spells(
        get_minute_counts(
            warehouse.snapshots.read(), warehouse.stations.read(), by_station=True
        )
    )


def availability_with_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join network-wide bike and empty-station totals per poll to the latest weather from the preceding 30 minutes."""
    warehouse = Warehouse(spark, data_dir, location)
    counts = _counts(warehouse)
    poll_totals = counts.groupBy("slot").agg(
        F.count("*").alias("stations"),
        F.sum("bikes").alias("bikes"),
        F.count_if(F.col("bikes") <= 0).alias("empty_stations"),
    )
    joined_df = asof_join_backward(
        poll_totals,
        deduplicate_weather(warehouse.weather.read()),
        [],
        F.col("slot"),
        "sky",
        WEATHER_VALIDITY,
    )
    return joined_df.select(*poll_totals.columns, "sky.*").drop("date")


def approx_count_quantiles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute each catalogued station's p10, p50 and p90 bike count, over all snapshots with a non-null count."""
    warehouse = Warehouse(spark, data_dir, location)
    counts = warehouse.snapshots.read().filter(F.col(BIKE_COUNT_COLUMN).isNotNull())
    quantiles = compute_integer_quantiles(
        counts, "station_id", F.col(BIKE_COUNT_COLUMN), F.lit(1), (10, 50, 90)
    )
    station_ids = warehouse.stations.read().select("station_id")
    return quantiles.withColumnRenamed("total", "readings").join(
        station_ids, "station_id"
    )


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reporting stations per hour and per day, including uncatalogued stations.

    A fixed-size HyperLogLog sketch is built for each hour, and daily sketches are the union of the hourly ones.
    """
    snapshots = filter_valid_snapshots(
        Warehouse(spark, data_dir, location).snapshots.read()
    )
    # Hash the id because the sketch would ignore an empty string.
    station_hash = F.xxhash64("station_id")
    by_hour = with_period_start(snapshots, "date", HOUR, "hour").groupBy("hour")
    hourly_sketches = by_hour.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(station_hash, _SKETCH_BITS).alias("sketch"),
    )
    sketches_with_day = hourly_sketches.withColumn(
        "day", F.to_date("hour").cast("timestamp_ntz")
    )
    period_sketches = sketches_with_day.unpivot(
        ["rows", "sketch"], ["hour", "day"], "period", "period_start"
    )
    # An unmerged sketch's estimate depends on input order. The self-union forces a merge, making it order-independent.
    merged_sketch = F.hll_union_agg("sketch")
    return period_sketches.groupBy("period", "period_start").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "stations"
        ),
    )


def _counts(warehouse: Warehouse) -> DataFrame:
    return get_minute_counts(warehouse.snapshots.read(), warehouse.stations.read())
