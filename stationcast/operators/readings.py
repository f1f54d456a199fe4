"""Deduplication of snapshots and weather observations.

These operators use aggregations rather than window functions, so the rows of a hot station are never all sent to
one task. The output has at most one row per station and minute or timestamp, however often the station reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.periods import MINUTE, with_period_start
from stationcast.operators.skew import estimate_partition_count
from stationcast.schemas import BIKE_COUNT_COLUMN, WEATHER_MEASURES, READING_COLUMNS


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null ``station_id`` and ``date``."""
    return snapshots.filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())


def with_slot(snapshots: DataFrame) -> DataFrame:
    """Add a ``slot`` column containing ``date`` truncated to the minute."""
    return with_period_start(snapshots, "date", MINUTE, "slot")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the lowest ``id`` and that row's ``values``, including nulls.

    The ``readings`` column holds the number of input rows per key.
    """
    first_values = [F.min_by(name, "id").alias(name) for name in values]
    return df.groupBy(*keys).agg(
        F.min("id").alias("id"), *first_values, F.count("*").alias("readings")
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the ``values`` of the row with the highest ``id``, including nulls."""
    return df.groupBy(*keys).agg(*(F.max_by(name, "id").alias(name) for name in values))


def get_first_per_minute(snapshots: DataFrame) -> DataFrame:
    """Return the first snapshot to arrive for each station and ``slot``.

    Most station-minutes have a single snapshot, so map-side aggregation would only use up memory and spill.
    The input is first range-partitioned by time into partitions of bounded size, which also suits writing by day.
    """
    partitioned_df = with_slot(filter_valid_snapshots(snapshots)).repartitionByRange(
        estimate_partition_count(snapshots), "slot", "station_id"
    )
    return deduplicate_keep_first(
        partitioned_df, ["station_id", "slot"], ["date", *READING_COLUMNS]
    )


def get_minute_counts(
    snapshots: DataFrame, stations: DataFrame, *, by_station: bool = False
) -> DataFrame:
    """Return ``bikes`` from the first snapshot of each catalogued station and ``slot``, dropping null counts.

    ``by_station`` repartitions by station into partitions of bounded size, for a downstream per-station window.
    """
    counts = get_first_per_minute(snapshots).select(
        "station_id", "slot", F.col(BIKE_COUNT_COLUMN).alias("bikes")
    )
    if by_station:
        counts = counts.repartition(estimate_partition_count(snapshots), "station_id")
    # Use an inner join: it stays above the aggregate, whereas a semi join is pushed down to the skewed input.
    return counts.filter(F.col("bikes").isNotNull()).join(
        stations.select("station_id"), "station_id"
    )


def get_latest_per_station(
    snapshots: DataFrame, values: Sequence[str] = READING_COLUMNS
) -> DataFrame:
    """Return the latest snapshot per station by ``date``, breaking ties by highest ``id``."""
    latest_df = (
        filter_valid_snapshots(snapshots)
        .groupBy("station_id")
        .agg(F.max(F.struct("date", "id", *values)).alias("latest"))
    )
    return latest_df.select("station_id", "latest.*")


def deduplicate_weather(weather: DataFrame) -> DataFrame:
    """Deduplicate weather observations on ``date``, keeping the last to arrive."""
    return deduplicate_keep_last(
        weather.filter(F.col("date").isNotNull()), ["date"], ["main", *WEATHER_MEASURES]
    )
