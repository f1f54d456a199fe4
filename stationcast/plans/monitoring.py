"""Health checks for the station feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import (
    timestamp_ntz_literal,
    seconds_between,
    current_local_time,
)
from stationcast.horizons import MAX_STALENESS
from stationcast.operators.catalogue import flag_known_stations
from stationcast.operators.timelines import find_gaps, find_late_snapshots, find_outages
from stationcast.sources.status_feed import typed_entries
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "session_clock",
    "poll_completeness",
    "feed_outages",
    "station_gaps",
    "late_snapshots",
]


def session_clock(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report the session time zone, local time and latest snapshot timestamp, to detect clock skew.

    A negative lag, or a lag of whole hours, suggests that a writer uses the wrong time zone.
    """
    snapshots_df = Warehouse(spark, data_dir, location).snapshots.read()
    now = timestamp_ntz_literal(current_local_time())
    latest_timestamp = F.max("date")
    return snapshots_df.agg(
        F.current_timezone().alias("session_time_zone"),
        now.alias("local_time"),
        latest_timestamp.alias("newest_snapshot"),
        seconds_between(latest_timestamp, now).alias("lag_seconds"),
    )


def poll_completeness(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count the failed pages and missing stations in each landed poll, as a check before forecasting from it."""
    warehouse = Warehouse(spark, data_dir, location)
    stations_df = warehouse.stations.read()
    entries_df = typed_entries(warehouse.landed("status_pages"))
    # Every page has exactly one row at position 0 or 1.
    station_counts_df = entries_df.groupBy("date", "station_id").agg(
        F.count_if(F.col("position") <= 1).alias("pages"),
        F.count_if("bad_page").alias("bad_pages"),
        F.count_if(F.col("position") > 0).alias("entries"),
    )
    flagged_df = flag_known_stations(station_counts_df, stations_df)
    polls_df = flagged_df.groupBy("date").agg(
        F.sum("pages").alias("pages"),
        F.sum("bad_pages").alias("bad_pages"),
        F.sum("entries").alias("entries"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("entries"))).alias(
            "unknown_entries"
        ),
        F.count_if("known").alias("stations_seen"),
    )
    return polls_df.withColumn(
        "stations_missing",
        stations_df.agg(F.count("*")).scalar() - F.col("stations_seen"),
    )


def feed_outages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find ten-minute slots in which no station reported, and which are therefore missing from the lag matrices.

    ``off_grid_rows`` counts the snapshots received during the outage: 0 if the feed was down, more if it was slow.
    """
    return find_outages(Warehouse(spark, data_dir, location).snapshots.read())


def station_gaps(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    over_minutes: int = 30,
) -> DataFrame:
    """Find the intervals in which a station did not report, which the models treat as zero bikes."""
    warehouse = Warehouse(spark, data_dir, location)
    return find_gaps(
        warehouse.snapshots.read(),
        warehouse.stations.read(),
        timedelta(minutes=over_minutes),
    )


def late_snapshots(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find late-arriving snapshots that were already stale on arrival, and so never appeared on a live board."""
    return find_late_snapshots(
        Warehouse(spark, data_dir, location).snapshots.read(), MAX_STALENESS
    )
