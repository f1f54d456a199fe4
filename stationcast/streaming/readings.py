"""Streaming jobs that maintain tables derived from the snapshot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import from_local_time
from stationcast.operators.readings import (
    deduplicate_keep_first,
    get_latest_per_station,
    filter_valid_snapshots,
    with_slot,
)
from stationcast.schemas import (
    BIKE_COUNT_COLUMN,
    FIRST_READINGS,
    SNAPSHOTS,
    STATION_MINUTE,
)
from stationcast.sources.warehouse import Warehouse
from stationcast.streaming.runner import DEFAULT_STREAM_CONFIG, StreamConfig, as_landed

__all__ = ["stream_dedup", "stream_latest_status"]


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
    max_delay: str | None = None,
) -> DataFrame:
    """Deduplicate incoming snapshots by station and minute into ``first_readings``, and return that table.

    For each key, the reading with the lowest id in the first micro-batch containing that key is kept. With a
    ``max_delay`` such as ``"2 hours"``, watermarked state replaces the table lookups. This is faster, but readings
    beyond the watermark may be dropped, and an arbitrary reading from the first micro-batch is kept.
    """
    warehouse = Warehouse(spark, data_dir, location)
    table = warehouse.first_readings
    key_columns = STATION_MINUTE.names

    def append_new_readings(batch_df: DataFrame, batch_key: str) -> None:
        new_readings = (
            batch_df
            if max_delay
            else table.unseen(
                deduplicate_keep_first(batch_df, key_columns, [BIKE_COUNT_COLUMN]),
                key_columns,
            )
        )
        table.append(table.clustered(new_readings), batch_key)

    def prepare_readings(snapshots: DataFrame) -> DataFrame:
        readings = with_slot(filter_valid_snapshots(snapshots)).select(
            *FIRST_READINGS.names
        )
        if not max_delay:
            return readings
        # Watermarks require a time-zone-aware timestamp. Any fixed zone works.
        event_time_df = readings.withColumn(
            "event_time", from_local_time(F.col("slot"), "UTC")
        )
        return event_time_df.withWatermark("event_time", max_delay).dropDuplicates(
            ["station_id", "event_time"]
        )

    if max_delay and intake.follows_warehouse("bike_snapshots"):
        raise ValueError(
            "A watermark needs a stream of files, so max_delay cannot go with following the warehouse."
        )
    intake.run(
        warehouse, "stream_dedup", append_new_readings, bike_snapshots=prepare_readings
    )
    return table.read()


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Upsert the latest reading for each cataloged station into ``latest_status``, and return that table.

    Readings are ordered by event time, so a late arrival never overwrites a newer reading.
    """
    warehouse = Warehouse(spark, data_dir, location)
    table = warehouse.latest_status

    def upsert(batch_df: DataFrame, batch_key: str) -> None:
        latest_df = get_latest_per_station(
            batch_df.unionByName(table.read().select(*SNAPSHOTS.names))
        )
        table.replace(
            latest_df.join(warehouse.stations.read(), "station_id"), batch_key
        )

    intake.run(warehouse, "stream_latest_status", upsert, bike_snapshots=as_landed)
    return table.read()
