"""Streaming ingestion of the bike status and weather feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.plans.ingest import ingest_status_pages, ingest_weather_responses
from stationcast.schemas import WEATHER_MEASURES, READING_COLUMNS
from stationcast.sources.table import Table
from stationcast.sources.warehouse import Warehouse
from stationcast.streaming.runner import DEFAULT_STREAM_CONFIG, StreamConfig, as_landed

__all__ = ["stream_bike_ingest", "stream_weather_ingest"]


def stream_bike_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Run ``ingest_bike`` on incoming status pages, and return all snapshots ingested from the feed.

    Duplicate pages are ignored, however late they arrive.
    """
    warehouse = Warehouse(spark, data_dir, location)
    intake.run(
        warehouse,
        "stream_bike_ingest",
        lambda batch_df, _: ingest_status_pages(warehouse, batch_df),
        status_pages=as_landed,
    )
    return _read_feed_rows(warehouse.snapshots).select(
        "response_id", "position", *READING_COLUMNS, "station_id", "date"
    )


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Run ``ingest_weather`` on incoming responses, and return all observations ingested from the feed."""
    warehouse = Warehouse(spark, data_dir, location)
    intake.run(
        warehouse,
        "stream_weather_ingest",
        lambda batch_df, _: ingest_weather_responses(warehouse, batch_df),
        weather_responses=as_landed,
    )
    return _read_feed_rows(warehouse.weather).select(
        "response_id", "date", "main", *WEATHER_MEASURES, "place"
    )


def _read_feed_rows(table: Table) -> DataFrame:
    return table.read_written().filter(F.col("response_id").isNotNull())
