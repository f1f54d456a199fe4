"""Streaming forecast error metrics."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.scores import ErrorMetrics, pooled_error_metrics
from stationcast.operators.accuracy import hourly_error_sums
from stationcast.schemas import BIKE_COUNT_COLUMN, ERROR_SUMS
from stationcast.sources.warehouse import Warehouse
from stationcast.streaming.pairing import IntervalJoin
from stationcast.streaming.runner import DEFAULT_STREAM_CONFIG, StreamConfig
from stationcast.streaming.two_streams import (
    MicroBatch,
    LiveAggregation,
    DualStreamInputs,
)

__all__ = ["stream_forecast_accuracy"]

_ERROR_SUM_COLUMNS = ["horizon", "hour_start", *ERROR_SUMS.names]


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
    open_minutes: int = 30,
) -> DataFrame:
    """Incrementally update ``hourly_errors`` from the forecast and snapshot streams, and return that table.

    Each forecast is compared with every bike count recorded in its due window. A pair is counted in the micro-batch in
    which its second row arrives. Until ``open_minutes`` after the end of its hour it comes from a stream-stream join,
    and afterwards from the stored inputs, so late data on either side is handled as long as those inputs are retained.
    """
    warehouse = Warehouse(spark, data_dir, location)

    def update_hourly_errors(batch: MicroBatch) -> None:
        partial_sums = [
            warehouse.hourly_errors.read(),
            batch.live,
            hourly_error_sums(batch.forecasts, batch.snapshots_near(batch.forecasts)),
            hourly_error_sums(
                batch.forecasts_near(batch.snapshots, earlier=True), batch.snapshots
            ),
        ]
        sums_df = reduce(
            DataFrame.union,
            (df.select(_ERROR_SUM_COLUMNS) for df in partial_sums if df is not None),
        )
        warehouse.hourly_errors.replace(
            sums_df.groupBy("horizon", "hour_start").agg(*pooled_error_metrics()),
            batch.key,
        )

    error_aggregation = LiveAggregation(
        IntervalJoin.pairs,
        ["horizon"],
        ErrorMetrics("match.result", f"match.{BIKE_COUNT_COLUMN}").sums(),
    )
    streams = DualStreamInputs(
        warehouse,
        intake,
        warehouse.paired_sources,
        warehouse.open_hours,
        timedelta(minutes=open_minutes),
    )
    streams.run("stream_forecast_accuracy", error_aggregation, update_hourly_errors)
    return warehouse.hourly_errors.read().select(
        "horizon", "hour_start", "pairs", "mae", "rmse"
    )
