"""Streaming jobs that publish the forward board and the now board."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import run_stamp
from stationcast.horizons import MIN_DUE_OFFSET, HORIZONS, MAX_DUE_OFFSET, PollRounding
from stationcast.operators.boards import (
    now_boards_added_by,
    now_boards_at_snapshots,
    now_boards_of_matches,
)
from stationcast.operators.forecasting import Recipe, TooFewSlots
from stationcast.operators.periods import filter_to_arrival_windows
from stationcast.operators.readings import filter_valid_snapshots
from stationcast.operators.spans import compute_time_span
from stationcast.plans.forecast import publish_forward_board
from stationcast.schemas import COUNTS
from stationcast.session import checkpoint_dataframe, map_in_parallel
from stationcast.sources.warehouse import Warehouse
from stationcast.streaming.pairing import IntervalJoin
from stationcast.streaming.runner import DEFAULT_STREAM_CONFIG, StreamConfig
from stationcast.streaming.two_streams import (
    MicroBatch,
    LiveAggregation,
    DualStreamInputs,
)

__all__ = ["stream_forecast", "stream_now_board", "stream_live_board"]

_log = logging.getLogger(__name__)

# Launches are scheduled close to a poll, so round to the nearest one.
LAUNCH_RECIPE = Recipe(phase=PollRounding.NEAREST)


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
    recipe: Recipe = LAUNCH_RECIPE,
) -> DataFrame:
    """Run ``predict_all`` for each incoming forecast launch, and return the forward board.

    Each run uses its launch minute rather than wall-clock time, so a backfill produces the same boards as an
    on-time run. Each minute is published once; a minute with fewer than two slots of history is skipped with a
    warning. An empty training or test set fails the stream, which retries that launch on restart.
    """
    warehouse = Warehouse(spark, data_dir, location)

    def publish_run(run_time: datetime) -> None:
        try:
            publish_forward_board(warehouse, run_time, recipe)
        except TooFewSlots as exc:
            _log.warning("Skipping a forecast launch: %s", exc)

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        run_times_df = batch_df.select(run_stamp(F.col("launched_at"))).distinct()
        map_in_parallel(
            spark,
            publish_run,
            sorted(run_time for (run_time,) in run_times_df.collect()),
            at_once=2,
        )

    intake.run(
        warehouse,
        "stream_forecast",
        publish_batch,
        job_launches=lambda df: df.filter(F.col("job") == "forecast"),
    )
    return warehouse.forward_board.read()


def stream_now_board(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Join each incoming snapshot, however late, with the three forecasts that targeted its timestamp.

    The rows are appended to ``now_all_by_snapshot``, which is returned.
    """
    warehouse = Warehouse(spark, data_dir, location)
    table = warehouse.boards_by_snapshot

    def join_and_append(batch_df: DataFrame, batch_key: str) -> None:
        # Prune each side of the join to the time range in which the other side can match.
        candidate_forecasts = warehouse.forecasts.read(
            compute_time_span(batch_df, "date").moved(-MAX_DUE_OFFSET, -MIN_DUE_OFFSET)
        )
        snapshots = batch_df.filter(
            compute_time_span(candidate_forecasts, "time")
            .moved(MIN_DUE_OFFSET, MAX_DUE_OFFSET)
            .contains("date")
        )
        forecasts = filter_to_arrival_windows(
            candidate_forecasts,
            "time",
            snapshots,
            "date",
            -MAX_DUE_OFFSET,
            -MIN_DUE_OFFSET,
        )
        table.append(
            now_boards_at_snapshots(snapshots, forecasts, warehouse.stations.read()),
            batch_key,
        )

    intake.run(
        warehouse,
        "stream_now_board",
        join_and_append,
        bike_snapshots=lambda df: filter_valid_snapshots(df).select(
            "id", *COUNTS.names
        ),
    )
    return table.read()


def stream_live_board(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    intake: StreamConfig = DEFAULT_STREAM_CONFIG,
    open_minutes: int = 30,
) -> DataFrame:
    """Like ``stream_now_board``, but forecasts are also streamed and may arrive before or after their snapshots.

    A row is appended to ``now_all_live``, which is returned, in the micro-batch that completes its snapshot and three
    forecasts, provided its station is in the station catalog at that time. Until ``open_minutes`` after the end of its
    hour it comes from stream-stream joins, and afterwards from the stored inputs, so late data is handled as long as
    those inputs are retained.
    """
    warehouse = Warehouse(spark, data_dir, location)

    def publish_batch(batch: MicroBatch) -> None:
        if board_dfs := list(_iter_new_board_rows(batch, warehouse.stations.read())):
            warehouse.live_board.append(reduce(DataFrame.union, board_dfs), batch.key)

    group_columns = ["id", *COUNTS.names, *(horizon.name for horizon in HORIZONS)]
    match_aggregation = LiveAggregation(
        IntervalJoin.boards, group_columns, [F.count("*").alias("copies")]
    )
    streams = DualStreamInputs(
        warehouse,
        intake,
        warehouse.board_sources,
        warehouse.board_hours,
        timedelta(minutes=open_minutes),
    )
    streams.run("stream_live_board", match_aggregation, publish_batch)
    return warehouse.live_board.read()


def _iter_new_board_rows(batch: MicroBatch, stations: DataFrame) -> Iterator[DataFrame]:
    """Yield new board rows for open hours, for late snapshots, and for earlier snapshots with late forecasts."""
    if batch.live is not None:
        yield now_boards_of_matches(batch.live, stations)
    if not batch.snapshots.isEmpty():
        yield now_boards_at_snapshots(
            batch.snapshots, batch.forecasts_near(batch.snapshots), stations
        )
    if not batch.forecasts.isEmpty():
        earlier_snapshots = checkpoint_dataframe(
            batch.snapshots_near(batch.forecasts, earlier=True)
        )
        if not earlier_snapshots.isEmpty():
            yield now_boards_added_by(
                batch.forecasts,
                earlier_snapshots,
                batch.forecasts_near(earlier_snapshots, earlier=True),
                stations,
            )
