"""Orchestration of one end-to-end pipeline cycle."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationcast.horizons import DEFAULT_CYCLE_CLOCK
from stationcast.operators.forecasting import DEFAULT_RECIPE, Recipe
from stationcast.plans.boards import publish_now_board
from stationcast.plans.database import database_publish_run, stacked
from stationcast.plans.forecast import publish_forward_board
from stationcast.plans.ingest import ingest_status_pages, ingest_weather_responses
from stationcast.session import map_in_parallel
from stationcast.sources.database import Database
from stationcast.sources.warehouse import Warehouse

__all__ = ["ten_minute_cycle"]


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Writes from earlier stages stay committed, and a rerun resumes from there."""

    def __init__(self, stage: str, as_of: datetime, cause: Exception):
        super().__init__(f"Stage {stage!r} of the cycle at {as_of} failed: {cause}")
        self.stage = stage


def ten_minute_cycle(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CYCLE_CLOCK,
    recipe: Recipe = DEFAULT_RECIPE,
    database: Database | None = None,
) -> DataFrame:
    """Ingest both feeds, retrain and forecast, then publish both boards and return their union.

    Every write is atomic and idempotent, so an interrupted cycle can be resumed by rerunning it with the
    same ``as_of`` and ``location``. If ``database`` is given, the run is also published there.
    """
    warehouse = Warehouse(spark, data_dir, location)
    stages: dict[str, Callable[[], DataFrame]] = {
        "ingest_bike": lambda: ingest_status_pages(
            warehouse, warehouse.landed("status_pages")
        ),
        "ingest_weather": lambda: ingest_weather_responses(
            warehouse, warehouse.landed("weather_responses")
        ),
        "predict_all": lambda: publish_forward_board(warehouse, as_of, recipe),
        "now_all": lambda: publish_now_board(warehouse, as_of),
        "publish": lambda: database_publish_run(
            spark, data_dir, warehouse.location, database=database, as_of=as_of
        ),
    }

    def run_stage(stage: str) -> DataFrame:
        try:
            return stages[stage]()
        except Exception as exc:
            raise StageFailedError(stage, as_of, exc) from exc

    map_in_parallel(spark, run_stage, ["ingest_bike", "ingest_weather"])
    boards = stacked(
        {board: run_stage(board) for board in ("predict_all", "now_all")}, "board"
    )
    if database:
        run_stage("publish")
    return boards
