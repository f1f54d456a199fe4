"""Registry of the service's tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast import schemas
from stationcast.horizons import HORIZONS
from stationcast.schemas import INT, LONG, TEXT, columns
from stationcast.session import shared_folder
from stationcast.sources.lines import InlineFiles, StoredFiles, TextFiles
from stationcast.sources.named_tables import (
    location_exists,
    read_source,
    resolve_source,
)
from stationcast.sources.table import Table

# Lineage columns: a stored reading comes from either a feed response or a numbered database sync run.
_SNAPSHOT_LINEAGE_SCHEMA = columns(schemas.ENTRY_KEY, run=INT)
_WEATHER_LINEAGE_SCHEMA = columns(schemas.RESPONSE_KEY, place=TEXT, run=INT)
_RERUN_STATS_SCHEMA = columns(copies=LONG, distinct_results=LONG)


class Warehouse:
    """Read-only input tables in ``data_dir`` and managed tables in ``location``.

    The stations, snapshots, weather and forecast log tables use their Parquet data in ``data_dir``, if any, as
    initial data, so a long history need not be copied before the first append. The other tables start empty. If
    ``location`` is omitted, writes go to a new directory under the cluster's shared directory.

    ``data_dir`` may also be ``catalog:`` followed by the Spark catalog namespace that contains the input tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, location: str | None = None):
        if not location_exists(spark, str(data_dir)):
            raise FileNotFoundError(f"The data folder {data_dir} does not exist.")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.location = str(
            location or f"{shared_folder(spark)}/stationcast-{uuid.uuid4().hex}"
        ).rstrip("/")
        self.tables: list[Table] = []
        register = self._declare

        self.stations = register("distance", schemas.STATIONS, history="stations")
        self.snapshots = register(
            "bike",
            schemas.SNAPSHOTS,
            "date",
            history="bike_snapshots",
            extras=_SNAPSHOT_LINEAGE_SCHEMA,
        )
        self.weather = register(
            "weather",
            schemas.WEATHER,
            "date",
            history="weather",
            extras=_WEATHER_LINEAGE_SCHEMA,
        )
        self.forecasts = register(
            "forecast_log",
            schemas.FORECASTS,
            "time",
            history="forecast_log",
            extras=_RERUN_STATS_SCHEMA,
        )
        self.grades = register("grade_log", schemas.MODEL_METRICS)

        self.forward_board = register("predict_all", schemas.BOARD, "time")
        self.last_value_board = register(
            "predict_all_last_value", schemas.BOARD, "time"
        )
        self.rebuilt_forward_board = register(
            "predict_all_rebuilt", schemas.BOARD, "time"
        )
        self.now_board = register("now_all", schemas.BOARD, "time")
        self.latest_now_board = register("now_all_latest", schemas.BOARD, "time")
        self.boards_by_launch = register(
            "now_all_by_launch", schemas.BOARD_BY_LAUNCH, "time"
        )
        self.boards_by_snapshot = register(
            "now_all_by_snapshot", schemas.BOARD_BY_SNAPSHOT, "time"
        )
        self.live_board = register("now_all_live", schemas.BOARD_BY_SNAPSHOT, "time")
        self.board_sources = register(
            "now_all_live_sources", schemas.PAIRED_SOURCES, "last"
        )
        self.board_hours = register("now_all_live_open", schemas.OPEN_HOURS)

        self.station_minutes = register(
            "station_minutes",
            schemas.STATION_MINUTES,
            "slot",
            extras=columns(readings=LONG),
        )
        self.merge_mark = register("station_minutes_mark", schemas.MERGE_WATERMARK)
        self.merged_pages = register(
            "station_minutes_pages", schemas.PROCESSED_RESPONSES, "date"
        )
        self.unmerged_entries = register(
            "station_minutes_refused", schemas.REJECTED_ENTRIES, "date"
        )
        self.first_readings = register("first_readings", schemas.FIRST_READINGS, "slot")
        self.latest_status = register("latest_status", schemas.LATEST_STATUS)
        self.weather_history = register(
            "weather_history", columns(schemas.LINE_KEY, schemas.WEATHER_HISTORY)
        )
        self.hourly_errors = register("hourly_errors", schemas.HOURLY_ERRORS)
        self.paired_sources = register(
            "hourly_errors_sources", schemas.PAIRED_SOURCES, "last"
        )
        self.open_hours = register("hourly_errors_open", schemas.OPEN_HOURS)

        self.handled_pages = register(
            "handled_pages", schemas.PROCESSED_RESPONSES, "date"
        )
        self.handled_weather = register(
            "handled_weather", schemas.PROCESSED_RESPONSES, "date"
        )
        self.refused_entries = register(
            "refused_entries", schemas.REJECTED_ENTRIES, "date"
        )
        self.refused_weather = register(
            "refused_weather", schemas.REJECTED_RESPONSES, "date"
        )
        self.refused_stations = register("refused_stations", schemas.REJECTED_LINES)
        self.refused_weather_lines = register(
            "refused_weather_lines", schemas.REJECTED_LINES
        )
        self.refused_history = register("refused_history", schemas.REJECTED_ROWS)
        self.sync_runs = register("sync_runs", columns(run=INT))
        self.rekey_log = register("rekey_log", schemas.REKEY_LOG)

    def input_path(self, name: str) -> str:
        """Return the location of an input table: a Parquet file, a Parquet directory or a catalog table."""
        return resolve_source(self.data_dir, name)

    def landed(self, name: str) -> DataFrame:
        """Read a landing table of raw responses, files or requests from the data directory."""
        return read_source(
            self.spark, self.input_path(name), schemas.LANDING_SCHEMAS[name]
        )

    def continuing(self, name: str) -> Table:
        """Return the managed table whose initial data is the input table ``name``."""
        for table in self.tables:
            if table.history == self.input_path(name):
                return table
        raise ValueError(f"The warehouse has no table that continues {name}.")

    def text_files(self, name: str, path: str | None = None) -> TextFiles:
        """Return the text files at ``path`` if given, otherwise those in the landing table ``name``."""
        return StoredFiles(self.spark, path) if path else InlineFiles(self.landed(name))

    def create_views(self) -> None:
        """Register each table's current state as a temp view, plus per-horizon views of the forecast and metrics logs."""
        views = {table.name: table.read() for table in self.tables}
        views |= split_forecasts_by_horizon(
            self.forecasts.read()
        ) | split_metrics_by_horizon(self.grades.read())
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _declare(
        self,
        name: str,
        schema: StructType,
        time_column: str | None = None,
        history: str | None = None,
        extras: StructType | None = None,
    ) -> Table:
        path = f"{self.location}/{name}"
        history_path = history and self.input_path(history)
        self.tables.append(
            Table(
                self.spark,
                path,
                schema,
                time_column,
                history_path,
                extras or StructType(),
            )
        )
        return self.tables[-1]


def split_forecasts_by_horizon(forecasts: DataFrame) -> dict[str, DataFrame]:
    """Split the forecast log into the tables ``predict_thirty``, ``predict_one`` and ``predict_two``."""
    return _split_by_horizon(forecasts, "predict", "station_id", "result", "time")


def split_metrics_by_horizon(metrics: DataFrame) -> dict[str, DataFrame]:
    """Split the model metrics log into the tables ``grade_thirty``, ``grade_one`` and ``grade_two``."""
    return _split_by_horizon(metrics, "grade", "train_score", "test_score", "rmse")


def _split_by_horizon(
    df: DataFrame, prefix: str, *output_columns: str
) -> dict[str, DataFrame]:
    horizon_names = (horizon.name for horizon in HORIZONS)
    return {
        f"{prefix}_{name}": df.filter(F.col("horizon") == name).select(*output_columns)
        for name in horizon_names
    }
