"""Test helpers and builders for small inputs. All stations, readings and payloads in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast import schemas
from stationcast.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    **schemas.LANDING_SCHEMAS,
    "stations": schemas.STATIONS,
    "weather": schemas.WEATHER,
}
STATION_HEADER = ",".join(schemas.STATIONS.names)
WEATHER_HEADER = ",Unnamed: 0,date,main,temp,feels_like,wind_speed,date_only,time_only"


class WarehouseHarness:
    """An isolated input directory and warehouse for a single test."""

    def __init__(self, spark: SparkSession, folder: Path):
        (folder / "data").mkdir(parents=True)
        self.spark = spark
        self.data_dir = str(folder / "data")
        self.location = str(folder / "warehouse")
        self.store = Warehouse(spark, self.data_dir, self.location)

    def land(self, **tables: list[tuple]) -> None:
        """Append one Parquet file to each named input table."""
        for name, rows in tables.items():
            folder = Path(self.store.input_path(name))
            folder.mkdir(exist_ok=True)
            pq.write_table(
                _to_arrow_table(rows, INPUT_SCHEMAS[name]),
                folder / f"{len(list(folder.iterdir())):04d}.parquet",
            )

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, self.data_dir, self.location, **options)

    def files(self) -> set[Path]:
        """Return the relative paths of all files and directories in the warehouse."""
        return {
            path.relative_to(self.location) for path in Path(self.location).rglob("*")
        }


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


@contextmanager
def shuffling_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the multi-stage Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_ids += [
        job_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        if len(tracker.getJobInfo(job_id).stageIds) > 1
    ]


def to_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def make_timestamp(time: str, days: int = 0) -> datetime:
    """Return a timestamp at ``time`` on the default as-of date, offset by ``days``."""
    return datetime.fromisoformat(f"2024-05-13 {time}") + timedelta(days=days)


def make_station(station_id: str, static_features: tuple = (1, 2, 3, 4, 5, 6)) -> tuple:
    return (station_id, 37.5, 127.0, f"Name of {station_id}", *static_features)


def make_snapshot(
    row_id: int,
    station_id: str | None,
    date: datetime | None,
    bikes: int | None,
    racks: int | None = 10,
):
    return (row_id, racks, bikes, 50, station_id, date)


def make_status_entry(
    station_id: str | None, bikes: object = "4", **extra_fields: object
) -> dict:
    return {
        "stationId": station_id,
        "rackTotCnt": "10",
        "parkingBikeTotCnt": bikes,
        "shared": 40,
        **extra_fields,
    }


def page(
    response_id: int,
    local_time: datetime,
    entries: list | str | None,
    page_number: int = 1,
) -> tuple:
    """Build a ``status_pages`` row from a list of entries or a raw payload."""
    payload = (
        json.dumps({"rentBikeStatus": {"row": entries}})
        if isinstance(entries, list)
        else entries
    )
    return (response_id, local_time - timedelta(hours=9), page_number, payload)


def make_weather_response(
    response_id: int, local_time: datetime, **overrides: object
) -> tuple:
    defaults = {
        "name": "Testville",
        "weather": [{"main": "Clouds"}],
        "main": {"temp": 9.5},
        "wind": {"speed": 2},
    }
    return (
        response_id,
        local_time - timedelta(hours=9),
        json.dumps({**defaults, **overrides}),
    )


def make_steady_network(stations: int = 12, hours: int = 8) -> dict[str, list[tuple]]:
    """Build input tables for stations that report every ten minutes over the ``hours`` ending at 18:10."""
    station_ids = [f"ST-{i}" for i in range(stations)]
    poll_times = [
        make_timestamp("18:10:05") - timedelta(minutes=10 * lag)
        for lag in range(6 * hours, -1, -1)
    ]
    readings = [
        (station_id, date, 3 * i + date.hour % 3)
        for date in poll_times
        for i, station_id in enumerate(station_ids)
    ]
    return {
        "stations": [make_station(station_id) for station_id in station_ids],
        "bike_snapshots": [
            make_snapshot(row_id, *reading)
            for row_id, reading in enumerate(readings, start=1)
        ],
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows output by the scan node of a simple query that has already been collected."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_parquet_rows(parquet_file: Path) -> None:
    """Corrupt a file's row data but keep its footer statistics, so that it can be skipped but fails if scanned."""
    content = parquet_file.read_bytes()
    footer_size = pq.read_metadata(parquet_file).serialized_size + 8
    parquet_file.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
