"""Tests for sources other than Parquet directories: large text files and Spark catalog tables."""

import gzip

import pytest

from stationcast import cli
from stationcast.plans.history import import_weather_history, validate_weather_files
from stationcast.plans.ingest import ingest_bike
from stationcast.sources.named_tables import append_by_name
from stationcast.streaming.readings import stream_latest_status
from tests.support import (
    INPUT_SCHEMAS,
    WEATHER_HEADER,
    make_timestamp,
    to_multiset,
    make_status_entry,
    make_df,
    page,
    make_snapshot,
    make_station,
)

# Some of these lines are deliberately malformed.
STATION_LINES = [
    "S{},1,2,역 이름,,,,,,",
    "",
    "S{},x,2,Bad,,,,,,\r",
    "S7,1,2,Again,,,,,,\r",
    "L{},1,2," + "n" * 2500,
]
WEATHER_LINES = [
    "{},0,2024-01-01 10:00:00,1,2,3,4,,",
    "",
    "{},0,never,1,2,3,4,,",
    "a\rb",
    WEATHER_HEADER,
]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_jobs_read_catalog_tables_and_append_by_column_name(spark, site, monkeypatch):
    inputs = {
        "stations": [make_station("A")],
        "bike_snapshots": [make_snapshot(7, "A", make_timestamp("10:00"), 1)],
        "status_pages": [
            page(
                1,
                make_timestamp("10:10"),
                [make_status_entry("A", 2), make_status_entry("B", 3)],
            )
        ],
    }
    spark.sql("CREATE DATABASE bikes")
    for table_name, rows in inputs.items():
        append_by_name(
            make_df(spark, rows, INPUT_SCHEMAS[table_name]).selectExpr(
                "0 AS extra", "*"
            ),
            f"bikes.{table_name}",
        )
    assert to_multiset(
        ingest_bike(spark, "catalog:bikes", site.location), "id", "station_id"
    ) == to_multiset([(8, "A")])
    assert to_multiset(
        stream_latest_status(spark, "catalog:bikes", site.location), "id"
    ) == to_multiset([(7,)])

    schema_ddl = (
        "readings long, note string, slot timestamp_ntz, "
        + INPUT_SCHEMAS["bike_snapshots"].toDDL()
    )
    spark.sql(
        f"CREATE TABLE bikes.minutes ({schema_ddl}) USING parquet PARTITIONED BY (station_id)"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "dedup_station_minute",
            "catalog:bikes",
            site.location,
            "--append-to",
            "bikes.minutes",
        ]
    )
    appended_rows = to_multiset(spark.table("bikes.minutes"), "id", "slot", "note")
    assert appended_rows == to_multiset(
        [(7, make_timestamp("10:00"), None), (8, make_timestamp("10:10"), None)]
    )
    with pytest.raises(FileNotFoundError, match="catalog:nowhere"):
        ingest_bike(spark, "catalog:nowhere")
