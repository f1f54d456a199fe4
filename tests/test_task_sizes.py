"""Tests that full-history jobs scale by adding tasks while keeping task size bounded."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationcast.operators import skew
from stationcast.plans import availability, history, storage
from tests.support import make_timestamp, to_multiset, make_snapshot, make_station

STATION_IDS = [f"ST-{i}" for i in range(100)]
TIMESTAMPS = [make_timestamp("00:00") + timedelta(hours=4 * i) for i in range(24)]
ROWS_PER_TASK = 100


@pytest.fixture
def crowded(site, monkeypatch):
    """Return a site with four days of data, enough for 24 tasks. Every station is empty at every other poll."""
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", ROWS_PER_TASK)
    readings = [
        (station_id, timestamp, i % 2)
        for i, timestamp in enumerate(TIMESTAMPS)
        for station_id in STATION_IDS
    ]
    site.land(
        stations=[make_station(station_id) for station_id in STATION_IDS],
        bike_snapshots=[
            make_snapshot(row_id, *reading) for row_id, reading in enumerate(readings)
        ],
        forecast_log=[
            (station_id, "one", bikes, timestamp)
            for station_id, timestamp, bikes in readings
        ],
        status_pages=[],
    )
    return site


def test_dedup_bounds_partition_size(crowded):
    rows_per_partition = to_multiset(
        crowded.run(history.dedup_station_minute).select(F.spark_partition_id())
    )
    assert (
        rows_per_partition.total() == 2400
        and max(rows_per_partition.values()) < 2 * ROWS_PER_TASK
    )


def test_initial_merge_bounds_file_size_and_count_without_extra_shuffle(crowded):
    rows_per_file = to_multiset(
        crowded.run(history.merge_polls).select(F.input_file_name())
    )
    assert (
        rows_per_file.total() == 2400
        and max(rows_per_file.values()) < 2 * ROWS_PER_TASK
        and len(rows_per_file) < 24 + 4
    )


def test_incremental_merge_bounds_file_size_and_count(crowded):
    crowded.run(history.merge_polls)
    crowded.land(
        bike_snapshots=[
            make_snapshot(5000 + i, "new", timestamp, 1)
            for i, timestamp in enumerate(TIMESTAMPS)
        ]
    )
    rows_per_file = to_multiset(
        crowded.run(history.merge_polls).select(F.input_file_name())
    )
    assert (
        rows_per_file.total() == 2424
        and max(rows_per_file.values()) < 2 * ROWS_PER_TASK
        and len(rows_per_file) < 25 + 4
    )


def test_forecast_log_compaction_bounds_file_size_and_count(crowded):
    rows_per_file = to_multiset(
        crowded.run(storage.compact_forecast_log).select(F.input_file_name())
    )
    assert (
        rows_per_file.total() == 2400
        and max(rows_per_file.values()) < 2 * ROWS_PER_TASK
        and len(rows_per_file) < 24 + 4
    )


def test_empty_station_spells_bounds_stations_per_partition(crowded):
    spells_pdf = (
        crowded.run(availability.empty_station_spells)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(spells_pdf) == 1200
        and (
            spells_pdf.refilled_slot - spells_pdf.first_slot == timedelta(hours=4)
        ).all()
    )
    assert spells_pdf.groupby("task").station_id.nunique().max() <= 10
