"""Tests for report and approximate-count behavior that the reference SQL cannot express."""

from datetime import timedelta

import pytest

from stationcast.functions.clock import current_local_time
from stationcast.plans import availability, monitoring
from stationcast.plans.availability_sql import EXACT_REPORTING_STATIONS_SQL
from tests.duck import assert_matches_sql
from tests.support import make_timestamp, to_multiset, make_snapshot, make_station


@pytest.fixture
def doubled(site):
    """Station A has two current snapshots and two due 30-minute forecasts; B is missing its two-hour forecast."""
    forecasts = [
        ("thirty", 10, "17:26"),
        ("thirty", 11, "17:32"),
        ("one", 20, "17:01"),
        ("two", None, "16:01"),
    ]
    log_rows = [
        (station_id, horizon, result, make_timestamp(time))
        for station_id in "AB"
        for horizon, result, time in forecasts
    ]
    site.land(
        stations=[make_station("A"), make_station("B")],
        bike_snapshots=[
            make_snapshot(1, "A", make_timestamp("18:01"), 1),
            make_snapshot(2, "A", make_timestamp("17:55"), 2),
            make_snapshot(3, "B", make_timestamp("18:00"), 3),
        ],
        forecast_log=log_rows[:-1],
        job_launches=[(1, "board", make_timestamp("18:01"))],
    )
    return site


def test_session_clock_reports_time_zone_and_snapshot_lag(doubled):
    report = doubled.run(monitoring.session_clock).first()
    assert (report.session_time_zone, report.newest_snapshot) == (
        "America/New_York",
        make_timestamp("18:01"),
    )
    assert abs(current_local_time() - report.local_time) < timedelta(minutes=5)
    assert (
        report.lag_seconds
        == (report.local_time - make_timestamp("18:01")).total_seconds()
    )


def test_approx_station_count_is_exact_at_low_cardinality(spark, odd_dir):
    assert_matches_sql(
        availability.approx_reporting_stations(spark, odd_dir),
        odd_dir,
        EXACT_REPORTING_STATIONS_SQL,
    )


def test_approx_station_count_is_within_tolerance_and_ignores_duplicates(spark, site):
    snapshots_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id",
        "concat('ST-', id) AS station_id",
        "TIMESTAMP_NTZ '2024-05-13 10:00:00' AS date",
    )
    snapshots_df.write.parquet(site.store.input_path("bike_snapshots"))
    baseline = to_multiset(site.run(availability.approx_reporting_stations), "stations")
    snapshots_df.repartition(3).write.mode("append").parquet(
        site.store.input_path("bike_snapshots")
    )
    assert (
        to_multiset(site.run(availability.approx_reporting_stations), "stations")
        == baseline
    )
    assert [estimate for (estimate,) in baseline] == [pytest.approx(60_000, rel=0.03)]
