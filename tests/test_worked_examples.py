"""Tests for report jobs on small inputs with hand-computed expected values."""

import math
from datetime import timedelta

import pytest

from stationcast.plans import accuracy, availability, integrity, monitoring
from tests.support import (
    make_timestamp,
    to_multiset,
    make_status_entry,
    page,
    make_snapshot,
    make_station,
)

SECOND = timedelta(seconds=1)


def make_numbered_snapshots(*readings):
    return [
        make_snapshot(row_id, *reading)
        for row_id, reading in enumerate(readings, start=1)
    ]


def test_feed_outages_are_consecutive_slots_with_no_snapshot_in_the_slot_minute(site):
    times = ["23:20:59", "23:31", "23:31", "23:39:59", "23:40"]
    readings = [
        *(("A", make_timestamp(time, -1), None) for time in times),
        (None, make_timestamp("00:00"), 1),
        ("?", make_timestamp("00:20"), 1),
    ]
    site.land(
        bike_snapshots=make_numbered_snapshots(
            *readings, ("A", make_timestamp("00:45"), 1)
        )
    )
    assert to_multiset(site.run(monitoring.feed_outages)) == to_multiset(
        [
            (make_timestamp("23:30", -1), make_timestamp("23:30", -1), 1, 3),
            (make_timestamp("23:50", -1), make_timestamp("00:10"), 3, 0),
        ]
    )


def test_station_gaps_exceed_30_minutes_and_include_ongoing_gaps(site):
    dates_by_station = {
        "A": [
            make_timestamp("11:00:01"),
            make_timestamp("10:30"),
            make_timestamp("10:00"),
            make_timestamp("10:00"),
        ],
        "B": [make_timestamp("10:30", -2), make_timestamp("10:30")],
    }
    dates_by_station |= {
        "C": [make_timestamp("10:30:01")],
        "stranger": [make_timestamp("23:00")],
    }
    site.land(
        stations=[make_station(station_id) for station_id in "ABCD"],
        bike_snapshots=make_numbered_snapshots(
            *(
                (station_id, date, None)
                for station_id in dates_by_station
                for date in dates_by_station[station_id]
            )
        ),
    )
    assert to_multiset(site.run(monitoring.station_gaps)) == to_multiset(
        [
            ("A", make_timestamp("10:30"), make_timestamp("11:00:01"), 1801, False),
            ("B", make_timestamp("10:30", -2), make_timestamp("10:30"), 172_800, False),
            ("B", make_timestamp("10:30"), make_timestamp("11:00:01"), 1801, True),
        ]
    )


def test_empty_spell_ends_only_on_positive_bike_count(site):
    readings = [
        (make_timestamp("23:50", -3), 0),
        (make_timestamp("09:00:30"), -1),
        (make_timestamp("09:00"), 5),
        (make_timestamp("09:10"), None),
        (make_timestamp("09:10:09"), 5),
    ]
    readings += [
        (make_timestamp("09:20"), 0),
        (make_timestamp("09:30"), 1),
        (make_timestamp("09:40"), 0),
    ]
    site.land(
        stations=[make_station("A")],
        bike_snapshots=make_numbered_snapshots(
            *(("A", *reading) for reading in readings),
            ("a", make_timestamp("09:00"), 0),
        ),
    )
    assert to_multiset(site.run(availability.empty_station_spells)) == to_multiset(
        [
            (
                "A",
                make_timestamp("23:50", -3),
                make_timestamp("09:20"),
                3,
                make_timestamp("09:30"),
            ),
            ("A", make_timestamp("09:40"), make_timestamp("09:40"), 1, None),
        ]
    )


def test_poll_completeness_groups_pages_by_second(site):
    first_page = page(
        1,
        make_timestamp("10:00:00.2"),
        [
            make_status_entry("A"),
            make_status_entry("A", "N/A"),
            make_status_entry("a"),
            make_status_entry(None),
            {},
        ],
    )
    other_pages = [
        page(2, make_timestamp("10:00:00.9"), [make_status_entry("B")]),
        page(3, make_timestamp("10:00"), []),
        page(4, make_timestamp("10:00"), "{}"),
    ]
    pages = [
        first_page,
        first_page,
        *other_pages,
        page(5, make_timestamp("10:10"), None),
    ]
    site.land(
        stations=[make_station(station_id) for station_id in "ABC"], status_pages=pages
    )
    assert to_multiset(site.run(monitoring.poll_completeness)) == to_multiset(
        [
            (make_timestamp("10:00"), 4, 1, 6, 3, 2, 1),
            (make_timestamp("10:10"), 1, 1, 0, 0, 0, 3),
        ]
    )


def test_late_snapshots_lag_an_earlier_arrival_by_more_than_six_minutes(site):
    station_dates = [
        ("A", make_timestamp("10:10")),
        ("B", make_timestamp("10:04")),
        (None, make_timestamp("10:03:59")),
        ("A", None),
        ("A", make_timestamp("11:00")),
    ]
    site.land(
        bike_snapshots=make_numbered_snapshots(
            *((station_id, date, 1) for station_id, date in station_dates)
        )[::-1]
    )
    assert to_multiset(site.run(monitoring.late_snapshots)) == to_multiset(
        [(3, None, make_timestamp("10:03:59"), make_timestamp("10:10"), 361)]
    )


def test_forecast_skill_compares_forecast_and_persistence_baseline_on_same_pairs(site):
    baseline_readings = [
        ("A", make_timestamp("10:00"), 9),
        ("A", make_timestamp("10:00"), 2),
        ("A", make_timestamp("10:01"), None),
        ("B", make_timestamp("09:55"), 8),
    ]
    actual_readings = [
        ("A", make_timestamp("10:30"), None),
        ("A", make_timestamp("10:31"), 6),
        ("A", make_timestamp("10:31"), 50),
        ("B", make_timestamp("10:36"), 7),
    ]
    stale_baseline_readings = [
        ("C", make_timestamp("09:54:59"), 1),
        ("C", make_timestamp("10:30"), 1),
    ]
    predictions = [("A", 5), ("A", 5), ("A", None), ("B", 6), ("C", 1)]
    forecasts = [
        (station_id, "thirty", prediction, make_timestamp("10:01"))
        for station_id, prediction in predictions
    ]
    site.land(
        bike_snapshots=make_numbered_snapshots(
            *baseline_readings, *actual_readings, *stale_baseline_readings
        ),
        forecast_log=forecasts,
    )
    assert site.run(accuracy.forecast_skill).collect() == [
        ("thirty", 10, 3, 1.0, pytest.approx(math.sqrt(11)), 2)
    ]
    # The errors are -1, -1, -1 and 0, and the actual counts 6, 6, 7 and 1 have a variance of 5.5.
    [metrics] = site.run(accuracy.forecast_accuracy).collect()
    assert metrics[2:] == pytest.approx(
        (4, -0.75, 0.75, 0.75, math.sqrt(0.75), 1 - 0.75 / 5.5)
    )


def test_forecast_range_audit_uses_rack_count_as_of_issue_time(site):
    rack_readings = [
        ("A", make_timestamp("10:00", -9), 1, 5),
        ("A", make_timestamp("10:00"), 1, None),
        ("A", make_timestamp("10:01:01"), 1, 99),
    ]
    predictions = [
        (6, make_timestamp("10:01")),
        (5, make_timestamp("10:01")),
        (-1, make_timestamp("10:01")),
        (None, make_timestamp("10:01")),
        (50, make_timestamp("10:01", -10)),
    ]
    site.land(
        bike_snapshots=make_numbered_snapshots(*rack_readings),
        forecast_log=[("A", "one", *prediction) for prediction in predictions],
    )
    assert to_multiset(site.run(accuracy.forecast_range_audit)) == to_multiset(
        [("A", "one", 4, 1, 1, 1)]
    )


def test_key_violations_counts_null_and_duplicate_keys_separately(site):
    keys = [
        *[("A", make_timestamp("10:00"))] * 3,
        ("A", make_timestamp("10:00:01")),
        ("a", make_timestamp("10:00")),
        *[(None, make_timestamp("10:00"))] * 2,
    ]
    site.land(bike_snapshots=make_numbered_snapshots(*((*key, 1) for key in keys)))
    assert to_multiset(
        site.run(integrity.key_violations).filter("row_count > 0")
    ) == to_multiset(
        [
            ("bike_snapshots", "id", 7, 0, 0, 0),
            ("bike_snapshots", "station_id,date", 7, 2, 1, 2),
        ]
    )


def test_hourly_profiles_and_network_totals_with_30_minute_weather_lookback(site):
    readings = [
        ("A", make_timestamp("10:00:30"), 4),
        ("B", make_timestamp("10:00"), 0),
        ("A", make_timestamp("10:40"), -1),
        ("A", make_timestamp("10:00", -1), 9),
    ]
    weather_observations = [
        (1, make_timestamp("09:30"), "Rain"),
        (2, make_timestamp("09:30"), "Clear"),
        (3, make_timestamp("10:00:01"), "Snow"),
    ]
    site.land(
        stations=[make_station("A"), make_station("B")],
        bike_snapshots=make_numbered_snapshots(*readings),
        weather=[
            (*observation, 1.0, None, 2.0) for observation in weather_observations
        ],
    )
    assert to_multiset(
        site.run(availability.availability_with_weather),
        "slot",
        "bikes",
        "empty_stations",
        "main",
    ) == to_multiset(
        [
            (make_timestamp("10:00"), 4, 1, "Clear"),
            (make_timestamp("10:40"), -1, 1, None),
            (make_timestamp("10:00", -1), 9, 0, None),
        ]
    )
    assert to_multiset(site.run(availability.station_hourly_profile)) == to_multiset(
        [
            ("A", False, 10, 2, 1.5, -1, 4, 0.5),
            ("A", True, 10, 1, 9.0, 9, 9, 0.0),
            ("B", False, 10, 1, 0.0, 0, 0, 1.0),
        ]
    )
