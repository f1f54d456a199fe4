"""Tests that ``merge_polls`` runs incrementally and produces the same result as a full merge."""

from pathlib import Path

import pytest

from stationcast.plans import history
from stationcast.plans.history import merge_polls
from tests.support import (
    make_timestamp,
    to_multiset,
    make_status_entry,
    page,
    make_snapshot,
    corrupt_parquet_rows,
    make_station,
)


def merged(harness):
    return to_multiset(
        harness.run(merge_polls), "station_id", "slot", "parking_bike_tot_cnt"
    )


def test_incremental_merge_skips_unchanged_days_and_processed_pages(site, monkeypatch):
    def spy_check_entries(pages, stations):
        parsed_ids.append({row.response_id for row in pages.collect()})
        return original_check_entries(pages, stations)

    parsed_ids = []
    original_check_entries = history.check_entries
    monkeypatch.setattr(history, "check_entries", spy_check_entries)
    pages = [
        page(5, make_timestamp("10:10"), [make_status_entry("A", 5)]),
        page(6, make_timestamp("10:10"), [make_status_entry("B", 6)]),
    ]
    site.land(
        stations=[make_station("A")],
        bike_snapshots=[make_snapshot(1, "A", make_timestamp("10:00", -2), 1)],
        status_pages=pages,
    )
    initial_rows = merged(site)

    corrupt_parquet_rows(Path(site.store.input_path("bike_snapshots")) / "0000.parquet")
    site.land(
        bike_snapshots=[
            make_snapshot(2, "A", make_timestamp("10:00"), 2),
            make_snapshot(3, "A", make_timestamp("10:00", -9), 3),
        ],
        status_pages=[
            pages[0],
            page(4, make_timestamp("10:20"), [make_status_entry("A", 4)]),
        ],
    )
    expected = initial_rows + to_multiset(
        [
            ("A", make_timestamp("10:00"), 2),
            ("A", make_timestamp("10:00", -9), 3),
            ("A", make_timestamp("10:20"), 4),
        ]
    )
    assert merged(site) == expected
    site.land(stations=[make_station("B")])
    assert (
        merged(site)
        == merged(site)
        == expected + to_multiset([("B", make_timestamp("10:10"), 6)])
    )
    assert parsed_ids == [{5, 6}, {4}, {6}, set()]
    with pytest.raises(Exception, match="0000.parquet"):
        site.store.snapshots.read().collect()
