"""Tests for ingesting feeds and files into warehouse tables. The malformed payloads and records are synthetic."""

import json
import os
from pathlib import Path

import pytest

from stationcast.plans import history, ingest
from stationcast.schemas import SNAPSHOTS, WEATHER_HISTORY
from stationcast.streaming.ingest_sql import (
    STREAM_BIKE_INGEST_SQL,
    STREAM_WEATHER_INGEST_SQL,
)
from tests.duck import assert_matches_sql, run_query
from tests.support import (
    WEATHER_HEADER,
    make_timestamp,
    to_multiset,
    make_status_entry,
    page,
    make_snapshot,
    make_station,
    make_weather_response,
)


@pytest.mark.parametrize(
    ("job", "sql", "table", "origin"),
    [
        (
            ingest.ingest_bike,
            STREAM_BIKE_INGEST_SQL,
            "bike_snapshots",
            ["response_id", "position"],
        ),
        (ingest.ingest_weather, STREAM_WEATHER_INGEST_SQL, "weather", ["response_id"]),
    ],
    ids=["bike", "weather"],
)
def test_accepted_rows_get_new_ids_in_arrival_order(
    spark, medium_dir, job, sql, table, origin
):
    appended_df = job(spark, medium_dir)
    assert_matches_sql(appended_df.drop("id"), medium_dir, sql)
    ids = [row.id for row in appended_df.orderBy(*origin).collect()]
    assert ids == sorted(set(ids))
    assert ids[0] > run_query(medium_dir, f"SELECT max(id) FROM {table}")[0][0].as_py()


def test_bike_ingest_is_idempotent_and_stores_rejected_entries(site):
    first_page = page(
        1,
        make_timestamp("10:00:05.9"),
        [
            make_status_entry("A"),
            make_status_entry("a"),
            make_status_entry("A", "4.5"),
            make_status_entry("A", None),
            make_status_entry("B"),
        ],
    )
    site.land(
        stations=[make_station("A")],
        status_pages=[
            first_page,
            first_page,
            page(2, make_timestamp("10:00:05.9"), "<html>"),
        ],
    )
    columns = ("position", "id", "parking_bike_tot_cnt", "date")
    assert to_multiset(site.run(ingest.ingest_bike), *columns) == to_multiset(
        [
            (1, 1, 4, make_timestamp("10:00:05")),
            (4, 2, None, make_timestamp("10:00:05")),
        ]
    )

    site.land(
        status_pages=[
            first_page,
            page(3, make_timestamp("10:10"), [make_status_entry("A", 7)]),
        ]
    )
    assert to_multiset(site.run(ingest.ingest_bike), *columns) == to_multiset(
        [(1, 3, 7, make_timestamp("10:10"))]
    )
    assert site.store.snapshots.read().count() == 3
    assert to_multiset(
        site.store.refused_entries.read(), "response_id", "position", "reason"
    ) == to_multiset(
        [
            (1, 2, "unknown_station"),
            (1, 3, "bad_count"),
            (1, 5, "unknown_station"),
            (2, 0, "bad_page"),
        ]
    )

    site.land(stations=[make_station("B")])
    assert to_multiset(site.run(ingest.ingest_bike), "station_id", "id") == to_multiset(
        [("B", 4)]
    )


def test_new_ids_exceed_ids_of_history_loaded_between_ingests(site):
    site.land(stations=[make_station("A")])
    for response_id, history_ids in enumerate([(1,), (3, 500)]):
        site.land(
            bike_snapshots=[
                make_snapshot(row_id, "A", make_timestamp("09:00"), 1)
                for row_id in history_ids
            ],
            weather=[
                (row_id, make_timestamp("09:00"), "Rain", 1.0, 1.0, 1.0)
                for row_id in history_ids
            ],
            status_pages=[
                page(response_id, make_timestamp("10:00"), [make_status_entry("A")])
            ],
            weather_responses=[
                make_weather_response(response_id, make_timestamp("10:00"))
            ],
        )
        site.run(ingest.ingest_bike)
        site.run(ingest.ingest_weather)
    for table in (site.store.snapshots, site.store.weather):
        assert sorted(row.id for row in table.read().collect()) == [1, 2, 3, 500, 501]


@pytest.mark.parametrize(
    ("job", "parser"),
    [("ingest_bike", "check_entries"), ("ingest_weather", "check_responses")],
)
def test_incremental_ingest_skips_processed_payloads(site, monkeypatch, job, parser):
    parsed_ids = []
    original_parser = getattr(ingest, parser)

    def spy_parser(responses, **options):
        parsed_ids.append(sorted(row.response_id for row in responses.collect()))
        return original_parser(responses, **options)

    monkeypatch.setattr(ingest, parser, spy_parser)
    site.land(stations=[make_station("A")])
    payloads = {
        1: [make_status_entry("A"), make_status_entry("B")],
        2: [],
        4: "<html>",
        3: [make_status_entry("A")],
        5: [make_status_entry("A")],
    }
    for response_ids, new_stations in (
        ((1, 2, 4), []),
        ((3, 4, 5), []),
        ((), [make_station("B")]),
        ((), []),
    ):
        site.land(
            stations=new_stations,
            status_pages=[
                page(response_id, make_timestamp("10:00"), payloads[response_id])
                for response_id in response_ids
            ],
            weather_responses=[
                make_weather_response(response_id, make_timestamp("10:00"))
                for response_id in response_ids
            ],
        )
        site.run(getattr(ingest, job))
    assert parsed_ids == [[1, 2, 4], [3, 5], [1] if job == "ingest_bike" else [], []]


def test_trailing_text_and_double_encoded_json_are_rejected(site):
    valid_page = page(0, make_timestamp("10:00"), [make_status_entry("A")])[-1]
    valid_weather = make_weather_response(0, make_timestamp("10:00"))[-1]
    suffixes = [",null] junk", ",{}] junk", "] junk", ",null", " {}"]
    mixed_entries = [
        json.dumps(make_status_entry("A")),
        5,
        None,
        [make_status_entry("A")],
        make_status_entry("A", note='a "b": \\'),
    ]
    site.land(
        stations=[make_station("A")],
        status_pages=[
            page(response_id, make_timestamp("10:00"), valid_page + suffix)
            for response_id, suffix in enumerate(suffixes)
        ],
        weather_responses=[
            (response_id, make_timestamp("01:00"), valid_weather + suffix)
            for response_id, suffix in enumerate(suffixes)
        ],
    )
    site.land(
        status_pages=[page(9, make_timestamp("10:00"), mixed_entries)],
        weather_responses=[
            make_weather_response(
                8, make_timestamp("10:00"), weather=[{"main": "Rain"}, "stray"]
            ),
            make_weather_response(
                9, make_timestamp("10:00"), weather=['{"main": "Rain"}']
            ),
        ],
    )
    assert to_multiset(
        site.run(ingest.ingest_bike), "response_id", "position"
    ) == to_multiset([(9, 5)])
    assert to_multiset(site.store.refused_entries.read(), "reason") == to_multiset(
        [("bad_page",)] * 5 + [("unknown_station",)] * 4
    )
    assert to_multiset(
        site.run(ingest.ingest_weather), "response_id", "main"
    ) == to_multiset([(8, "Rain")])
    assert to_multiset(site.store.refused_weather.read(), "reason") == to_multiset(
        [("bad_response",)] * 5 + [("no_condition",)]
    )


def test_id_overflow_raises_instead_of_wrapping(site):
    max_id_snapshot = make_snapshot(2**63 - 1, "A", make_timestamp("09:50"), 1)
    site.land(
        stations=[make_station("A")],
        bike_snapshots=[max_id_snapshot],
        status_pages=[page(1, make_timestamp("10:00"), [make_status_entry("A")])],
    )
    with pytest.raises(Exception, match="Too few 64-bit ids"):
        site.run(ingest.ingest_bike)
    assert to_multiset(site.store.snapshots.read()) == to_multiset([max_id_snapshot])


def test_weather_ingest_is_idempotent_and_stores_rejected_payloads(site):
    invalid_response = make_weather_response(2, make_timestamp("10:10"), weather=[])
    site.land(
        weather_responses=[
            make_weather_response(
                1, make_timestamp("10:00"), weather=[{"main": "Rain"}, {"main": "Mist"}]
            ),
            invalid_response,
        ]
    )
    assert to_multiset(site.run(ingest.ingest_weather)) == to_multiset(
        [(1, 1, make_timestamp("10:00"), "Rain", 9.5, None, 2.0, "Testville")]
    )
    assert site.run(ingest.ingest_weather).isEmpty()
    assert to_multiset(
        site.store.refused_weather.read(), "reason", "payload"
    ) == to_multiset([("no_condition", invalid_response[-1])])


def test_merged_polls_do_not_overwrite_existing_slots(site):
    site.land(
        stations=[make_station("A")],
        bike_snapshots=[make_snapshot(1, "A", make_timestamp("10:00:30"), None)],
        status_pages=[
            page(5, make_timestamp("10:00:01"), [make_status_entry("A", 1)]),
            page(
                6,
                make_timestamp("10:10"),
                [make_status_entry("A", 2), make_status_entry("A", 3)],
            ),
        ],
    )
    expected = [
        (make_timestamp("10:00"), None, "stored"),
        (make_timestamp("10:10"), 2, "feed"),
    ]
    assert to_multiset(
        site.run(history.merge_polls), "slot", "parking_bike_tot_cnt", "origin"
    ) == to_multiset(expected)

    site.land(
        status_pages=[
            page(7, make_timestamp("10:10:30"), [make_status_entry("A", 8)]),
            page(8, make_timestamp("09:00", -2), [make_status_entry("A", 9)]),
        ]
    )
    expected.append((make_timestamp("09:00", -2), 9, "feed"))
    assert to_multiset(
        site.run(history.merge_polls), "slot", "parking_bike_tot_cnt", "origin"
    ) == to_multiset(expected)


def test_late_arriving_snapshots_are_merged_and_take_precedence_over_feed(site):
    def run_merge():
        return to_multiset(
            site.run(history.merge_polls), "slot", "parking_bike_tot_cnt", "origin"
        )

    site.land(
        stations=[make_station("A")],
        bike_snapshots=[
            make_snapshot(1, "A", make_timestamp("10:00", -1), 1),
            make_snapshot(5, "A", make_timestamp("10:00"), 5),
        ],
        status_pages=[
            page(1, make_timestamp("10:10"), [make_status_entry("A", 2)]),
            page(2, make_timestamp("10:40"), [make_status_entry("A", 3)]),
        ],
    )
    run_merge()
    paths_before = site.files()
    late_readings = {"10:00": 4, "10:10": 6, "10:20": 7, "10:30": 8}
    site.land(
        bike_snapshots=[
            make_snapshot(bikes, "A", make_timestamp(time), bikes)
            for time, bikes in late_readings.items()
        ],
        status_pages=[page(3, make_timestamp("10:20"), [make_status_entry("A", 99)])],
    )
    unchanged_rows = [
        (make_timestamp("10:00", -1), 1, "stored"),
        (make_timestamp("10:40"), 3, "feed"),
    ]
    assert (
        run_merge()
        == run_merge()
        == to_multiset(
            [
                *unchanged_rows,
                *(
                    (make_timestamp(time), bikes, "stored")
                    for time, bikes in late_readings.items()
                ),
            ]
        )
    )
    rewritten_paths = {
        path
        for path in site.files() - paths_before
        if path.parts[0] == "station_minutes"
    }
    assert (
        len({path.parent for path in rewritten_paths if path.suffix == ".parquet"}) == 1
    )


def test_weather_export_and_import_round_trip(site, tmp_path):
    site.land(
        weather=[
            (1, make_timestamp("10:00:00.000123"), "Haze", 1.1, None, 1e-5),
            (2, make_timestamp("10:10"), "Rain", -0.5, 2.0, 3.0),
        ]
    )
    export_dir = str(tmp_path / "export")
    exported_df = site.run(
        history.export_weather_history, folder=export_dir, codes={"Haze": 8}
    )
    assert to_multiset(exported_df, "id", "main") == to_multiset([(1, 8), (2, None)])
    assert (
        next(Path(export_dir).glob("*.csv"))
        .read_text()
        .startswith("index,id,date,main,temp,")
    )
    for _ in range(2):
        imported_df = site.run(history.import_weather_history, files=export_dir)
        assert to_multiset(imported_df, *WEATHER_HISTORY.names) == to_multiset(
            exported_df, *WEATHER_HISTORY.names
        )


def test_already_imported_files_are_skipped_when_older_file_arrives(site, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, mtime in (("new", 2_000_000), ("twin", 2_000_000), ("old", 1_000_000)):
        (csv_dir / name).write_text(
            f"{WEATHER_HEADER}\n0,0,2024-01-01 10:00:00,1,2,3,4,,\n"
        )
        os.utime(csv_dir / name, (mtime, mtime))
        imported_df = site.run(history.import_weather_history, files=str(csv_dir))
    assert list(to_multiset(imported_df, "file_id").values()) == [1, 1, 1]


def test_export_fails_if_output_directory_exists(site, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        site.run(history.export_weather_history, folder=str(tmp_path))
