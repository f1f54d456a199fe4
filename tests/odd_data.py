"""Small synthetic input tables covering the edge cases their keys allow, including malformed text.

Timestamps cluster on and within one microsecond of the whole minutes that the jobs use as window boundaries,
ids span nearly the full 64-bit range, and the data is skewed so that one station has a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import (
    STATION_HEADER,
    WEATHER_HEADER,
    WarehouseHarness,
    make_timestamp,
    make_status_entry,
    page,
    make_weather_response,
)

KNOWN_STATION_IDS = ["ST-1", "ST-2", "ST-10", "ST-3", "ST-4", "정류장-🚲", "", "ST-5 "]
UNKNOWN_STATION_IDS = ["st-1", "ST-2 ", "ST-99"]
_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 1e-6, -1e-6, 5, 5, 59.999999)
]


def write_edge_case_tables(harness: WarehouseHarness) -> None:
    rng = random.Random(7)
    harness.land(
        stations=_make_stations(rng),
        bike_snapshots=_make_snapshots(rng),
        forecast_log=_make_forecasts(rng),
        weather=_make_weather(rng),
        status_pages=_make_status_pages(rng),
        weather_responses=_make_weather_responses(),
        station_files=_make_station_files(),
        weather_files=_make_weather_files(),
        station_changes=_make_station_changes(),
        job_launches=_make_launches(rng),
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _random_station_id(rng: random.Random) -> str:
    return (
        "ST-1"
        if rng.random() < 1 / 3
        else rng.choice(KNOWN_STATION_IDS + UNKNOWN_STATION_IDS)
    )


def _random_time_before(
    rng: random.Random, end: datetime, num_steps: int, step_minutes: int
) -> datetime:
    return (
        end
        - timedelta(minutes=step_minutes * rng.randrange(num_steps))
        + rng.choice(_OFFSETS)
    )


def _make_stations(rng: random.Random) -> list[tuple]:
    def random_values():
        return (
            37 + rng.random(),
            127 + rng.random(),
            "Plaza",
            *(rng.randint(-2, 9) for _ in range(5)),
            1,
        )

    return [
        (station_id, *(_maybe_null(rng, value) for value in random_values()))
        for station_id in [*KNOWN_STATION_IDS, "ST-silent", "ST-idle"]
    ]


def _make_snapshots(rng: random.Random) -> list[tuple]:
    dates = [
        *(_random_time_before(rng, make_timestamp("18:40"), 60, 1) for _ in range(400)),
        *(
            _random_time_before(rng, make_timestamp("20:30"), 40, 10)
            for _ in range(600)
        ),
        *(
            _random_time_before(rng, make_timestamp("18:00"), 180, 60)
            for _ in range(400)
        ),
        *(
            _random_time_before(rng, make_timestamp("18:02", days), 4, 1)
            for days in (-4, -7)
            for _ in range(30)
        ),
    ]
    ids = [-(2**63), 2**63 - 2**40, *range(-100, 100)]
    ids += [
        rng.choice((-1, 1)) * (2 ** rng.randint(12, 62) + i)
        for i in range(len(dates) - len(ids))
    ]
    dates_by_arrival = sorted(
        dates,
        key=lambda date: date + timedelta(minutes=rng.choice((0, 0, 0, 6, 7, 3000))),
    )
    readings = (
        (
            rng.choice((0, 5, 10)),
            rng.choice((-1, 0, 0, 1, 4, 9, 255)),
            40,
            _random_station_id(rng),
            date,
        )
        for date in dates_by_arrival
    )
    rows = [
        (row_id, *(_maybe_null(rng, value) for value in row))
        for row_id, row in zip(sorted(ids), readings)
    ]
    rng.shuffle(rows)
    return rows


def _make_forecasts(rng: random.Random) -> list[tuple]:
    horizons = ["thirty", "one", "two"] * 5 + ["Thirty", "three"]
    rows = [
        (
            _random_station_id(rng),
            rng.choice(horizons),
            _maybe_null(rng, rng.randint(-2, 12)),
            _random_time_before(rng, end, 14, step),
        )
        for end, step in (
            (make_timestamp("17:51"), 10),
            (make_timestamp("17:36"), 1),
            (make_timestamp("17:06"), 1),
            (make_timestamp("16:05"), 1),
        )
        for _ in range(300)
    ]
    return [*rows, *rows[::7], ("ST-2", "one", 3, make_timestamp("06:00", -9))]


def _make_weather(rng: random.Random) -> list[tuple]:
    def random_values():
        date = _random_time_before(rng, make_timestamp("20:00"), 25, 10)
        return (
            date,
            rng.choice(("Rain", "rain", " Rain", "Clear", "Haze", "")),
            1.5,
            -0.25,
            3.0,
        )

    return [
        (row_id, *(_maybe_null(rng, value) for value in random_values()))
        for row_id in range(-3, 14)
    ]


def _make_status_pages(rng: random.Random) -> list[tuple]:
    counts = [
        "4",
        "4",
        7,
        "-1",
        "007",
        None,
        "",
        "N/A",
        "4.5",
        4.5,
        " 4",
        "4\n",
        "2147483648",
        True,
        [1],
        "٤",
    ]

    def random_entries():
        return [
            make_status_entry(
                _maybe_null(rng, _random_station_id(rng)), rng.choice(counts)
            )
            for _ in range(rng.randrange(25))
        ]

    valid_json = page(0, make_timestamp("00:00"), [make_status_entry("ST-1")])[-1]
    malformed_payloads = [
        None,
        "",
        "<html>",
        "null",
        valid_json[:-1],
        valid_json[:40],
        f"{valid_json} x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    payloads_without_rows = [
        '{"error": {}}',
        '{"rentBikeStatus": {"row": {}}}',
        '{"rentBikeStatus": {"row": "[]"}}',
    ]
    mixed_entries = [
        make_status_entry("ST-2"),
        None,
        5,
        "text",
        [],
        {},
        {"stationId": "ST-3"},
        make_status_entry("ST-4"),
    ]
    payloads = [
        *(random_entries() for _ in range(20)),
        [],
        mixed_entries,
        f"\n {valid_json}\n",
        *malformed_payloads,
        *payloads_without_rows,
    ]
    rows = [
        page(
            rng.choice((-1, 1)) * 3**i,
            _random_time_before(rng, make_timestamp("20:50"), 4, 10),
            payload,
            i % 3,
        )
        for i, payload in enumerate(payloads)
    ]
    return rows + rows[::3]


def _make_weather_responses() -> list[tuple]:
    variants = [
        {},
        {"weather": []},
        {"weather": None},
        {"weather": {"main": "Rain"}},
        {"weather": [None, {"main": "Rain"}]},
        {"weather": [{"main": "Rain"}, 5]},
        {"weather": [{"main": ""}]},
        {"weather": [{"main": "🌧" * 30}]},
        {"weather": [{"main": "x" * 31}]},
        {"main": "warm", "wind": None, "name": None},
        *(
            {"main": {"temp": value, "feels_like": 1}}
            for value in (None, "-3.25", ".5", 1e-5, "n/a", "", "NaN", "1f")
        ),
    ]
    rows = [
        make_weather_response(i, make_timestamp("23:59:59.999999"), **fields)
        for i, fields in enumerate(variants)
    ]
    malformed_rows = [
        (100 + i, make_timestamp("11:00"), payload)
        for i, payload in enumerate((None, "", "<html>", "[]", '{"weather'))
    ]
    return rows + rows[:3] + malformed_rows


def _make_station_files() -> list[tuple]:
    records = [
        'N-1,37.5,127,"Hall, ""east"" gate",1,2,3,4,5,6',
        "N-1,1,2,Second of its id,1,2,3,4,5,6",
        "",
        'N-2,,,"",,,,,,',
        '"N-3",-.5,+1.,' + "🚲" * 50 + ",-2147483648,2147483647,0,0,0,0",
        " N-1,1,2,Padded id,1,2,3,4,5,6",
        "ST-1,1,2,Known,1,2,3,4,5,6",
        ",1,2,No id,x,2,3,4,5,6",
        "N-4,1,2,Short,1,2,3,4,5",
        "N-4,1,2,Long,1,2,3,4,5,6,",
        'N-5,1,2,"' + 'a"",' * 3000 + '",1,2,3,4,5,6',
        "N" * 51 + ",x,2,Long id,1,2,3,4,5,6",
        *(
            f"N-6,{text},2,Bad position,1,2,3,4,5,6"
            for text in ('"1,5"', "NaN", " 1", "1d", "Infinity")
        ),
        *(
            f"N-6,1,2,Bad static,{text},2,3,4,5,6"
            for text in ("1.0", "-", "2147483648", "1 ")
        ),
        "N-6,1,2,Valid at last,1,2,3,4,5,6",
        " ",
    ]
    contents = [
        "\n".join([STATION_HEADER, *records]),
        'memo,ct1,sw8,ac5,sc4,cs2,mt1,station_name,station_lon,station_lat,"station_id"\r\n'
        '"a,b",6,5,4,3,2,1,Back,2,1,N-1\r\n',
        STATION_HEADER.replace(",cs2", "") + "\nN-7,1,2,Lacks a column,1,3,4,5,6\n",
        f"\n{STATION_HEADER}\nN-8,1,2,Header is not first,1,2,3,4,5,6",
        STATION_HEADER,
        "",
        None,
    ]
    return [(5 - i, f"stations_{i}.csv", content) for i, content in enumerate(contents)]


def _make_weather_files() -> list[tuple]:
    dates = [
        "2024-03-10 02:30:00.000001",
        "2024-02-29 23:59:59.5",
        "1969-12-31 00:00:00",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01",
        "",
    ]
    values = [",,,", "1.5,1,1,1", "err,1,1,1", "1,NaN,1,1", "1,1,1,1,1", "1,1"]
    lines = [
        *(f"0,0,{date},2,-1.25,0,3,wrong,wrong" for date in dates),
        "",
        WEATHER_HEADER,
        *(f"x,,2024-01-01 10:00:00,{text},," for text in values),
    ]
    contents = [
        "\n".join([WEATHER_HEADER, *lines, lines[0], ""]),
        "\n".join(lines[:2]),
        "",
        None,
    ]
    return [(i, f"weather_{i}.csv", content) for i, content in enumerate(contents)]


def _make_station_changes() -> list[tuple]:
    rekeys = [
        ("ST-1", "A"),
        ("ST-1", "ST-99"),
        ("ST-1", None),
        ("ST-2", "ST-3"),
        ("ST-3", "B"),
        ("B", "C"),
        ("ST-4", "twice"),
        ("ghost", "twice"),
        ("ST-10", "x" * 51),
        ("", "named"),
        ("self", "self"),
        ("into-ring", "ring-0"),
        *((f"ring-{i}", f"ring-{(i + 1) % 4}") for i in range(4)),
        *((f"chain-{i}", f"chain-{i + 1}") for i in range(9)),
    ]
    deletes = ["ST-1", "ST-silent", "ST-silent", "ST-99", "st-silent"]
    rows = [("rekey", *ids) for ids in rekeys] + [
        ("delete", station_id, None) for station_id in deletes
    ]
    rows.append(("Delete", "ST-idle", "D"))
    return [(i, *row, None) for i, row in enumerate(rows)]


def _make_launches(rng: random.Random) -> list[tuple]:
    times = [
        make_timestamp("18:01"),
        make_timestamp("18:01"),
        make_timestamp("18:00:05"),
        make_timestamp("06:00", -30),
    ]
    times += [
        _random_time_before(rng, make_timestamp("18:30"), 70, 1) for _ in range(30)
    ]
    return [
        (i, rng.choice(("board", "board", "forecast")), time)
        for i, time in enumerate(times)
    ]
