"""Tests for column expressions against hand-computed values and Python's standard library."""

import csv
import io
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions import clock
from stationcast.functions.scores import ErrorMetrics, round_prediction
from stationcast.functions.text import csv_fields, parse_json_object, strict_cast
from stationcast.functions.weather import encode_condition
from stationcast.horizons import PollRounding
from stationcast.schemas import DOUBLE, FLOAT, INT, TIME
from tests.support import make_timestamp, make_df

# This local time does not exist in the session time zone because of the DST transition.
TIME_IN_DST_GAP = datetime(2024, 3, 10, 2, 30, 45, 900000)


def apply(spark, expression, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


def test_local_second_adds_nine_hours_and_truncates_to_seconds(spark):
    utc_times = [
        datetime(2024, 1, 1, 15, 30, 45, 900000),
        datetime(1969, 12, 31, 1, 0, 0, 999999),
        None,
    ]
    local_times = [datetime(2024, 1, 2, 0, 30, 45), datetime(1969, 12, 31, 10), None]
    assert apply(spark, clock.local_second, utc_times, "timestamp_ntz") == local_times


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (clock.run_stamp, datetime(2024, 3, 10, 2, 30)),
        (
            lambda time: clock.run_stamp(time, plus_minutes=1),
            datetime(2024, 3, 10, 2, 31),
        ),
        (
            lambda time: clock.period_start(clock.period_index(time, 10), 10),
            datetime(2024, 3, 10, 2, 30),
        ),
        (
            lambda time: clock.to_local_time(
                clock.from_local_time(time, "Asia/Seoul"), "Asia/Seoul"
            ),
            TIME_IN_DST_GAP,
        ),
        (clock.slot_label, "2024_03_10_02h30m"),
        (clock.time_of_day, "02:30:45.900000"),
    ],
)
def test_time_expressions_ignore_session_time_zone(spark, expression, expected):
    assert apply(spark, expression, [TIME_IN_DST_GAP], "timestamp_ntz") == [expected]


def test_time_of_day_always_has_six_fractional_digits(spark):
    assert apply(
        spark, clock.time_of_day, [make_timestamp("00:00"), None], "timestamp_ntz"
    ) == ["00:00:00.000000", None]


@pytest.mark.parametrize(
    ("phase", "expected"),
    [(PollRounding.FLOOR, [0, 0, 20, 50]), (PollRounding.NEAREST, [0, 10, 30, 60])],
)
def test_poll_minute(spark, phase, expected):
    times = [
        make_timestamp("10:04:59"),
        make_timestamp("10:05"),
        make_timestamp("10:25"),
        make_timestamp("10:55"),
    ]
    assert (
        apply(
            spark, lambda time: clock.poll_minute(time, phase), times, "timestamp_ntz"
        )
        == expected
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_ntz_literal(datetime.now(timezone.utc))


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            INT,
            {"4": 4, "-07": -7, "2147483647": 2**31 - 1},
            ["", "4.5", "4.0", " 4", "4\n", "2147483648", "٤"],
        ),
        (
            DOUBLE,
            {"1.5": 1.5, ".5": 0.5, "-3": -3.0, "1e-3": 0.001},
            ["", ".", "NaN", "Infinity", "1d", "1e999"],
        ),
        (FLOAT, {"0.25": 0.25}, ["1e39", "1,5"]),
        (
            TIME,
            {"2024-05-13 10:00:00.5": make_timestamp("10:00:00.500")},
            ["2024-05-13", "2023-02-29 10:00:00", "now"],
        ),
    ],
)
def test_strict_cast(spark, data_type, accepted, refused):
    converted = apply(
        spark,
        lambda text: strict_cast(text, data_type),
        [*accepted, *refused],
        "string",
    )
    assert converted == [*accepted.values(), *[None] * len(refused)]


def test_parse_json_object_requires_single_complete_object(spark):
    # Deliberately malformed payloads.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        '[{"a": 1}]',
    ]
    malformed += ["{},{}", '{},"a":1', "", None]
    parsed = apply(
        spark,
        lambda text: parse_json_object(text, "a:string"),
        [' {"b": [], "a": 1}\n', *malformed],
        "string",
    )
    assert parsed == [("1",), *[None] * len(malformed)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ 한🚲', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=20,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, csv_fields, buffer.getvalue().splitlines(), "string") == records


def test_round_prediction_rounds_half_to_even_and_keeps_negatives(spark):
    assert apply(spark, round_prediction, [0.5, 1.5, 2.5, -0.4, -1.6], "double") == [
        0,
        2,
        2,
        0,
        -2,
    ]


def test_encode_condition_requires_exact_match(spark):
    assert apply(
        spark, encode_condition, ["Rain", "rain", "Rain ", None], "string"
    ) == [3, None, None, None]
    assert apply(
        spark,
        lambda text: encode_condition(text, {"Haze": 9}),
        ["Haze", "Rain"],
        "string",
    ) == [9, None]
    assert apply(
        spark, lambda text: encode_condition(text, {}), ["Rain"], "string"
    ) == [None]


def test_error_metrics_apply_weights_and_skip_null_weights(spark):
    df = make_df(
        spark,
        [(1, 1, 2), (2, 3, 2), (3, 3, 2), (6, 4, 2), (99, 0, None)],
        "truth int, guess int, weight int",
    )
    metrics = ErrorMetrics("guess", "truth", F.col("weight"))
    actual = df.agg(
        metrics.count(),
        metrics.r2(),
        metrics.mse(),
        metrics.rmse(),
        metrics.mae(),
        metrics.bias(),
    ).first()
    assert tuple(actual) == pytest.approx((8, 9 / 14, 1.25, 1.25**0.5, 0.75, -0.25))


@pytest.mark.parametrize(("guesses", "expected"), [((1, 1), 1.0), ((2, 1), 0.0)])
def test_r2_with_constant_labels(spark, guesses, expected):
    df = make_df(
        spark, [(1, prediction) for prediction in guesses], "truth int, guess int"
    )
    assert df.agg(ErrorMetrics("guess", "truth").r2()).first()[0] == expected
