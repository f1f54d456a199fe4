"""Tests for sampling, feature matrices, train/test splitting and scaling against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationcast.horizons import (
    HORIZON_1_HOUR,
    HORIZON_30_MIN,
    HORIZON_2_HOURS,
    PollRounding,
)
from stationcast.operators.matrix import feature_names
from stationcast.operators.sampling import sample_history
from stationcast.operators.scaling import ScalingMode, attach_ranges, fit_ranges, scaled
from stationcast.operators.split import TrainTestSplit
from stationcast.plans import features
from stationcast.schemas import SNAPSHOTS, STATIC_FEATURES
from tests.support import (
    make_timestamp,
    to_multiset,
    make_df,
    get_physical_plan,
    make_snapshot,
    make_station,
)


@pytest.mark.parametrize(
    ("horizon", "phase", "clock", "expected"),
    [
        (HORIZON_30_MIN, PollRounding.NEAREST, "12:01", "10:00 10:30 11:00 11:30"),
        (HORIZON_30_MIN, PollRounding.NEAREST, "12:07", "10:10 10:40 11:10 11:40"),
        (HORIZON_30_MIN, PollRounding.NEAREST, "12:25", "10:30 11:30"),
        (HORIZON_30_MIN, PollRounding.NEAREST, "12:57", "10:30 11:30"),
        (HORIZON_30_MIN, PollRounding.FLOOR, "12:07", "10:00 10:30 11:00 11:30"),
        (HORIZON_30_MIN, PollRounding.FLOOR, "12:57", "10:20 10:50 11:20 11:50"),
        (HORIZON_1_HOUR, PollRounding.NEAREST, "12:05", "10:10 11:10"),
        (HORIZON_1_HOUR, PollRounding.NEAREST, "12:55", ""),
        (HORIZON_2_HOURS, PollRounding.FLOOR, "12:21", "10:20"),
        (HORIZON_2_HOURS, PollRounding.FLOOR, "13:01", "11:00"),
    ],
)
def test_sample_history_selects_expected_slots(spark, horizon, phase, clock, expected):
    snapshot_rows = [
        make_snapshot(
            minute, "A", make_timestamp("10:00:30") + timedelta(minutes=minute), 1
        )
        for minute in range(120)
    ]
    sample_df = sample_history(
        make_df(spark, snapshot_rows, SNAPSHOTS),
        make_timestamp(clock),
        [horizon],
        phase,
    )
    assert to_multiset(sample_df, "slot") == to_multiset(
        [(make_timestamp(time),) for time in expected.split()]
    )


def test_lookback_bounds_are_inclusive(spark):
    dates = [
        make_timestamp("12:00:29", -4),
        make_timestamp("12:00:30", -4),
        make_timestamp("12:00:30"),
        make_timestamp("12:00:31"),
    ]
    snapshots_df = make_df(
        spark,
        [make_snapshot(row_id, "A", date, 1) for row_id, date in enumerate(dates)],
        SNAPSHOTS,
    )
    sample_df = sample_history(
        snapshots_df, make_timestamp("12:00:30"), [HORIZON_30_MIN, HORIZON_1_HOUR]
    )
    assert to_multiset(sample_df, "horizon", "id") == to_multiset(
        [("thirty", 1), ("thirty", 2), ("one", 0), ("one", 1), ("one", 2)]
    )


@pytest.fixture
def gappy(site):
    readings = [
        ("A", "16:30", 3),
        ("A", "17:30", 5),
        ("A", "18:00", 6),
        ("B", "17:30", 2),
        ("stranger", "15:00", 9),
    ]
    site.land(
        stations=[
            make_station("A"),
            make_station("B", (None, 2, 3, 4, 5, 6)),
            make_station("silent"),
        ],
        bike_snapshots=[
            make_snapshot(row_id, station_id, make_timestamp(time), bikes)
            for row_id, (station_id, time, bikes) in enumerate(readings)
        ],
    )
    return site


def test_missing_readings_are_zero_filled_and_empty_slots_are_dropped(gappy):
    examples_df = (
        gappy.run(features.training_examples)
        .filter("horizon = 'thirty'")
        .drop("horizon")
    )
    assert to_multiset(examples_df) == to_multiset(
        [
            ("A", [1, 2, 3, 4, 5, 6, 0, 3, 5], 6, [1, 2, 3, 4, 5, 6, 3, 5, 6]),
            ("B", [0, 2, 3, 4, 5, 6, 0, 0, 2], 0, [0, 2, 3, 4, 5, 6, 0, 2, 0]),
        ]
    )
    assert feature_names(9) == [*STATIC_FEATURES, "lag_3", "lag_2", "lag_1"]


def test_wide_matrix_names_columns_by_slot(gappy):
    wide_df = gappy.run(features.lag_matrix_wide)
    slot_columns = [
        f"2024_05_13_{time}" for time in ("15h00m", "16h30m", "17h30m", "18h00m")
    ]
    assert wide_df.columns == ["station_id", *STATIC_FEATURES, *slot_columns]
    assert to_multiset(wide_df) == to_multiset(
        [("A", 1, 2, 3, 4, 5, 6, 0, 3, 5, 6), ("B", 0, 2, 3, 4, 5, 6, 0, 0, 2, 0)]
    )


def test_wide_matrix_is_empty_without_history(gappy):
    wide_df = gappy.run(features.lag_matrix_wide, as_of=make_timestamp("10:00", -30))
    assert wide_df.columns == ["station_id", *STATIC_FEATURES] and wide_df.isEmpty()


def test_lag_matrix_prunes_columns_and_pushes_down_lookback_filter(spark, small_dir):
    plan = get_physical_plan(features.lag_matrix(spark, small_dir))
    assert "GreaterThanOrEqual(date,2024-05-06T18:01)" in plan
    assert "rack_tot_cnt" not in plan and "station_name" not in plan


def test_scaling_uses_training_ranges_and_does_not_clip(spark):
    rows = [
        ("one", False, [0, 3, 0]),
        ("one", False, [200, 3, 20]),
        ("one", True, [400, 5, -10]),
        ("two", True, [1]),
    ]
    examples_df = make_df(
        spark, rows, "horizon string, is_test boolean, features array<int>"
    )
    test_df = attach_ranges(examples_df, fit_ranges(examples_df)).filter("is_test")
    scaled_df = test_df.select(
        scaled("features"), scaled("features", ScalingMode.LAST_FEATURE)
    )
    assert to_multiset(scaled_df) == to_multiset(
        [([2.0, 2.0, -0.5], [20.0, 0.25, -0.5])]
    )


def test_split_respects_test_share_and_seed(spark):
    stations_df = spark.range(4000).select(
        F.concat(F.lit("ST-"), "id").alias("station_id")
    )

    def get_test_ids(split, df=stations_df):
        return set(to_multiset(split.mark(df).filter("is_test"), "station_id"))

    default_ids = get_test_ids(TrainTestSplit())
    reseeded_ids = get_test_ids(TrainTestSplit(seed=1))
    assert len(default_ids) == pytest.approx(1200, abs=100)
    assert len(default_ids & reseeded_ids) == pytest.approx(360, abs=70)
    assert len(get_test_ids(TrainTestSplit(test_share=0.05))) == pytest.approx(
        200, abs=50
    )
    assert get_test_ids(TrainTestSplit(), stations_df.repartition(5)) == default_ids
    with pytest.raises(ValueError, match="test_share"):
        TrainTestSplit(test_share=1)
