"""Tests that streaming jobs produce the same tables regardless of batching and recover after a restart."""

import random
import threading
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationcast.horizons import MIN_DUE_OFFSET, MAX_DUE_OFFSET
from stationcast.jobs import discover_jobs
from stationcast.operators.periods import filter_to_arrival_windows
from stationcast.plans.ingest import ingest_bike
from stationcast.plans.storage import compact_tables
from stationcast.schemas import FORECASTS, SNAPSHOTS
from stationcast.streaming.accuracy import stream_forecast_accuracy
from stationcast.streaming.boards import stream_forecast, stream_live_board
from stationcast.streaming.pairing import IntervalJoin
from stationcast.streaming.readings import stream_dedup, stream_latest_status
from stationcast.streaming.runner import StreamConfig
from tests.duck import assert_matches_sql, collect_sql_by_job
from tests.support import (
    make_timestamp,
    to_multiset,
    make_status_entry,
    make_df,
    page,
    get_physical_plan,
    make_snapshot,
    corrupt_parquet_rows,
    make_station,
)

WAREHOUSE_STREAM_CONFIG = StreamConfig(sources={"bike_snapshots": "warehouse"})


@pytest.mark.parametrize(
    ("name", "streamed", "stored", "sink"),
    [
        ("stream_bike_ingest", ["status_pages"], ["stations"], "bike"),
        ("stream_weather_ingest", ["weather_responses"], [], "weather"),
        ("stream_latest_status", ["bike_snapshots"], ["stations"], "latest_status"),
        (
            "stream_now_board",
            ["bike_snapshots"],
            ["stations", "forecast_log"],
            "now_all_by_snapshot",
        ),
        (
            "stream_live_board",
            ["bike_snapshots", "forecast_log"],
            ["stations"],
            "now_all_live",
        ),
        (
            "stream_live_board",
            ["bike_snapshots", "forecast_log"],
            ["stations"],
            "now_all_live_sources",
        ),
        (
            "stream_forecast_accuracy",
            ["bike_snapshots", "forecast_log"],
            [],
            "hourly_errors",
        ),
        (
            "stream_forecast_accuracy",
            ["bike_snapshots", "forecast_log"],
            [],
            "hourly_errors_sources",
        ),
    ],
)
def test_out_of_order_batches_match_sql_after_restart_and_compaction(
    site, odd_dir, stop_once, name, streamed, stored, sink
):
    def read_shuffled_rows(table):
        rows = [
            tuple(row.values())
            for row in pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
        ]
        return random.Random(5).sample(rows, len(rows))

    def land_batch(batch_index):
        site.land(
            **{table: read_shuffled_rows(table)[batch_index::3] for table in streamed}
        )

    job = discover_jobs()[name]
    site.land(**{table: read_shuffled_rows(table) for table in stored})
    land_batch(0)
    site.run(job)
    land_batch(1)
    stop_once(sink, after=True)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        site.run(job)
    site.run(compact_tables)
    land_batch(2)
    assert_matches_sql(site.run(job), odd_dir, collect_sql_by_job()[name])


def test_dedup_keeps_first_batch_row_per_minute_and_accepts_late_data(site, stop_once):
    site.land(
        bike_snapshots=[
            make_snapshot(5, "A", make_timestamp("10:00:10"), None),
            make_snapshot(6, "A", make_timestamp("10:00:00"), 6),
        ]
    )
    stop_once("first_readings", after=True)
    with pytest.raises(StreamingQueryException):
        site.run(stream_dedup)
    site.land(
        bike_snapshots=[
            make_snapshot(1, "A", make_timestamp("10:00:20"), 1),
            make_snapshot(7, "A", make_timestamp("10:00", -40), 7),
        ]
    )
    site.land(
        bike_snapshots=[
            make_snapshot(8, None, make_timestamp("11:00"), 8),
            make_snapshot(9, "A", None, 9),
        ]
    )
    deduped_df = site.run(stream_dedup, intake=StreamConfig(files_per_batch=1))
    assert to_multiset(deduped_df) == to_multiset(
        [
            ("A", make_timestamp("10:00"), 5, None),
            ("A", make_timestamp("10:00", -40), 7, 7),
        ]
    )


def test_dedup_with_watermark_drops_duplicates_and_late_readings(site):
    for row_id, date in enumerate(
        (
            make_timestamp("10:00:10"),
            make_timestamp("10:00:20"),
            make_timestamp("09:30"),
            make_timestamp("08:00"),
        )
    ):
        site.land(bike_snapshots=[make_snapshot(row_id, "A", date, 1)])
        deduped_df = site.run(stream_dedup, max_delay="1 hour")
    assert to_multiset(deduped_df, "id") == to_multiset([(0,), (2,)])


def test_stream_reads_only_committed_writes(spark, site, monkeypatch):
    def run_dedup_and_get_ids():
        return sorted(
            row.id
            for row in site.run(stream_dedup, intake=WAREHOUSE_STREAM_CONFIG).collect()
        )

    def make_snapshot_df(row_id):
        return make_df(
            spark,
            [make_snapshot(row_id, "A", make_timestamp(f"10:0{row_id}"), 1)],
            SNAPSHOTS,
        )

    table = site.store.snapshots
    assert run_dedup_and_get_ids() == []
    table.append(make_snapshot_df(1))
    uncommitted_dir = Path(
        table.path, table.journal.next_batch("append", "slow").folder
    )
    make_snapshot_df(2).selectExpr("*", "to_date(date) AS day").write.partitionBy(
        "day"
    ).parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    table.append(make_snapshot_df(3))
    assert run_dedup_and_get_ids() == [1, 3]
    (uncommitted_dir / "_SUCCESS").touch()
    assert run_dedup_and_get_ids() == [1, 2, 3]
    with pytest.raises(ValueError, match="unfinished writes"):
        site.run(
            stream_dedup,
            intake=StreamConfig(
                sources={"bike_snapshots": f"{table.path}/*/*-append-*"}
            ),
        )


def test_warehouse_appends_count_once_with_landed_files_and_compaction(spark, site):
    site.land(forecast_log=[("A", "thirty", 5, make_timestamp("09:31"))])
    for row_id, bikes in enumerate((4, 8)):
        site.store.snapshots.append(
            make_df(
                spark,
                [make_snapshot(row_id, "A", make_timestamp("10:00"), bikes)],
                SNAPSHOTS,
            )
        )
    site.store.snapshots.compact()
    assert to_multiset(
        site.run(stream_forecast_accuracy, intake=WAREHOUSE_STREAM_CONFIG),
        "pairs",
        "mae",
    ) == to_multiset([(2, 2.0)])


def test_accuracy_joins_open_hours_in_expiring_state_and_closed_hours_from_inputs(
    spark, site
):
    def run_and_get_hourly_pairs(**new_rows):
        site.land(**new_rows)
        return dict(
            site.run(stream_forecast_accuracy)
            .selectExpr("hour(hour_start)", "pairs")
            .collect()
        )

    def read_snapshot_dates_in_state():
        checkpoint = f"{site.location}/_streams/stream_forecast_accuracy"
        return to_multiset(
            spark.read.format("statestore")
            .option("joinSide", "right")
            .load(checkpoint),
            "value.date",
        )

    def make_forecast(issue_time):
        return ("A", "thirty", 5, make_timestamp(issue_time))

    backlog_snapshot = make_snapshot(0, "A", make_timestamp("10:00", -1), 1)
    assert (
        run_and_get_hourly_pairs(
            forecast_log=[],
            bike_snapshots=[
                backlog_snapshot,
                *(make_snapshot(n, "A", make_timestamp("08:00"), 1) for n in (1, 2)),
            ],
        )
        == {}
    )
    assert read_snapshot_dates_in_state() == to_multiset(
        [(make_timestamp("08:00"),)] * 2
    )

    first_file = Path(site.store.input_path("bike_snapshots"), "0000.parquet")
    original_bytes = first_file.read_bytes()
    corrupt_parquet_rows(first_file)
    assert run_and_get_hourly_pairs(forecast_log=[make_forecast("07:31")]) == {8: 2}
    first_file.write_bytes(original_bytes)

    assert run_and_get_hourly_pairs(
        forecast_log=[make_forecast("17:31")],
        bike_snapshots=[make_snapshot(3, "A", make_timestamp("18:00"), 1)],
    ) == {8: 2, 18: 1}
    assert run_and_get_hourly_pairs(
        forecast_log=[make_forecast("07:30")],
        bike_snapshots=[make_snapshot(4, "A", make_timestamp("08:01"), 1)],
    ) == {8: 6, 18: 1}
    assert read_snapshot_dates_in_state() == to_multiset([(make_timestamp("18:00"),)])


def make_forecasts_due_at(due_time, **results_by_horizon):
    """Build one forecast row for station A per given horizon, each due at ``due_time``."""
    horizon_minutes = {"thirty": 30, "one": 60, "two": 120}
    return [
        (
            "A",
            horizon,
            result,
            make_timestamp(due_time) - timedelta(minutes=horizon_minutes[horizon]),
        )
        for horizon, result in results_by_horizon.items()
    ]


def test_live_board_buffers_partial_matches_in_state_and_joins_late_rows_from_inputs(
    spark, site
):
    def run_live_board(**new_rows):
        site.land(**new_rows)
        return to_multiset(
            site.run(stream_live_board), "snapshot_id", "now", "thirty", "one", "two"
        )

    def read_ids_in_state(operator_id):
        reader = spark.read.format("statestore").options(
            joinSide="right", operatorId=operator_id
        )
        return set(
            to_multiset(
                reader.load(f"{site.location}/_streams/stream_live_board"), "value.id"
            )
        )

    initial_inputs = {
        "stations": [make_station("A")],
        "bike_snapshots": [make_snapshot(1, "A", make_timestamp("08:00"), None)],
    }
    assert run_live_board(
        **initial_inputs,
        forecast_log=make_forecasts_due_at("08:00", thirty=3, two=None),
    ) == to_multiset([])

    first_file = Path(site.store.input_path("bike_snapshots"), "0000.parquet")
    original_bytes = first_file.read_bytes()
    corrupt_parquet_rows(first_file)
    expected_rows = [(1, None, 3, 6, None)] * 2
    assert run_live_board(
        forecast_log=make_forecasts_due_at("08:00", one=6) * 2
    ) == to_multiset(expected_rows)
    first_file.write_bytes(original_bytes)

    expected_rows += [(2, 5, 1, 2, 3)]
    evening_forecasts = make_forecasts_due_at("20:00", thirty=1, one=2, two=3)
    assert run_live_board(
        forecast_log=evening_forecasts,
        bike_snapshots=[make_snapshot(2, "A", make_timestamp("20:00"), 5)],
    ) == to_multiset(expected_rows)

    expected_rows += [(1, None, 3, 6, None)] * 2 + [(3, 9, 3, 6, None)] * 4
    late_inputs = {
        "forecast_log": make_forecasts_due_at("08:00", thirty=3),
        "bike_snapshots": [make_snapshot(3, "A", make_timestamp("08:01"), 9)],
    }
    assert run_live_board(**late_inputs) == to_multiset(expected_rows)
    assert [read_ids_in_state(operator_id) for operator_id in range(3)] == [{(2,)}] * 3


def test_board_joins_shuffle_each_input_once_and_spread_hot_key_across_partitions(
    spark, site
):
    snapshots = [
        make_snapshot(row_id, "A", make_timestamp("10:00"), 1) for row_id in range(400)
    ]
    site.land(
        forecast_log=make_forecasts_due_at("10:00", thirty=1, one=2, two=3),
        bike_snapshots=snapshots,
    )
    input_schemas = {"forecast_log": FORECASTS, "bike_snapshots": SNAPSHOTS}
    streams = [
        spark.readStream.schema(schema).parquet(site.store.input_path(name))
        for name, schema in input_schemas.items()
    ]
    partition_ids_df = (
        IntervalJoin(make_timestamp("10:00"), timedelta(), hot=["A"])
        .boards(*streams)
        .selectExpr("spark_partition_id()")
    )
    writer = partition_ids_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{site.location}/state"
    )
    query = writer.start(f"{site.location}/matches")
    query.awaitTermination()
    rows_per_partition = to_multiset(spark.read.parquet(f"{site.location}/matches"))
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) < 150
    assert query._jsq.explainInternal(False).count("Exchange hashpartitioning") == 4


def test_live_board_joins_forecasts_appended_after_their_snapshot(spark, site):
    stream_config = StreamConfig(
        sources=dict.fromkeys(["bike_snapshots", "forecast_log"], "warehouse")
    )
    site.land(stations=[make_station("A")])
    site.store.snapshots.append(
        make_df(spark, [make_snapshot(1, "A", make_timestamp("10:00"), 4)], SNAPSHOTS)
    )
    assert site.run(stream_live_board, intake=stream_config).isEmpty()
    site.store.forecasts.append(
        make_df(
            spark, make_forecasts_due_at("10:00", thirty=1, one=2, two=3), FORECASTS
        )
    )
    assert to_multiset(
        site.run(stream_live_board, intake=stream_config)
    ) == to_multiset([(1, "A", 37.5, 127.0, 4, 1, 2, 3, make_timestamp("10:01"))])


def test_arrival_window_filter_prunes_to_late_rows_station_without_shuffle(spark):
    issue_times = [
        make_timestamp("00:01") + timedelta(minutes=10 * i) for i in range(144)
    ]
    forecasts_df = make_df(
        spark,
        [
            (station_id, "one", 1, issue_time)
            for station_id in "ABC"
            for issue_time in issue_times
        ],
        FORECASTS,
    )
    late_df = make_df(
        spark, [make_snapshot(1, "B", make_timestamp("10:20"), 1)], SNAPSHOTS
    )
    filtered_df = filter_to_arrival_windows(
        forecasts_df, "time", late_df, "date", -MAX_DUE_OFFSET, -MIN_DUE_OFFSET
    )
    assert to_multiset(filtered_df, "station_id", "time") == to_multiset(
        [("B", issue_time) for issue_time in issue_times if issue_time.hour in (8, 9)]
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        filtered_df
    ) and "Exchange hash" not in get_physical_plan(filtered_df)


def test_arrival_window_filter_keeps_exactly_the_overlapping_hours(spark):
    rng = random.Random(5)
    dates = [
        make_timestamp("03:00") + timedelta(minutes=rng.randrange(1200))
        for _ in range(30)
    ]
    late_df = make_df(
        spark,
        [make_snapshot(i, "ABC"[i % 3], date, 1) for i, date in enumerate(dates)],
        SNAPSHOTS,
    )
    forecasts = [
        (station_id, "one", 1, make_timestamp(f"{hour:02d}:00"))
        for station_id in "ABC"
        for hour in range(24)
    ]
    expected_station_hours = {
        ("ABC"[i % 3], make_timestamp(f"{hour:02d}:00"))
        for i, date in enumerate(dates)
        for hour in range(
            (date - MAX_DUE_OFFSET).hour, (date - MIN_DUE_OFFSET).hour + 1
        )
    }
    filtered_df = filter_to_arrival_windows(
        make_df(spark, forecasts, FORECASTS),
        "time",
        late_df,
        "date",
        -MAX_DUE_OFFSET,
        -MIN_DUE_OFFSET,
    )
    assert to_multiset(filtered_df, "station_id", "time") == to_multiset(
        list(expected_station_hours)
    )


def test_running_stream_picks_up_rows_appended_by_ingest(spark, site):
    def wait_for_bike_count(bikes):
        deadline = time.monotonic() + 120
        while (
            spark.read.parquet(f"{site.location}/latest_status")
            .filter(f"parking_bike_tot_cnt = {bikes}")
            .isEmpty()
        ):
            assert time.monotonic() < deadline and stream_thread.is_alive()
            time.sleep(0.2)

    site.land(
        stations=[make_station("A")],
        status_pages=[page(1, make_timestamp("10:00"), [make_status_entry("A", 1)])],
    )
    site.run(ingest_bike)
    assert to_multiset(
        site.run(stream_latest_status, intake=WAREHOUSE_STREAM_CONFIG),
        "parking_bike_tot_cnt",
    ) == to_multiset([(1,)])

    options = {"intake": replace(WAREHOUSE_STREAM_CONFIG, every="1 second")}
    stream_thread = threading.Thread(
        target=site.run, args=[stream_latest_status], kwargs=options, daemon=True
    )
    stream_thread.start()
    try:
        site.land(
            status_pages=[page(2, make_timestamp("10:10"), [make_status_entry("A", 2)])]
        )
        site.run(ingest_bike)
        wait_for_bike_count(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    stream_thread.join(60)
    assert not stream_thread.is_alive()
