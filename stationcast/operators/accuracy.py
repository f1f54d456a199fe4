"""Logged forecasts beside what was recorded before and after them.

Equal log rows are counted, not kept apart, so every result has a ``copies`` column to use as a weight.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.scores import ErrorMetrics
from stationcast.horizons import MAX_STALENESS, HORIZONS, Horizon
from stationcast.operators.as_of import asof_join_forward, asof_join_backward
from stationcast.operators.periods import (
    HOUR,
    POLL_INTERVAL,
    with_period_start,
    explode_periods,
)
from stationcast.operators.readings import (
    deduplicate_keep_first,
    deduplicate_keep_last,
    get_latest_per_station,
    filter_valid_snapshots,
)
from stationcast.operators.skew import collapse_duplicates
from stationcast.operators.spans import TimeSpan
from stationcast.schemas import BIKE_COUNT_COLUMN, FORECASTS

_SNAPSHOT_KEY = ["station_id", "date"]
_MAX_DUE_DURATION = max(horizon.due_for for horizon in HORIZONS)


def get_issued_forecasts(forecasts: DataFrame) -> DataFrame:
    """The distinct log rows that have a result."""
    return collapse_duplicates(
        forecasts.filter(F.col("result").isNotNull()).select(*FORECASTS.names)
    )


def with_actuals(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Give each forecast the first count recorded while it was due: ``actual``, taken at ``actual_date``.

    Forecasts without such a count are dropped.
    """
    counts = deduplicate_keep_first(
        _filter_non_null(snapshots, BIKE_COUNT_COLUMN),
        _SNAPSHOT_KEY,
        [BIKE_COUNT_COLUMN],
    ).select(*_SNAPSHOT_KEY, BIKE_COUNT_COLUMN)
    start, end = _due_window()
    matched = asof_join_forward(
        get_issued_forecasts(forecasts),
        counts,
        ["station_id"],
        start,
        end,
        "next",
        _MAX_DUE_DURATION,
    )
    return matched.select(
        *FORECASTS.names,
        "copies",
        F.col("next")[BIKE_COUNT_COLUMN].alias("actual"),
        F.col("next.date").alias("actual_date"),
    )


def with_last_values(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``last_value``, the count that was current at ``time``. Rows without one are dropped."""
    counts = deduplicate_keep_last(
        _filter_non_null(snapshots, BIKE_COUNT_COLUMN),
        _SNAPSHOT_KEY,
        [BIKE_COUNT_COLUMN],
    )
    matched = asof_join_backward(
        rows, counts, ["station_id"], F.col("time"), "last", MAX_STALENESS
    )
    return (
        matched.filter(F.col("last").isNotNull())
        .withColumn("last_value", F.col("last")[BIKE_COUNT_COLUMN])
        .drop("last")
    )


def with_racks(rows: DataFrame, snapshots: DataFrame, times: TimeSpan) -> DataFrame:
    """Add ``racks``, the number last reported up to ``time``, however long ago; null if there is none.

    ``times`` must cover every ``time``. Of all history before it, one report per station is enough.
    """
    reports = _filter_non_null(snapshots, "rack_tot_cnt").select(
        "id", *_SNAPSHOT_KEY, "rack_tot_cnt"
    )
    opening = get_latest_per_station(
        reports.filter(TimeSpan(datetime.min, times.start).contains("date")),
        ["rack_tot_cnt"],
    )
    racks = deduplicate_keep_last(
        reports.filter(times.contains("date")).unionByName(opening),
        _SNAPSHOT_KEY,
        ["rack_tot_cnt"],
    )
    matched = asof_join_backward(rows, racks, ["station_id"], F.col("time"), "last")
    return matched.withColumn("racks", F.col("last.rack_tot_cnt")).drop("last")


def explode_due_periods(forecasts: DataFrame) -> DataFrame:
    """Repeat each forecast, which is due from ``start`` to ``end``, for every poll ``period`` in which it may be."""
    start, end = _due_window()
    return explode_periods(
        forecasts.withColumns({"start": start, "end": end}),
        "end",
        _MAX_DUE_DURATION,
        POLL_INTERVAL,
    )


def hourly_error_sums(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sum the errors of forecasts against all counts recorded while they were due.

    Gives ``ERROR_SUMS`` per horizon and hour of the count.
    """
    filed = explode_due_periods(get_issued_forecasts(forecasts))
    counts = collapse_duplicates(
        _filter_non_null(snapshots, BIKE_COUNT_COLUMN).select(
            *_SNAPSHOT_KEY, BIKE_COUNT_COLUMN
        )
    )
    dated = with_period_start(
        counts.withColumnRenamed("copies", "readings"), "date", POLL_INTERVAL
    )
    # Both sides grow with the stations, and compress so well that their file sizes invite a broadcast.
    nearby = filed.join(dated.hint("merge"), ["station_id", "period"])
    pairs = with_period_start(
        nearby.filter(F.col("date").between(F.col("start"), F.col("end"))),
        "date",
        HOUR,
        "hour_start",
    )
    scores = ErrorMetrics(
        "result", BIKE_COUNT_COLUMN, F.col("copies") * F.col("readings")
    )
    return pairs.groupBy("horizon", "hour_start").agg(*scores.sums())


def _filter_non_null(snapshots: DataFrame, column: str) -> DataFrame:
    return filter_valid_snapshots(snapshots).filter(F.col(column).isNotNull())


def _due_window() -> tuple[Column, Column]:
    """When a log row becomes due and until when it stays so; null for an unknown horizon."""

    def after(wait: Callable[[Horizon], timedelta]) -> Column:
        waits = [
            F.when(F.col("horizon") == horizon.name, F.lit(wait(horizon)))
            for horizon in HORIZONS
        ]
        return F.col("time") + F.coalesce(*waits)

    return after(lambda horizon: horizon.due_from), after(
        lambda horizon: horizon.due_until
    )
