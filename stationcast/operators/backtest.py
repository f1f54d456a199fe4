"""Backtesting: score forecasts replayed at past as-of times."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.scores import ErrorMetrics
from stationcast.horizons import POLL_MINUTES, Horizon
from stationcast.operators.forecasting import FittedHorizon
from stationcast.operators.readings import get_first_per_minute
from stationcast.operators.spans import TimeSpan
from stationcast.schemas import BIKE_COUNT_COLUMN


def target_minute(as_of: datetime, horizon: Horizon) -> TimeSpan:
    """Return the minute predicted by a forecast issued at ``as_of``: one step after the latest poll."""
    latest_poll = as_of.replace(
        minute=as_of.minute - as_of.minute % POLL_MINUTES, second=0, microsecond=0
    )
    start = latest_poll + timedelta(minutes=horizon.step_minutes)
    return TimeSpan(start, start + timedelta(minutes=1) - timedelta.resolution)


def find_backtest_clocks(
    snapshots: DataFrame, time_of_day: time, horizon: Horizon
) -> list[datetime]:
    """Return the daily as-of times that have a full lookback window and a snapshot in their target minute."""
    reference_time = datetime.combine(date.min, time_of_day)
    target = target_minute(reference_time, horizon).start
    in_target_minute = (F.minute("date") == target.minute) & (
        F.hour("date") == target.hour
    )
    by_day = snapshots.filter(F.col("date").isNotNull()).groupBy(
        F.to_date("date").alias("day")
    )
    days = by_day.agg(
        F.min("date").alias("earliest"), F.bool_or(in_target_minute).alias("has_target")
    ).collect()
    if not days:
        return []
    min_as_of = min(day.earliest for day in days) + horizon.lookback
    as_of_times = (
        datetime.combine(day.day, target.time()) - (target - reference_time)
        for day in days
        if day.has_target
    )
    return sorted(as_of for as_of in as_of_times if as_of >= min_as_of)


def score_backtest(fitted: FittedHorizon, snapshots: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and the last-value baseline, or no rows if no station can be scored."""
    target_snapshots = snapshots.filter(
        target_minute(fitted.as_of, fitted.horizon).contains("date")
    )
    actuals = (
        get_first_per_minute(target_snapshots)
        .select("station_id", F.col(BIKE_COUNT_COLUMN).alias("actual"))
        .dropna()
    )
    last_values = fitted.examples.select(
        "station_id", F.col("label").alias("last_value")
    )
    scored = (
        fitted.forecasts().join(last_values, "station_id").join(actuals, "station_id")
    )
    return scored.groupBy("time").agg(
        F.count("*").alias("stations"),
        F.stddev_pop("actual").alias("actual_stddev"),
        ErrorMetrics("last_value", "actual").rmse().alias("last_value_rmse"),
        ErrorMetrics("result", "actual").rmse().alias("model_rmse"),
    )
