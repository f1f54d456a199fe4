"""A one-hour-ahead forecast model trained on every station-hour, with weather features."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import timestamp_ntz_literal, period_index
from stationcast.functions.weather import encode_condition
from stationcast.operators.as_of import asof_join_backward
from stationcast.operators.boosting import Boosting, fit_boosted_trees, lay_out
from stationcast.operators.forecasting import NotEnoughData
from stationcast.operators.readings import (
    get_minute_counts,
    deduplicate_weather,
    with_slot,
)
from stationcast.operators.split import TrainTestSplit
from stationcast.schemas import STATIC_FEATURES
from stationcast.session import checkpoint_dataframe

# Lag features besides the last value, in hours before the target. They capture the recent trend and yesterday's.
_LAG_HOURS = (2, 3, 4, 23, 24, 25)


def build_hourly_examples(
    snapshots: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one example per station and full hour (``target_time``) with a count at both that hour and the previous one.

    ``features`` holds only what was known at the previous hour. Missing lags are imputed as "no change", and
    missing static or weather features as 0.
    """
    hourly_snapshots = snapshots.filter(F.minute("date") == 0)
    counts = get_minute_counts(hourly_snapshots, stations).withColumn(
        "hour", period_index(F.col("slot"), 60)
    )
    # Each station has at most one row per hour here, regardless of how often it reports.
    station_window = Window.partitionBy("station_id").orderBy("hour")

    def count_at(offset_hours: int) -> Column:
        return F.max("bikes").over(
            station_window.rangeBetween(offset_hours, offset_hours)
        )

    lagged = counts.withColumns(
        {"label": count_at(1), **{f"lag_{k}": count_at(1 - k) for k in _LAG_HOURS}}
    )
    slots = with_slot(hourly_snapshots).select("slot").distinct()
    weather_by_slot = asof_join_backward(
        slots, deduplicate_weather(weather), [], F.col("slot"), "sky"
    )
    labeled = (
        lagged.filter(F.col("label").isNotNull())
        .join(stations.select("station_id", *STATIC_FEATURES), "station_id")
        .join(weather_by_slot, "slot")
        .withColumns(
            {
                "target_time": F.col("slot") + timedelta(hours=1),
                "last_value": F.col("bikes"),
            }
        )
    )

    last_value = F.col("last_value").cast("double")
    latest_weather = F.col("sky")
    features = [
        *map(F.col, STATIC_FEATURES),
        last_value,
        *(F.col(f"lag_{k}") - last_value for k in _LAG_HOURS),
        F.col("lag_24").cast("double") - F.col("lag_25"),
        F.hour("target_time"),
        encode_condition(latest_weather["main"]),
        latest_weather["temp"],
        latest_weather["wind_speed"],
    ]
    feature_vector = F.array(
        *(_finite_or_zero(feature.cast("double")) for feature in features)
    )
    return labeled.select(
        "station_id",
        "target_time",
        "label",
        "last_value",
        feature_vector.alias("features"),
    )


def train_and_predict(
    examples: DataFrame, cutoff: datetime, split: TrainTestSplit, boosting: Boosting
) -> DataFrame:
    """Train on the examples before ``cutoff`` and return the rest with a ``prediction`` column.

    Boosting starts from the last value, so the trees learn the change. Some of the earlier examples are held
    out for early stopping.
    """
    examples = checkpoint_dataframe(examples)
    is_before_cutoff = F.col("target_time") < timestamp_ntz_literal(cutoff)
    keyed = examples.filter(is_before_cutoff).select(
        F.concat_ws("@", "station_id", "target_time").alias("key"),
        "features",
        (F.col("label").cast("double") - F.col("last_value")).alias("label"),
    )
    training = split.mark(keyed, "key")
    rows, held_out = training.agg(F.count("*"), F.count_if("is_test")).first()
    if held_out in (0, rows):
        raise NotEnoughData(
            f"Of {rows} examples before {cutoff}, {held_out} are held out, but both kinds are needed."
        )

    model = fit_boosted_trees(lay_out(training, ["key"], rows - held_out), boosting)
    predictions = model.predict(examples.filter(~is_before_cutoff), name="change")
    return predictions.withColumn(
        "prediction", F.col("last_value") + F.col("change")
    ).drop("features", "change")


def _finite_or_zero(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)
