"""Lag matrices: one row per horizon and station, with its static features and its count history.

The history is an array, not one column per slot, so the schema does not depend on the data. Its length is at
most the horizon's lookback divided by its step, plus one: 193 for the longest. Broadcast tables here have at most
one row per horizon and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import slot_label
from stationcast.operators.histories import collect_histories
from stationcast.schemas import BIKE_COUNT_COLUMN, STATIC_FEATURES


def build_slot_axes(sample: DataFrame) -> DataFrame:
    """Return each horizon's ``slots`` in which any station reported, oldest first, and its ``total`` row count."""
    by_horizon = sample.groupBy("horizon", "slot").count().groupBy("horizon")
    return by_horizon.agg(
        F.sort_array(F.collect_list("slot")).alias("slots"),
        F.sum("count").alias("total"),
    )


def pivot_history(sample: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``statics`` and ``counts`` of each catalogued station in a horizon's sample, null where missing.

    ``counts`` is aligned with the horizon's slot axis and uses the first snapshot of each slot.
    """
    length = F.size("slots").alias("length")
    slot_positions = F.posexplode("slots").alias("position", "slot")
    axes = build_slot_axes(sample).select("horizon", "total", length, slot_positions)
    histories = collect_histories(sample.join(F.broadcast(axes), ["horizon", "slot"]))
    joined = histories.join(
        stations.select("station_id", F.array(*STATIC_FEATURES).alias("statics")),
        "station_id",
    )
    return joined.select("horizon", "station_id", "statics", "counts")


def fill_missing(matrix: DataFrame) -> DataFrame:
    """Fill missing static features and counts with 0."""
    return matrix.withColumns(
        {name: F.transform(name, _coalesce_zero) for name in ("statics", "counts")}
    )


def build_matrix(sample: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the lag matrices of a sample, with missing values filled with 0."""
    return fill_missing(pivot_history(sample, stations))


def build_examples(matrix: DataFrame) -> DataFrame:
    """Split each history into a training example and the features used for scoring.

    The latest count is the ``label`` and the rest are ``features``. ``scoring_features`` is the same window
    one step later, so a model that predicts the label from the former predicts the next count from the latter.
    """
    num_lags = F.size("counts") - 1
    return matrix.select(
        "horizon",
        "station_id",
        F.concat("statics", F.slice("counts", 1, num_lags)).alias("features"),
        F.element_at("counts", -1).alias("label"),
        F.concat("statics", F.slice("counts", 2, num_lags)).alias("scoring_features"),
    )


def feature_names(num_features: int) -> list[str]:
    """Return the feature names: the static features, then ``lag_k`` for the count k slots before the label."""
    return [
        *STATIC_FEATURES,
        *(f"lag_{k}" for k in range(num_features - len(STATIC_FEATURES), 0, -1)),
    ]


def sampled_stations(sample: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``horizon`` and ``station_id`` of every matrix row, without building the matrix."""
    sampled = sample.select("horizon", "station_id").distinct()
    return sampled.join(stations.select("station_id"), "station_id").select(
        "horizon", "station_id"
    )


def get_latest_counts(sample: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the last count of every matrix row as ``newest``, null if missing, without building the matrix."""
    latest_slots = sample.groupBy("horizon").agg(F.max("slot").alias("newest_slot"))
    id_if_latest = F.when(F.col("slot") == F.col("newest_slot"), F.col("id"))
    by_station = sample.join(F.broadcast(latest_slots), "horizon").groupBy(
        "horizon", "station_id"
    )
    counts = by_station.agg(F.min_by(BIKE_COUNT_COLUMN, id_if_latest).alias("newest"))
    return counts.join(stations.select("station_id"), "station_id")


def count_missing(matrix: DataFrame, axes: DataFrame) -> DataFrame:
    """Count the ``stations`` and ``missing`` values in every column of each unfilled matrix."""
    cells = matrix.select(
        "horizon", F.posexplode(F.concat("statics", "counts")).alias("index", "value")
    )
    totals = cells.groupBy("horizon", "index").agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )
    named_totals = totals.join(F.broadcast(_get_column_names(axes)), "horizon")
    return named_totals.select(
        "horizon", F.get("names", "index").alias("column_name"), "stations", "missing"
    )


def pivot_matrix(matrix: DataFrame, axes: DataFrame) -> DataFrame:
    """Pivot the matrix of a single horizon to wide format, with one column per static feature and per slot."""
    axis = _get_column_names(axes).first()
    column_names = axis["names"] if axis else STATIC_FEATURES
    df = matrix.select("station_id", F.concat("statics", "counts").alias("cells"))
    return df.selectExpr(
        "station_id",
        *(f"cells[{index}] AS `{name}`" for index, name in enumerate(column_names)),
    )


def _get_column_names(axes: DataFrame) -> DataFrame:
    return axes.select(
        "horizon",
        F.concat(F.lit(list(STATIC_FEATURES)), F.transform("slots", slot_label)).alias(
            "names"
        ),
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
