"""Accuracy evaluation of logged forecasts.

Each forecast is matched to the first count its station recorded within the forecast's due window. The error is the
forecast minus that actual count. Duplicate log rows are each counted, and unmatched forecasts are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.scores import ErrorMetrics, pooled_error_metrics
from stationcast.horizons import (
    MIN_DUE_OFFSET,
    MAX_STALENESS,
    MAX_DUE_OFFSET,
    WEATHER_VALIDITY,
)
from stationcast.operators.accuracy import (
    get_issued_forecasts,
    with_actuals,
    with_last_values,
    with_racks,
)
from stationcast.operators.as_of import asof_join_backward
from stationcast.operators.quantiles import compute_integer_quantiles
from stationcast.operators.readings import deduplicate_weather
from stationcast.operators.spans import compute_time_span
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "forecast_accuracy",
    "forecast_skill",
    "worst_forecast_stations",
    "forecast_error_by_weather",
    "approx_error_quantiles",
    "forecast_range_audit",
]


def forecast_accuracy(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute error metrics against the actual counts for each logged run and horizon."""
    pairs = _load_forecast_actual_pairs(Warehouse(spark, data_dir, location))
    metrics = _build_scores()
    return pairs.groupBy("horizon", "time").agg(
        metrics.count().alias("pairs"),
        metrics.bias().alias("bias"),
        metrics.mae().alias("mae"),
        metrics.mse().alias("mse"),
        metrics.rmse().alias("rmse"),
        metrics.r2().alias("r2"),
    )


def forecast_skill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compare the forecasts with a last-value (persistence) baseline, by horizon and issue hour.

    ``wins`` counts the forecasts with a strictly lower absolute error than the baseline.
    """
    warehouse = Warehouse(spark, data_dir, location)
    forecast_log = warehouse.forecasts.read()
    snapshots = warehouse.snapshots.read(
        compute_time_span(forecast_log, "time").moved(-MAX_STALENESS, MAX_DUE_OFFSET)
    )
    pairs = with_last_values(with_actuals(forecast_log, snapshots), snapshots)
    actual = F.col("actual").cast("long")
    beats_baseline = F.abs(F.col("result") - actual) < F.abs(
        F.col("last_value") - actual
    )
    return pairs.groupBy("horizon", F.hour("time").alias("issue_hour")).agg(
        _build_scores().count().alias("pairs"),
        _build_scores().rmse().alias("model_rmse"),
        _build_scores("last_value").rmse().alias("last_value_rmse"),
        F.sum(F.when(beats_baseline, F.col("copies")).otherwise(0)).alias("wins"),
    )


def worst_forecast_stations(
    spark: SparkSession, data_dir: str, location: str | None = None, *, rows: int = 20
) -> DataFrame:
    """Rank the catalogued stations with the largest mean absolute error at each horizon."""
    warehouse = Warehouse(spark, data_dir, location)
    metrics = _build_scores()
    by_station = _load_forecast_actual_pairs(warehouse).groupBy("horizon", "station_id")
    errors = by_station.agg(
        metrics.count().alias("pairs"),
        metrics.mae().alias("mae"),
        metrics.bias().alias("bias"),
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("horizon").orderBy(F.desc("mae"), "station_id")
    )
    ranked_df = (
        errors.join(warehouse.stations.read(), "station_id")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rows)
    )
    return ranked_df.select(
        "horizon", "rank", "station_id", "station_name", "pairs", "mae", "bias"
    )


def forecast_error_by_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Break down the errors by the weather at the time of the actual count, which is not a model feature."""
    warehouse = Warehouse(spark, data_dir, location)
    # All stations share the same weather, so pre-aggregate across stations before the join.
    error_sums = (
        _load_forecast_actual_pairs(warehouse)
        .groupBy("horizon", "actual_date")
        .agg(*_build_scores().sums())
    )
    weather = deduplicate_weather(warehouse.weather.read()).select("date", "main")
    joined_df = asof_join_backward(
        error_sums, weather, [], F.col("actual_date"), "sky", WEATHER_VALIDITY
    )
    by_condition = joined_df.groupBy(
        "horizon", F.coalesce("sky.main", F.lit("unknown")).alias("condition")
    )
    return by_condition.agg(*pooled_error_metrics()).select(
        "horizon", "condition", "pairs", "bias", "mae", "rmse"
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of the absolute error for each horizon."""
    abs_error = F.abs(F.col("result").cast("long") - F.col("actual"))
    pairs = _load_forecast_actual_pairs(Warehouse(spark, data_dir, location))
    return compute_integer_quantiles(
        pairs, "horizon", abs_error, F.col("copies"), (50, 90, 99)
    ).withColumnRenamed("total", "pairs")


def forecast_range_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count forecasts below zero or above the station's rack count at issue time, since forecasts are not clamped."""
    warehouse = Warehouse(spark, data_dir, location)
    forecast_log = warehouse.forecasts.read()
    forecasts = with_racks(
        get_issued_forecasts(forecast_log),
        warehouse.snapshots.read(),
        compute_time_span(forecast_log, "time"),
    )
    prediction = F.col("result")
    racks = F.col("racks")
    conditions = {
        "forecasts": F.lit(True),
        "below_zero": prediction < 0,
        "above_racks": prediction > racks,
        "racks_unknown": racks.isNull(),
    }
    count_exprs = [
        F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return forecasts.groupBy("station_id", "horizon").agg(*count_exprs)


def _load_forecast_actual_pairs(warehouse: Warehouse) -> DataFrame:
    forecast_log = warehouse.forecasts.read()
    return with_actuals(
        forecast_log,
        warehouse.snapshots.read(
            compute_time_span(forecast_log, "time").moved(
                MIN_DUE_OFFSET, MAX_DUE_OFFSET
            )
        ),
    )


def _build_scores(prediction_col: str = "result") -> ErrorMetrics:
    return ErrorMetrics(prediction_col, "actual", F.col("copies"))
