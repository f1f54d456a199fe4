"""Model diagnostics: holdout predictions, training curves, feature importance and backtests."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, time
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.horizons import (
    DEFAULT_CLOCK,
    HORIZON_30_MIN,
    HORIZON_2_HOURS,
    Horizon,
    PollRounding,
)
from stationcast.operators.backtest import (
    find_backtest_clocks,
    score_backtest,
    target_minute,
)
from stationcast.operators.forecasting import (
    DEFAULT_RECIPE,
    FittedHorizon,
    Recipe,
    TooFewSlots,
    apply_saved,
)
from stationcast.operators.hourly_model import build_hourly_examples, train_and_predict
from stationcast.operators.matrix import build_matrix, feature_names
from stationcast.plans.features import load_sample
from stationcast.plans.forecast import training_set
from stationcast.schemas import DOUBLE, LONG, TIME, columns
from stationcast.session import checkpoint_dataframe, map_in_parallel, create_empty_df
from stationcast.sources.table import make_run_key
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "holdout_predictions",
    "early_stopping_curve",
    "forecast_from_saved_model",
    "top_features",
    "forecast_backtest",
    "forecast_with_weather",
]

_log = logging.getLogger(__name__)

_BACKTEST_SCHEMA = columns(
    time=TIME,
    stations=LONG,
    actual_stddev=DOUBLE,
    last_value_rmse=DOUBLE,
    model_rmse=DOUBLE,
)
_DEFAULT_TIME_OF_DAY = DEFAULT_CLOCK.time()


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_30_MIN,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Return predictions for every training and holdout station, to inspect the errors behind a run's metrics."""
    return _fit_horizon(
        Warehouse(spark, data_dir, location), as_of, horizon, recipe
    ).predictions()


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_2_HOURS,
    recipe: Recipe = DEFAULT_RECIPE,
    folder: str | None = None,
) -> DataFrame:
    """Return the training and holdout RMSE of each boosting round, and save the model from the best round.

    The model and its scaler are saved to ``folder``, by default a new directory under ``models`` in the warehouse.
    Use ``forecast_from_saved_model`` to apply them at any later as-of time.
    """
    warehouse = Warehouse(spark, data_dir, location)
    fitted = _fit_horizon(warehouse, as_of, horizon, recipe)
    fitted.save(
        folder
        or f"{warehouse.location}/models/{make_run_key(horizon.name, as_of)}-{uuid.uuid4().hex}"
    )
    model = fitted.model
    curve = {
        "round": pa.array(range(1, len(model.rounds) + 1), pa.int32()),
        "train_rmse": [metrics.train_rmse for metrics in model.rounds],
        "test_rmse": [metrics.test_rmse for metrics in model.rounds],
    }
    return spark.createDataFrame(pa.table(curve)).withColumn(
        "is_best", F.col("round") == model.best_round
    )


def forecast_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    folder: str,
    as_of: datetime = DEFAULT_CLOCK,
    phase: PollRounding = PollRounding.FLOOR,
) -> DataFrame:
    """Forecast with the model that ``early_stopping_curve`` saved in ``folder``, without training or logging."""
    warehouse = Warehouse(spark, data_dir, location)
    return apply_saved(
        folder,
        build_matrix(
            load_sample(warehouse, as_of, phase=phase), warehouse.stations.read()
        ),
        as_of,
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_30_MIN,
    recipe: Recipe = DEFAULT_RECIPE,
    rows: int = 15,
) -> DataFrame:
    """Rank the features of a horizon's model by split count; ``lag_k`` is the bike count k slots earlier."""
    model = _fit_horizon(
        Warehouse(spark, data_dir, location), as_of, horizon, recipe
    ).model
    names = feature_names(model.width)
    split_counts = {
        names[index]: count for index, count in model.split_counts().items()
    }
    top_names = sorted(split_counts, key=lambda name: (-split_counts[name], name))[
        :rows
    ]
    ranking = {
        "rank": pa.array(range(1, len(top_names) + 1), pa.int32()),
        "feature": pa.array(top_names, pa.string()),
        "splits": pa.array([split_counts[name] for name in top_names], pa.int64()),
    }
    return spark.createDataFrame(pa.table(ranking))


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    daily_at: time = _DEFAULT_TIME_OF_DAY,
    horizon: Horizon = HORIZON_30_MIN,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Backtest a forecast at the same time on every past day, and score it against the actuals.

    A separate model is trained for each day with a full lookback window, using no data after its as-of time. The
    error of a last-value baseline is included for comparison. Days with fewer than two slots of history are
    skipped, whereas an empty training or test set raises an error.
    """
    warehouse = Warehouse(spark, data_dir, location)

    def backtest_day(as_of: datetime) -> DataFrame:
        try:
            fitted = _fit_horizon(warehouse, as_of, horizon, recipe)
        except TooFewSlots as exc:
            _log.warning("Skipping a day of the backtest: %s", exc)
            return create_empty_df(spark, _BACKTEST_SCHEMA)
        return checkpoint_dataframe(
            score_backtest(
                fitted, warehouse.snapshots.read(target_minute(as_of, horizon))
            )
        )

    as_of_times = find_backtest_clocks(warehouse.snapshots.read(), daily_at, horizon)
    return reduce(
        DataFrame.unionByName,
        map_in_parallel(spark, backtest_day, as_of_times),
        create_empty_df(spark, _BACKTEST_SCHEMA),
    )


def forecast_with_weather(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Train a one-hour-ahead model on all station-hours, adding weather features that the regular models omit.

    The model is trained on the days before the ``as_of`` date. Returns its predictions for all later hours,
    along with the actual count and the last known count.
    """
    warehouse = Warehouse(spark, data_dir, location)
    examples_df = build_hourly_examples(
        warehouse.snapshots.read(), warehouse.stations.read(), warehouse.weather.read()
    )
    return train_and_predict(
        examples_df,
        datetime.combine(as_of.date(), time()),
        recipe.split,
        recipe.boosting,
    )


def _fit_horizon(
    warehouse: Warehouse, as_of: datetime, horizon: Horizon, recipe: Recipe
) -> FittedHorizon:
    return training_set(warehouse, as_of, [horizon], recipe).fit(horizon)
