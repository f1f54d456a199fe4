"""Jobs that expose each feature engineering step, from snapshots to model input, as a DataFrame.

These jobs use the same operators as the forecasts, so they reproduce the exact model input at ``as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.clock import seconds_between, slot_label
from stationcast.horizons import (
    DEFAULT_CLOCK,
    HORIZONS,
    HORIZON_1_HOUR,
    HORIZON_30_MIN,
    HORIZON_2_HOURS,
    Horizon,
    PollRounding,
)
from stationcast.operators import matrix
from stationcast.operators.sampling import (
    get_lookback_span,
    sample_history,
    compute_sample_sizes,
)
from stationcast.operators.scaling import ScalingMode, attach_ranges, fit_ranges, scaled
from stationcast.operators.spans import compute_time_span
from stationcast.operators.split import DEFAULT_SPLIT, TrainTestSplit, summarize_split
from stationcast.session import checkpoint_dataframe
from stationcast.sources.warehouse import Warehouse

__all__ = [
    "horizon_samples",
    "sample_sizes_by_launch",
    "slot_axis",
    "lag_matrix",
    "lag_matrix_wide",
    "null_profile",
    "training_examples",
    "label_distribution",
    "train_test_split",
    "split_summary",
    "training_preview",
    "minmax_fit",
    "minmax_transform",
    "scale_for_scoring",
]


def horizon_samples(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    phase: PollRounding = PollRounding.FLOOR,
) -> DataFrame:
    """Sample the snapshots at half-hourly, hourly and two-hourly intervals for the three forecast horizons."""
    return load_sample(Warehouse(spark, data_dir, location), as_of, phase=phase).drop(
        "slot"
    )


def sample_sizes_by_launch(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    phase: PollRounding = PollRounding.NEAREST,
) -> DataFrame:
    """Compute the sample size per job launch and horizon, to identify launches with an empty sample."""
    warehouse = Warehouse(spark, data_dir, location)
    launches = warehouse.landed("job_launches")
    span = compute_time_span(launches, "launched_at").moved(
        start_by=-max(horizon.lookback for horizon in HORIZONS)
    )
    return compute_sample_sizes(launches, warehouse.snapshots.read(span), phase)


def slot_axis(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """List each horizon's observed slots in order. A longer step indicates an outage, which makes lags uneven."""
    sample = load_sample(Warehouse(spark, data_dir, location), as_of)
    slots = sample.groupBy("horizon", "slot").agg(
        F.count_distinct("station_id").alias("stations")
    )
    # The lookback limits each window partition to 193 slots.
    slot = F.col("slot")
    window = Window.partitionBy("horizon").orderBy("slot")
    return slots.select(
        "horizon",
        F.row_number().over(window).alias("position"),
        slot,
        slot_label(slot).alias("slot_label"),
        "stations",
        (seconds_between(F.lag(slot).over(window), slot) / 60)
        .cast("int")
        .alias("step_minutes"),
    )


def lag_matrix(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Build each horizon's lag matrix: static features and per-slot counts by station, with nulls filled with 0."""
    return _load_matrix(Warehouse(spark, data_dir, location), as_of, HORIZONS)


def lag_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_30_MIN,
) -> DataFrame:
    """Pivot a horizon's lag matrix to one column per static feature and slot, for tools that cannot read arrays."""
    warehouse = Warehouse(spark, data_dir, location)
    sample = load_sample(warehouse, as_of, [horizon])
    return matrix.pivot_matrix(
        matrix.build_matrix(sample, warehouse.stations.read()),
        matrix.build_slot_axes(sample),
    )


def null_profile(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Count the missing values in each lag matrix column. These are imputed as 0 in the model input."""
    warehouse = Warehouse(spark, data_dir, location)
    sample = load_sample(warehouse, as_of)
    return matrix.count_missing(
        matrix.pivot_history(sample, warehouse.stations.read()),
        matrix.build_slot_axes(sample),
    )


def training_examples(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Split each station's history into training features, a label, and the shifted features used for scoring."""
    return matrix.build_examples(
        _load_matrix(Warehouse(spark, data_dir, location), as_of, HORIZONS)
    )


def label_distribution(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Count the stations per horizon and label, and how many of the zero labels were imputed."""
    warehouse = Warehouse(spark, data_dir, location)
    labels = matrix.get_latest_counts(
        load_sample(warehouse, as_of), warehouse.stations.read()
    )
    return labels.groupBy("horizon", F.coalesce("newest", F.lit(0)).alias("label")).agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("newest").isNull()).alias("filled"),
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    split: TrainTestSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Flag the test set stations of each horizon. ``split`` sets the seed and the test fraction."""
    warehouse = Warehouse(spark, data_dir, location)
    return split.mark(
        matrix.sampled_stations(
            load_sample(warehouse, as_of), warehouse.stations.read()
        )
    )


def split_summary(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    split: TrainTestSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report the size and share of each horizon's training and test set."""
    return summarize_split(
        train_test_split(spark, data_dir, location, as_of=as_of, split=split)
    )


def training_preview(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_2_HOURS,
    split: TrainTestSplit = DEFAULT_SPLIT,
    rows: int = 5,
) -> DataFrame:
    """Return the first ``rows`` training examples of a horizon, ordered by station id."""
    examples = _load_examples(
        Warehouse(spark, data_dir, location), as_of, [horizon], split
    )
    return (
        examples.filter(~F.col("is_test"))
        .select("station_id", "features", "label")
        .orderBy("station_id")
        .limit(rows)
    )


def minmax_fit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    split: TrainTestSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Compute each feature's min and max on the training set only, to avoid leakage from the test set."""
    return fit_ranges(
        _load_examples(Warehouse(spark, data_dir, location), as_of, HORIZONS, split)
    )


def minmax_transform(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_30_MIN,
    split: TrainTestSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Min-max scale a horizon's training and test features using the ranges fitted on the training set."""
    examples = _load_examples_with_ranges(
        Warehouse(spark, data_dir, location), as_of, horizon, split
    )
    return examples.select(
        "station_id", "is_test", scaled("features").alias("scaled"), "label"
    )


def scale_for_scoring(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    *,
    as_of: datetime = DEFAULT_CLOCK,
    horizon: Horizon = HORIZON_1_HOUR,
    split: TrainTestSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Scale a horizon's scoring features, returning one column per ``ScalingMode``."""
    examples = _load_examples_with_ranges(
        Warehouse(spark, data_dir, location), as_of, horizon, split
    )
    return examples.select(
        "station_id",
        *(scaled("scoring_features", mode).alias(mode.value) for mode in ScalingMode),
    )


def load_sample(
    warehouse: Warehouse,
    as_of: datetime,
    horizons: Sequence[Horizon] = HORIZONS,
    phase: PollRounding = PollRounding.FLOOR,
) -> DataFrame:
    """Sample the stored snapshots, reading only the days within the lookback window."""
    return sample_history(
        warehouse.snapshots.read(get_lookback_span(as_of, horizons)),
        as_of,
        horizons,
        phase,
    )


def _load_matrix(
    warehouse: Warehouse, as_of: datetime, horizons: Sequence[Horizon]
) -> DataFrame:
    return matrix.build_matrix(
        load_sample(warehouse, as_of, horizons), warehouse.stations.read()
    )


def _load_examples(
    warehouse: Warehouse,
    as_of: datetime,
    horizons: Sequence[Horizon],
    split: TrainTestSplit,
) -> DataFrame:
    return split.mark(matrix.build_examples(_load_matrix(warehouse, as_of, horizons)))


def _load_examples_with_ranges(
    warehouse: Warehouse, as_of: datetime, horizon: Horizon, split: TrainTestSplit
) -> DataFrame:
    examples = split.mark(
        matrix.build_examples(
            checkpoint_dataframe(_load_matrix(warehouse, as_of, [horizon]))
        )
    )
    return attach_ranges(examples, fit_ranges(examples))
