"""Min-max scaling of feature arrays, fitted per horizon on the training stations.

Unlike MLlib's ``MinMaxScaler``, which maps every value of a constant feature to 0.5, this only shifts such features.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ScalingMode(Enum):
    """Selects the fitted range used to scale features at inference time.

    ``PER_FEATURE`` uses each position's own range, as in training. ``LAST_FEATURE`` applies the range of the most
    recent lag to every feature; it exists to reproduce the output of deployments that share a single scaler.
    """

    PER_FEATURE = "per_feature"
    LAST_FEATURE = "last_feature"


def fit_ranges(examples: DataFrame) -> DataFrame:
    """Compute ``min_value`` and ``max_value`` per horizon and 1-based feature ``position`` on the training set."""
    feature_values = examples.filter(~F.col("is_test")).select(
        "horizon", F.posexplode("features").alias("index", "value")
    )
    return feature_values.groupBy(
        "horizon", (F.col("index") + 1).alias("position")
    ).agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def attach_ranges(examples: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each example's fitted ranges as the array column ``ranges``, dropping horizons that have none."""
    min_value = F.col("min_value").cast("double")
    width = F.when(
        F.col("max_value") > min_value, F.col("max_value") - min_value
    ).otherwise(1.0)
    range_structs = F.collect_list(
        F.struct("position", min_value.alias("low"), width.alias("width"))
    )
    ranges_by_horizon = ranges.groupBy("horizon").agg(
        F.sort_array(range_structs).alias("ranges")
    )
    return examples.join(F.broadcast(ranges_by_horizon), "horizon")


def scaled(features: str, scaling: ScalingMode = ScalingMode.PER_FEATURE) -> Column:
    """Scale the array column ``features`` by the attached ranges. Values are not clipped to [0, 1]."""

    def scale(value: Column, feature_range: Column) -> Column:
        return (value - feature_range["low"]) / feature_range["width"]

    if scaling is ScalingMode.LAST_FEATURE:
        return F.transform(
            features, lambda value: scale(value, F.element_at("ranges", -1))
        )
    return F.zip_with(features, "ranges", scale)
