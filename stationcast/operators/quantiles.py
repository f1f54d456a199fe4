"""Exact weighted quantiles of integer values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_integer_quantiles(
    df: DataFrame, key: str, value: Column, weight: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return per ``key`` the ``total`` weight and, as ``p<percent>``, the smallest value whose cumulative weight reaches that share.

    Bike counts and their errors have low cardinality, so their histogram is smaller than a quantile sketch,
    allows map-side aggregation just as well, supports weights and is exact.
    """
    histogram = df.groupBy(key, value.alias("value")).agg(F.sum(weight).alias("weight"))
    key_window = Window.partitionBy(key).orderBy("value")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("weight").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("weight").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    quantiles = [
        F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("value"))
        ).alias(f"p{percent}")
        for percent in percentiles
    ]
    return cumulative.groupBy(key, "total").agg(*quantiles)
