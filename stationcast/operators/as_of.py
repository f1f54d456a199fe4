"""As-of joins: match each row with the nearest preceding or following event.

Both inputs are unioned, partitioned by key and hour, and scanned in a single sorted pass. This avoids
materializing candidate pairs and spreads a hot key across hourly partitions.

``events`` must be unique by key and ``date``, with no nulls in those columns. Rows with a null ``as_of`` are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.periods import HOUR, with_period_start, explode_periods


def asof_join_backward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    output_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the latest event at or before ``as_of`` and within ``tolerance`` as the struct ``output_col``, or null.

    Without ``tolerance``, events of any age can match.
    """
    left = _prepare_left(df, as_of)
    right = _prepare_right(events, keys, output_col)
    time = F.col("_at")
    if tolerance is None:
        right = with_period_start(right, time, HOUR, "_hour")
        right = right.unionByName(_carry_forward_events(left, right, keys, output_col))
        return _match_last_event(left, right, [*keys, "_hour"], time, output_col).drop(
            "_at", "_hour"
        )
    matched = _match_last_event(
        left,
        explode_periods(right, time + tolerance, tolerance, HOUR, "_hour"),
        [*keys, "_hour"],
        time,
        output_col,
    )
    return matched.withColumn(
        output_col,
        F.when(F.col(output_col)["date"] >= time - tolerance, F.col(output_col)),
    ).drop("_at", "_hour")


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    until: Column,
    output_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the earliest event between ``as_of`` and ``until`` as the struct ``output_col``, dropping unmatched rows.

    ``until`` must be at most ``tolerance`` after ``as_of``.
    """
    time = F.col("_at")
    right = explode_periods(
        _prepare_right(events, keys, output_col), time, tolerance, HOUR, "_hour"
    )
    matched = _match_last_event(
        _prepare_left(df, as_of), right, [*keys, "_hour"], time.desc(), output_col
    )
    return matched.filter(F.col(output_col)["date"] <= until).drop("_at", "_hour")


def _prepare_left(df: DataFrame, as_of: Column) -> DataFrame:
    return with_period_start(df.withColumn("_at", as_of), "_at", HOUR, "_hour")


def _prepare_right(
    events: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return events.select(
        *keys,
        F.col("date").alias("_at"),
        F.struct(*events.drop(*keys).columns).alias(output_col),
    )


def _match_last_event(
    left: DataFrame,
    right: DataFrame,
    partition_cols: Sequence[str],
    order_by: Column,
    output_col: str,
) -> DataFrame:
    """Match each left row with the last event in its partition that sorts before it or ties with it."""
    combined = left.withColumn("_asks", F.lit(True)).unionByName(
        right.withColumn("_asks", F.lit(False)), allowMissingColumns=True
    )
    # A leading hash short-circuits most sort comparisons, which ids with a common prefix would not.
    partition_window = Window.partitionBy(
        F.xxhash64(F.struct(*partition_cols)), *partition_cols
    )
    running_window = partition_window.orderBy(order_by, "_asks").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        combined.withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(running_window)
        )
        .filter("_asks")
        .drop("_asks")
    )


def _carry_forward_events(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Carry the last event from earlier hours into each hour in ``left``, using at most two rows per key and hour."""
    last_per_hour = right.groupBy(*keys, "_hour").agg(
        F.max_by(output_col, "_at").alias(output_col)
    )
    hours = left.select(*keys, "_hour").distinct()
    carried = _match_last_event(
        hours,
        last_per_hour.withColumn("_hour", F.col("_hour") + HOUR),
        keys,
        F.col("_hour"),
        output_col,
    )
    return carried.filter(F.col(output_col).isNotNull()).withColumn(
        "_at", F.col(output_col)["date"]
    )
