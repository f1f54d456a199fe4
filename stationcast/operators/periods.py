"""Bin rows into fixed time periods, for grouping or to turn a range join into an equi-join.

Spark's time windows do this with integer arithmetic, in any session time zone and several times faster than
``date_trunc``. Rows with a null timestamp are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.horizons import POLL_MINUTES
from stationcast.operators.skew import semi_join_keys
from stationcast.session import checkpoint_dataframe

MINUTE = timedelta(minutes=1)
POLL_INTERVAL = timedelta(minutes=POLL_MINUTES)
HOUR = timedelta(hours=1)


def with_period_start(
    df: DataFrame,
    time_col: Column | str,
    duration: timedelta,
    output_col: str = "period",
) -> DataFrame:
    """Add the start of the period that contains ``time_col``."""
    return df.withColumn(
        output_col, F.window(time_col, _format_duration(duration))["start"]
    )


def explode_periods(
    df: DataFrame,
    end_col: Column | str,
    lookback: timedelta,
    duration: timedelta,
    output_col: str = "period",
) -> DataFrame:
    """Explode each row into one per period that overlaps the ``lookback`` up to ``end_col``, adding the period's start."""
    return df.withColumn(
        output_col,
        F.window(
            end_col, _format_duration(duration + lookback), _format_duration(duration)
        )["start"],
    )


def filter_to_arrival_windows(
    df: DataFrame,
    time_col: str,
    arrivals: DataFrame,
    arrival_time_col: str,
    min_offset: timedelta,
    max_offset: timedelta,
) -> DataFrame:
    """Filter ``df`` to the hours from ``min_offset`` to ``max_offset`` after an arrival for the same station.

    Applied before a join or aggregation, this limits reprocessing for a late row to its own station instead of a whole day.
    """
    by_hour = with_period_start(arrivals, arrival_time_col, HOUR).groupBy(
        "station_id", "period"
    )
    # The windows of an hour's first and last arrivals cover every hour that the arrivals between them do.
    window_ends = by_hour.agg(
        F.explode(
            F.array(
                F.min(arrival_time_col) + max_offset,
                F.max(arrival_time_col) + max_offset,
            )
        ).alias("end")
    )
    affected_hours = explode_periods(
        window_ends, "end", max_offset - min_offset, HOUR
    ).select("station_id", "period")
    return semi_join_keys(
        with_period_start(df, time_col, HOUR),
        checkpoint_dataframe(affected_hours.distinct()),
    ).select(*df.columns)


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta.resolution} microseconds"
