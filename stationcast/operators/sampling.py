"""Sampling of the snapshot history into training data for each horizon.

A sample contains the snapshots taken at the as-of time's poll minute and at whole steps before it. Values are not
averaged, and polls that missed their scheduled minute are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import (
    timestamp_ntz_literal,
    period_index,
    period_start,
    poll_minute,
)
from stationcast.horizons import HORIZONS, POLL_MINUTES, Horizon, PollRounding
from stationcast.operators.readings import filter_valid_snapshots, with_slot
from stationcast.operators.spans import SamplingGrid, TimeSpan
from stationcast.schemas import BIKE_COUNT_COLUMN


def get_lookback_span(as_of: datetime, horizons: Sequence[Horizon]) -> TimeSpan:
    """Return the time span that covers the lookback windows of all ``horizons``."""
    return TimeSpan.trailing(as_of, max(horizon.lookback for horizon in horizons))


def build_sampling_grids(
    as_of: datetime, rounding: PollRounding, horizons: Sequence[Horizon] = HORIZONS
) -> list[SamplingGrid]:
    """Build each horizon's sampling grid as plain Python values, for sources that support filter pushdown."""
    rounding_offset = POLL_MINUTES // 2 if rounding is PollRounding.NEAREST else 0

    def build_grid(horizon: Horizon) -> SamplingGrid:
        minutes = [
            (as_of.minute + offset) % 60 + rounding_offset
            for offset in range(0, 60, horizon.step_minutes)
        ]
        step_hours = horizon.step_minutes // 60
        hours = (
            tuple(range(as_of.hour % step_hours, 24, step_hours))
            if step_hours > 1
            else None
        )
        return SamplingGrid(
            get_lookback_span(as_of, [horizon]),
            hours,
            tuple(minute - minute % POLL_MINUTES for minute in minutes),
        )

    return [build_grid(horizon) for horizon in horizons]


def _get_sampled_minutes(
    as_of: Column, horizon: Horizon, rounding: PollRounding
) -> list[Column]:
    return [
        poll_minute(as_of + timedelta(minutes=offset), rounding)
        for offset in range(0, 60, horizon.step_minutes)
    ]


def is_on_grid(
    timestamp: Column, as_of: Column, horizon: Horizon, rounding: PollRounding
) -> Column:
    """Check whether the time of day of ``timestamp`` is on the sampling grid of ``horizon`` at ``as_of``."""
    is_sampled_minute = F.minute(timestamp).isin(
        _get_sampled_minutes(as_of, horizon, rounding)
    )
    step_hours = horizon.step_minutes // 60
    return (
        is_sampled_minute
        & (F.hour(timestamp) % step_hours == F.hour(as_of) % step_hours)
        if step_hours > 1
        else is_sampled_minute
    )


def sample_history(
    snapshots: DataFrame,
    as_of: datetime,
    horizons: Sequence[Horizon] = HORIZONS,
    rounding: PollRounding = PollRounding.FLOOR,
) -> DataFrame:
    """Return one row per ``horizon`` and sampled snapshot, with its ``slot``, using a single scan for all horizons."""
    date = F.col("date")
    as_of_col = timestamp_ntz_literal(as_of)
    minutes = [
        minute
        for horizon in horizons
        for minute in _get_sampled_minutes(as_of_col, horizon, rounding)
    ]
    candidates = filter_valid_snapshots(snapshots).filter(
        get_lookback_span(as_of, horizons).contains("date")
        & F.minute(date).isin(minutes)
    )
    horizon_labels = [
        F.when(
            get_lookback_span(as_of, [horizon]).contains("date")
            & is_on_grid(date, as_of_col, horizon, rounding),
            horizon.name,
        )
        for horizon in horizons
    ]
    sampled_df = with_slot(candidates).withColumn(
        "horizon", F.explode(F.array(*horizon_labels))
    )
    return sampled_df.filter(F.col("horizon").isNotNull()).select(
        "horizon", "id", "station_id", "date", "slot", BIKE_COUNT_COLUMN
    )


def compute_sample_sizes(
    launches: DataFrame, snapshots: DataFrame, rounding: PollRounding
) -> DataFrame:
    """Count the rows and slots each horizon would sample at each launch, without materializing the samples.

    Snapshots are pre-aggregated by poll time, and each launch is joined only to the slots on its own grid.
    """
    poll_counts = with_slot(
        filter_valid_snapshots(snapshots)
        .groupBy("date")
        .agg(F.count("*").alias("rows"))
    )

    launched_at = F.col("launched_at")

    def build_grid(horizon: Horizon) -> Column:
        start = launched_at - horizon.lookback
        period_indices = F.sequence(
            period_index(start, POLL_MINUTES), period_index(launched_at, POLL_MINUTES)
        )
        slots = F.transform(
            period_indices, lambda index: period_start(index, POLL_MINUTES)
        )
        sampled_slots = F.filter(
            slots, lambda slot: is_on_grid(slot, launched_at, horizon, rounding)
        )
        return F.struct(
            F.lit(horizon.name).alias("horizon"),
            start.alias("start"),
            sampled_slots.alias("grid"),
        )

    grids = launches.select(
        "launch_id", "launched_at", F.inline(F.array(*map(build_grid, HORIZONS)))
    )
    joined_df = (
        grids.withColumn("slot", F.explode_outer("grid"))
        .drop("grid")
        .join(poll_counts, "slot", "left")
    )
    in_window = F.col("date").between(F.col("start"), launched_at)
    sampled_slot = F.when(in_window, F.col("slot"))
    return joined_df.groupBy(
        "launch_id",
        "horizon",
        poll_minute(launched_at, rounding).alias("rounded_minute"),
    ).agg(
        F.sum(F.when(in_window, F.col("rows")).otherwise(0)).alias("row_count"),
        F.count_distinct(sampled_slot).alias("slots"),
        F.max(sampled_slot).alias("newest_slot"),
    )
