"""Stateful stream-stream interval joins between forecasts and bike counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import from_local_time
from stationcast.horizons import HORIZONS, MAX_DUE_OFFSET, Horizon
from stationcast.operators.accuracy import explode_due_periods
from stationcast.operators.periods import HOUR, MINUTE, POLL_INTERVAL, with_period_start
from stationcast.operators.spans import TimeSpan
from stationcast.schemas import BIKE_COUNT_COLUMN, COUNTS, FORECASTS

# A station is a hot key if it has more than 1/N of all rows, so there are always fewer than N hot keys.
_HOT_KEY_SHARE_DIVISOR = 50
_NUM_SALT_BUCKETS = 32


def find_hot_stations(counts: DataFrame) -> list[str]:
    """Return the ids of stations whose share of the rows in ``counts`` exceeds the hot key threshold."""
    rows_per_station = counts.groupBy("station_id").count()
    return [
        row.station_id
        for row in rows_per_station.filter(
            F.col("count") * _HOT_KEY_SHARE_DIVISOR > counts.count()
        ).collect()
    ]


@dataclass(frozen=True)
class IntervalJoin:
    """Joins bike counts with the forecasts due at their timestamp, emitting each match once all its rows have arrived.

    Results are complete for the hours from ``since`` onward that end less than ``max_delay`` before the latest row.
    Rows that affect no such hour are evicted from the state store, and a backlog from before ``since`` never enters it.
    Counts of ``hot`` stations are salted by ``id``, so ``hot`` must not change for the lifetime of the state.
    """

    since: datetime
    max_delay: timedelta
    hot: Sequence[str]

    def pairs(self, forecasts: DataFrame, counts: DataFrame) -> DataFrame:
        """Pair each count with the ``horizon`` and ``result`` of each matching forecast, dropping null values."""
        valid_counts = self._counts(
            counts.dropna(subset=BIKE_COUNT_COLUMN), COUNTS.names
        )
        joined_df = self._joined(
            forecasts.dropna(subset="result"), valid_counts, HORIZONS
        )
        return joined_df.select("horizon", "date", "result", BIKE_COUNT_COLUMN)

    def boards(self, forecasts: DataFrame, counts: DataFrame) -> DataFrame:
        """Join each count with one forecast per horizon, in a column named after the horizon. Null values are kept.

        The three joins share a join key, so no shuffle is needed between them.
        """
        joined_df = self._counts(counts, ["id", *COUNTS.names])
        for horizon in HORIZONS:
            horizon_forecasts = forecasts.filter(F.col("horizon") == horizon.name)
            joined_df = self._joined(horizon_forecasts, joined_df, [horizon]).select(
                "count.*", F.col("result").alias(horizon.name)
            )
        return joined_df.drop("period", "salt", "counted_at")

    def _counts(self, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
        salt = F.when(
            F.col("station_id").isin(list(self.hot)),
            F.pmod(F.hash("id"), _NUM_SALT_BUCKETS),
        ).otherwise(0)
        keyed_counts = with_period_start(
            counts.select(*columns, salt.alias("salt")), "date", POLL_INTERVAL
        )
        return self._watermarked(keyed_counts, "date", timedelta(), "counted_at")

    def _joined(
        self, forecasts: DataFrame, counts: DataFrame, horizons: Sequence[Horizon]
    ) -> DataFrame:
        max_salt = F.when(
            F.col("station_id").isin(list(self.hot)), _NUM_SALT_BUCKETS - 1
        ).otherwise(0)
        due_forecasts = explode_due_periods(forecasts.select(*FORECASTS.names))
        salted_forecasts = due_forecasts.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        watermarked_forecasts = self._watermarked(
            salted_forecasts, "time", MAX_DUE_OFFSET, "issued_at"
        ).alias("forecast")

        min_offset = min(horizon.due_from for horizon in horizons)
        max_offset = max(horizon.due_until for horizon in horizons)
        key_conditions = [
            F.col(f"forecast.{name}") == F.col(f"count.{name}")
            for name in ("station_id", "period", "salt")
        ]
        in_time_range = F.col("counted_at").between(
            F.col("issued_at") + min_offset, F.col("issued_at") + max_offset
        )
        is_due = F.col("date").between(F.col("start"), F.col("end"))
        return watermarked_forecasts.join(
            counts.alias("count"), [*key_conditions, in_time_range, is_due]
        )

    def _watermarked(
        self,
        df: DataFrame,
        time_column: str,
        lookback: timedelta,
        event_time_column: str,
    ) -> DataFrame:
        recent_df = df.filter(
            TimeSpan(self.since, datetime.max).moved(-lookback).contains(time_column)
        )
        # Watermarks require a time-zone-aware timestamp. Any fixed zone works.
        event_time_df = recent_df.withColumn(
            event_time_column, from_local_time(F.col(time_column), "UTC")
        )
        return event_time_df.withWatermark(
            event_time_column,
            f"{(self.max_delay + HOUR + MAX_DUE_OFFSET) // MINUTE + 1} minutes",
        )
