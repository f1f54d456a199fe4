"""Process the forecast log and snapshot streams together, handling late data from either.

An hour is *open* until a set delay after its end, measured by the latest event time seen. Its rows are matched in a
stream-stream join, whose state then expires. Rows for a *closed* hour are joined against the stored inputs instead, for
as long as those are retained. This copies no rows: a job only records which files or writes contained rows for each
day. If a job streams from the warehouse, all hours are treated as closed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import timestamp_ntz_literal
from stationcast.horizons import MIN_DUE_OFFSET, MAX_DUE_OFFSET
from stationcast.operators.periods import (
    HOUR,
    filter_to_arrival_windows,
    with_period_start,
)
from stationcast.operators.spans import TimeSpan, compute_time_span
from stationcast.schemas import COUNTS, FORECASTS
from stationcast.session import checkpoint_dataframe
from stationcast.sources.table import Table
from stationcast.sources.warehouse import Warehouse
from stationcast.streaming.pairing import IntervalJoin, find_hot_stations
from stationcast.streaming.runner import StreamConfig

_LOG = "forecast_log"
_SNAPSHOTS = "bike_snapshots"
_EVENT_TIME_COLUMNS = {_LOG: "time", _SNAPSHOTS: "date"}
_INPUT_COLUMNS = {_LOG: FORECASTS.names, _SNAPSHOTS: ["id", *COUNTS.names]}
# The initial watermark is the Unix epoch, so open hours must start after it.
_EARLIEST_OPEN_HOUR = datetime(1970, 1, 2)


@dataclass(frozen=True)
class LiveAggregation:
    """A job's aggregation over open hours: the output of ``join``, grouped by ``hour_start`` and ``keys``.

    The aggregate expressions in ``totals`` access each joined row through the ``match`` struct.
    """

    join: Callable[[IntervalJoin, DataFrame, DataFrame], DataFrame]
    keys: Sequence[str]
    totals: Sequence[Column]


@dataclass(frozen=True)
class DualStreamInputs:
    """A job's two input streams. ``sources`` tracks what has been read; an hour closes ``max_delay`` after its end."""

    store: Warehouse
    intake: StreamConfig
    sources: Table
    open_hours: Table
    max_delay: timedelta

    def run(
        self,
        job: str,
        aggregation: LiveAggregation,
        handler: Callable[[MicroBatch], object],
    ) -> None:
        """Call ``handler`` for each micro-batch that has valid rows, resuming where ``job`` last stopped."""
        is_live = not any(map(self.intake.follows_warehouse, _EVENT_TIME_COLUMNS))

        def join_streams(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
            joined_df = with_period_start(
                aggregation.join(self._interval_join(), forecasts, counts),
                "date",
                HOUR,
                "hour_start",
            )
            return joined_df.select(F.struct(*joined_df.columns).alias("match"))

        def handle_batch(batch_df: DataFrame, batch_key: str) -> None:
            summary_df = checkpoint_dataframe(
                _summarize_batch(batch_df, aggregation if is_live else None)
            )
            if summary_df.isEmpty():
                return
            new_sources = self.sources.append(
                summary_df.filter(F.col("source").isNotNull()), batch_key
            )
            open_from = (
                self._close_hours(new_sources, batch_key) if is_live else datetime.max
            )
            live_df = (
                summary_df.filter(
                    F.col("hour_start") >= timestamp_ntz_literal(open_from)
                )
                if is_live
                else None
            )
            handler(MicroBatch(self, batch_key, new_sources, open_from, live_df))

        inputs = {name: partial(_prepare_input, name) for name in _EVENT_TIME_COLUMNS}
        self.intake.run(
            self.store,
            job,
            handle_batch,
            traced=True,
            joined=join_streams if is_live else None,
            **inputs,
        )

    def _interval_join(self) -> IntervalJoin:
        """Build the join. On the first run, derive the first open hour and the hot stations from existing snapshots."""
        if not self.open_hours.exists():
            snapshots = _prepare_input(
                _SNAPSHOTS, self.intake.reread(self.store, _SNAPSHOTS)
            )
            open_from = timestamp_ntz_literal(self._first_open_hour(snapshots, "date"))
            hot_stations = F.lit(
                find_hot_stations(snapshots.filter(F.col("date") >= open_from))
            )
            self.open_hours.replace(
                self.store.spark.range(1).select(
                    open_from.alias("since"), hot_stations.alias("hot")
                )
            )
        open_from, hot_stations = self.open_hours.read().first()
        return IntervalJoin(open_from, self.max_delay, hot_stations)

    def _close_hours(self, new_sources: DataFrame, batch_key: str) -> datetime:
        open_from = max(
            self.open_hours.read().first().since,
            self._first_open_hour(new_sources, "last"),
        )
        self.open_hours.replace(
            self.open_hours.read().withColumn(
                "since", timestamp_ntz_literal(open_from)
            ),
            batch_key,
        )
        return open_from

    def _first_open_hour(self, rows: DataFrame, time_col: str) -> datetime:
        max_event_time = rows.agg(
            F.greatest(
                F.max(time_col),
                timestamp_ntz_literal(_EARLIEST_OPEN_HOUR + self.max_delay),
            )
        ).first()[0]
        return (max_event_time - self.max_delay).replace(
            minute=0, second=0, microsecond=0
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, identified by ``key``, and the ``sources`` it read.

    ``live`` holds its aggregates for the open hours (from ``open_from`` onward), if any. The properties and methods
    apply to closed hours only.
    """

    streams: DualStreamInputs
    key: str
    sources: DataFrame
    open_from: datetime
    live: DataFrame | None

    @cached_property
    def forecasts(self) -> DataFrame:
        """New forecasts that may be due in a closed hour."""
        return self._read(_LOG, self.sources)

    @cached_property
    def snapshots(self) -> DataFrame:
        """New snapshots in closed hours that may match a forecast received so far."""
        forecast_days = (
            _get_recorded_span(_SNAPSHOTS, self.sources)
            .moved(-MAX_DUE_OFFSET, -MIN_DUE_OFFSET)
            .whole_days()
        )
        due_span = _get_recorded_span(
            _LOG, self.streams.sources.read_written(forecast_days)
        ).moved(MIN_DUE_OFFSET, MAX_DUE_OFFSET)
        return self._read(_SNAPSHOTS, self.sources).filter(due_span.contains("date"))

    def snapshots_near(
        self, forecasts: DataFrame, *, earlier: bool = False
    ) -> DataFrame:
        """Return stored snapshots that may match ``forecasts``, from previous batches only if ``earlier`` is set."""
        return self._near(
            _SNAPSHOTS, forecasts, "time", (MIN_DUE_OFFSET, MAX_DUE_OFFSET), earlier
        )

    def forecasts_near(
        self, snapshots: DataFrame, *, earlier: bool = False
    ) -> DataFrame:
        """Return stored forecasts that may match ``snapshots``, from previous batches only if ``earlier`` is set."""
        return self._near(
            _LOG, snapshots, "date", (-MAX_DUE_OFFSET, -MIN_DUE_OFFSET), earlier
        )

    def _near(
        self,
        name: str,
        other_df: DataFrame,
        time_col: str,
        offsets: Sequence[timedelta],
        earlier: bool,
    ) -> DataFrame:
        span = compute_time_span(other_df, time_col).moved(*offsets)
        sources = self.streams.sources.read_written(
            span.whole_days(), before=self.key if earlier else None
        )
        stored_df = self._read(name, sources).filter(
            span.contains(_EVENT_TIME_COLUMNS[name])
        )
        if sources.filter(F.col("input") == name).isEmpty():
            return stored_df
        return filter_to_arrival_windows(
            stored_df, _EVENT_TIME_COLUMNS[name], other_df, time_col, *offsets
        )

    def _read(self, name: str, sources: DataFrame) -> DataFrame:
        closed_span = TimeSpan(datetime.min, self.open_from - timedelta.resolution)
        span = (
            closed_span.moved(end_by=-MIN_DUE_OFFSET) if name == _LOG else closed_span
        )
        source_ids = (
            sources.filter((F.col("input") == name) & span.contains("first"))
            .select("source")
            .distinct()
        )
        rows = self.streams.intake.reread(
            self.streams.store, name, [source for (source,) in source_ids.collect()]
        )
        return (
            _prepare_input(name, rows)
            .filter(span.contains("moment"))
            .select(_INPUT_COLUMNS[name])
        )


def _prepare_input(name: str, rows: DataFrame) -> DataFrame:
    time_col = _EVENT_TIME_COLUMNS[name]
    return rows.dropna(subset=["station_id", time_col]).withColumns(
        {"input": F.lit(name), "moment": F.col(time_col)}
    )


def _get_recorded_span(name: str, sources: DataFrame) -> TimeSpan:
    """Return an input's event-time range from the ``sources`` metadata, without reading its rows."""
    bounds_df = sources.filter(F.col("input") == name).select(
        F.explode(F.array("first", "last")).alias("moment")
    )
    return compute_time_span(bounds_df, "moment")


def _summarize_batch(
    batch_df: DataFrame, aggregation: LiveAggregation | None
) -> DataFrame:
    """Compute min/max event times per source and day, plus ``aggregation``, in one pass so the join runs only once."""
    group_keys = [F.col("input"), F.col("source"), F.to_date("moment")]
    agg_exprs = [F.min("moment").alias("first"), F.max("moment").alias("last")]
    if aggregation:
        group_keys += [
            F.col("match")[name].alias(name)
            for name in ("hour_start", *aggregation.keys)
        ]
        agg_exprs += aggregation.totals
    return batch_df.groupBy(*group_keys).agg(*agg_exprs)
