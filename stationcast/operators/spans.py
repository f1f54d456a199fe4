"""Stretches of time, used to read no more of a table than a job needs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import timestamp_ntz_literal


@dataclass(frozen=True)
class TimeSpan:
    """All moments from ``start`` to ``end``, both included.

    If ``parts`` are given, only those stretches within it matter, and a reader may skip the days between them.
    """

    start: datetime
    end: datetime
    parts: tuple[TimeSpan, ...] = ()

    @classmethod
    def trailing(cls, clock: datetime, length: timedelta) -> TimeSpan:
        """The last ``length`` of time up to ``clock``."""
        return cls(clock - length, clock)

    @classmethod
    def minute_of(cls, clock: datetime) -> TimeSpan:
        """Just the moment with which a run at ``clock`` stamps its rows."""
        return cls(*[clock.replace(second=0, microsecond=0)] * 2)

    def moved(
        self, start_by: timedelta = timedelta(), end_by: timedelta = timedelta()
    ) -> TimeSpan:
        """This span with its two ends shifted, as far as the calendar goes."""
        parts = tuple(part.moved(start_by, end_by) for part in self.parts)
        return TimeSpan(_shift(self.start, start_by), _shift(self.end, end_by), parts)

    def whole_days(self) -> TimeSpan:
        """This span, widened to the start of its first day and the end of its last."""
        parts = tuple(part.whole_days() for part in self.parts)
        return TimeSpan(
            datetime.combine(self.start, time.min),
            datetime.combine(self.end, time.max),
            parts,
        )

    def contains(self, column: str) -> Column:
        """A filter on literals, which reaches the scan."""
        return F.col(column).between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )

    def touches_day(self, column: str) -> Column:
        """A filter for a column of days, such as a partition column."""
        if not self.parts:
            return F.col(column).between(
                F.to_date(timestamp_ntz_literal(self.start)),
                F.to_date(timestamp_ntz_literal(self.end)),
            )
        literals = ", ".join(f"DATE '{day}'" for day in self._days())
        return F.expr(f"`{column}` IN ({literals})")

    def stretches_of_days(self) -> list[tuple[date, date]]:
        """The first and last day of each run of consecutive days that the span touches."""
        numbered = groupby(
            enumerate(self._days()), key=lambda pair: pair[1].toordinal() - pair[0]
        )
        runs = ([day for _, day in run] for _, run in numbered)
        return [(run[0], run[-1]) for run in runs]

    def _days(self) -> list[date]:
        ordinals = (
            range(part.start.toordinal(), part.end.toordinal() + 1)
            for part in self.parts or [self]
        )
        return [date.fromordinal(day) for day in sorted(set().union(*ordinals))]


EMPTY_SPAN = TimeSpan(datetime.max, datetime.min)


@dataclass(frozen=True)
class SamplingGrid:
    """The moments of a ``span`` in certain ``hours`` of the day and ``minutes`` of the hour. None stands for all."""

    span: TimeSpan
    hours: tuple[int, ...] | None = None
    minutes: tuple[int, ...] | None = None


def compute_time_span(rows: DataFrame, column: str) -> TimeSpan:
    """The time that ``column`` covers. This runs a job, which returns one row per day.

    The span is known day by day, so one row that is a year late makes a reader open one more day, not a year.
    """
    days = rows.groupBy(F.to_date(column)).agg(F.min(column), F.max(column)).collect()
    parts = tuple(TimeSpan(start, end) for day, start, end in days if day)
    return (
        TimeSpan(
            min(part.start for part in parts), max(part.end for part in parts), parts
        )
        if parts
        else EMPTY_SPAN
    )


def _shift(moment: datetime, by: timedelta) -> datetime:
    return moment + max(datetime.min - moment, min(by, datetime.max - moment))
