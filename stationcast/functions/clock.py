"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` through the session time zone, which shifts values that
fall into a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.horizons import POLL_MINUTES, PollRounding

UTC_OFFSET = timedelta(hours=9)


def current_local_time() -> datetime:
    """Return the service's current local time, truncated to seconds."""
    return datetime.now(timezone(UTC_OFFSET)).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret ``value`` in the Python process's time zone."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Expected local wall time without a zone, got {value.isoformat()}."
        )
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def truncate_time(time: Column, unit: str) -> Column:
    """Truncate ``time`` to the ``second``, ``minute`` or ``hour``."""
    origin = timestamp_ntz_literal(datetime.min)
    interval_type = f"interval {unit}"
    whole_units = (time - origin).cast(interval_type).cast("long")
    return origin + whole_units.cast(interval_type)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def period_index(time: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long period containing ``time``. The first period starts at midnight."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), time) / (60 * minutes)
    )


def period_start(index: Column, minutes: int) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return (
        timestamp_ntz_literal(datetime.min) + F.lit(timedelta(minutes=minutes)) * index
    )


def local_second(utc: Column) -> Column:
    """Convert a UTC timestamp to the service's local time, truncated to seconds."""
    return truncate_time(utc + UTC_OFFSET, "second")


def from_local_time(time: Column, zone: str) -> Column:
    """Interpret ``time`` as local time in ``zone`` and return it as a ``timestamp_ltz``."""
    return F.concat(time.cast("string"), F.lit(f" {zone}")).cast("timestamp_ltz")


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert ``instant`` to local time in ``zone``, as a ``timestamp_ntz``."""
    utc = timestamp_ntz_literal(datetime(1970, 1, 1)) + F.lit(
        timedelta.resolution
    ) * F.unix_micros(instant)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def run_stamp(clock: Column, plus_minutes: int = 0) -> Column:
    """Return the timestamp shared by all rows of a run, truncated to the minute."""
    return truncate_time(clock + timedelta(minutes=plus_minutes), "minute")


def poll_minute(clock: Column, rounding: PollRounding) -> Column:
    """Round the minute of ``clock`` to a multiple of ten, from 0 to 60."""
    minute = F.minute(clock)
    return (
        F.round(minute, -1)
        if rounding is PollRounding.NEAREST
        else minute - minute % POLL_MINUTES
    )


def slot_label(time: Column) -> Column:
    """Format ``time`` as a sortable label with minute precision, such as ``2024_05_13_08h00m``."""
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute)
    return F.format_string(
        "%04d_%02d_%02d_%02dh%02dm", *(extract(time) for extract in extractors)
    )


def time_of_day(time: Column) -> Column:
    """Format ``time`` as ``HH:mm:ss.SSSSSS``. Null input returns null."""
    seconds = F.lpad(F.extract(F.lit("second"), time).cast("string"), 9, "0")
    return F.concat(
        F.format_string("%02d:%02d:", F.hour(time), F.minute(time)), seconds
    )
