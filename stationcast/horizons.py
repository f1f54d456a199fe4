"""The three forecast horizons and the service's other timing settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum

# Default as-of times for a single job and for a full cycle. They are fixed so that runs are reproducible.
DEFAULT_CLOCK = datetime(2024, 5, 13, 18, 1)
DEFAULT_CYCLE_CLOCK = datetime(2024, 5, 13, 18, 21)

POLL_MINUTES = 10
# Maximum age at which a snapshot is still considered fresh.
MAX_STALENESS = timedelta(minutes=6)
# How long a weather observation remains valid after its timestamp.
WEATHER_VALIDITY = timedelta(minutes=30)


@dataclass(frozen=True)
class Horizon:
    """The forecast horizon and training window of one model.

    History is sampled every ``step_minutes`` over ``lookback``, and the model forecasts one step ahead. A forecast
    is due for evaluation against the actual count from ``due_from`` to ``due_until`` after it is issued, inclusive.
    """

    name: str
    step_minutes: int
    lookback: timedelta
    due_from: timedelta
    due_until: timedelta

    @property
    def due_for(self) -> timedelta:
        """The length of the window in which a forecast is due for evaluation."""
        return self.due_until - self.due_from


HORIZON_30_MIN = Horizon(
    "thirty", 30, timedelta(days=4), timedelta(minutes=29), timedelta(minutes=35)
)
HORIZON_1_HOUR = Horizon(
    "one", 60, timedelta(days=7), timedelta(minutes=58), timedelta(minutes=65)
)
HORIZON_2_HOURS = Horizon(
    "two", 120, timedelta(days=7), timedelta(minutes=118), timedelta(minutes=128)
)
HORIZONS = (HORIZON_30_MIN, HORIZON_1_HOUR, HORIZON_2_HOURS)

MIN_DUE_OFFSET = min(horizon.due_from for horizon in HORIZONS)
MAX_DUE_OFFSET = max(horizon.due_until for horizon in HORIZONS)


class PollRounding(Enum):
    """Rounding mode that maps a run's as-of minute to the poll minute to sample.

    ``FLOOR`` selects the latest poll. ``NEAREST`` rounds half up, so it may select a poll that has not happened
    yet in the current hour, and minutes 55 to 59 round to minute 60, which matches no rows.
    """

    FLOOR = "floor"
    NEAREST = "nearest"
