"""Time windows for a run, all derived from a single as-of timestamp."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

FETCHED_DAYS = 3
HOURS_PER_LOAD = 24 * FETCHED_DAYS


@dataclass(frozen=True)
class RunClock:
    """A run's as-of timestamp and the time windows derived from it. All bounds are inclusive.

    Jobs never read the system clock or use loads or readings later than ``as_of``, so any
    past run can be replayed.
    """

    as_of: datetime
    lookback_days: int = 80
    recent_days: int = 29

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be a zone-less wall-clock time, like the stored times"
            )

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    def midnight(self, offset_days: int = 0) -> datetime:
        """Return the start of the day ``offset_days`` after the run date."""
        return datetime.combine(self.run_date + timedelta(days=offset_days), time.min)

    @property
    def lookback_start(self) -> datetime:
        """The start of the training window for weather loads and meter readings."""
        return self.midnight(-self.lookback_days)

    @property
    def recent_start(self) -> datetime:
        """The start of the window used to compute the recent output maxima."""
        return self.midnight(-self.recent_days)

    @property
    def horizon(self) -> tuple[datetime, datetime]:
        """The bounds of the 25-hour forecast horizon: tomorrow, including both midnights."""
        return self.midnight(1), self.midnight(2)

    @property
    def horizon_months(self) -> set[int]:
        """The one or two calendar months that the forecast horizon overlaps."""
        return {bound.month for bound in self.horizon}

    @property
    def fetched_hours(self) -> tuple[datetime, datetime]:
        """The first and last hour for which the run requests weather."""
        return self.midnight(1), self.midnight(1) + timedelta(hours=HOURS_PER_LOAD - 1)

    def on(self, run_date: date) -> "RunClock":
        """Return a copy of this clock set to the same time of day on ``run_date``."""
        return replace(self, as_of=datetime.combine(run_date, self.as_of.time()))

    def days_earlier(self, days: int) -> "RunClock":
        return self.on(self.run_date - timedelta(days=days))
