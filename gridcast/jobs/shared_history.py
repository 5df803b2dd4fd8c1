"""Meter and weather history that is read once and shared across consecutive forecast runs."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.clock import RunClock
from gridcast.functions.calendar import timestamp_ntz_literal, within
from gridcast.jobs.inputs import ForecastInputs, RunInputs
from gridcast.jobs.used_weather import UsedWeather
from gridcast.sources.catalog import Catalog
from gridcast.sources.scratch import checkpoint, materialize


def group_overlapping_runs(clocks: Sequence[RunClock]) -> list[list[RunClock]]:
    """Sort and group clocks so that each lookback window includes its group's first run."""
    groups: list[list[RunClock]] = []
    for clock in sorted(set(clocks), key=lambda clock: clock.as_of):
        if not groups or clock.lookback_start > groups[-1][0].as_of:
            groups.append([])
        groups[-1].append(clock)
    return groups


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


class SharedHistory:
    """Lazily loaded actuals and weather for one group from ``group_overlapping_runs``.

    Weather for all runs must be stored before first access. Each run still sees only the data
    available at its own as-of time.
    """

    def __init__(self, catalog: Catalog, clocks: Sequence[RunClock]):
        self.catalog = catalog
        self._clocks = clocks
        self._since = min(clock.lookback_start for clock in clocks)
        self._last = RunInputs(catalog, clocks[-1])

    @cached_property
    def weather(self) -> UsedWeather:
        actuals = self._rolled_up.filter(within("hour_start", self._since))
        return UsedWeather(self.catalog.table("weather"), self._clocks, actuals)

    def actuals(self, clock: RunClock) -> DataFrame:
        """Return actuals for the hours complete at a run's as-of time, plus its partial hour."""
        is_latest = F.col("known_at") == timestamp_ntz_literal(self._last.clock.as_of)
        is_complete = F.col("hour_start") < timestamp_ntz_literal(
            _truncate_to_hour(clock.as_of)
        )
        is_current_run = F.col("known_at") == timestamp_ntz_literal(clock.as_of)
        return self._rolled_up.filter(is_current_run | (is_latest & is_complete)).drop(
            "known_at"
        )

    @cached_property
    def _rolled_up(self) -> DataFrame:
        """All actuals as of the last run, plus the partial hour of each earlier run."""
        *earlier_cutoffs, last_cutoff = (clock.as_of for clock in self._clocks)
        months = {month for clock in self._clocks for month in clock.horizon_months}
        readings = self._last.readings.read_season(
            "dt", self._since, last_cutoff, months
        )
        channel_sums = materialize(
            self._last.meters.sum_by_channel(readings, earlier_cutoffs), "channel-sums"
        )

        def get_actuals_as_of(
            as_of: datetime, since: datetime | None = None
        ) -> DataFrame:
            actuals = self._last.meters.hourly_actuals(
                channel_sums.filter(within("dt", since, as_of))
            )
            return actuals.drop("n_readings").withColumn(
                "known_at", timestamp_ntz_literal(as_of)
            )

        partial_hours = (
            get_actuals_as_of(as_of, _truncate_to_hour(as_of))
            for as_of in earlier_cutoffs
        )
        return materialize(
            reduce(
                DataFrame.unionByName, partial_hours, get_actuals_as_of(last_cutoff)
            ),
            "actuals",
        )


class SharedInputs(ForecastInputs):
    """Forecast inputs for one of the runs in a ``SharedHistory``."""

    def __init__(self, history: SharedHistory, clock: RunClock):
        self._history = history
        super().__init__(history.catalog, clock)
        # Several steps use this run's hours; checkpoint to avoid re-aggregating the shared keys.
        self._hours = checkpoint(super()._used_hours())

    def _roll_up(self) -> DataFrame:
        return self._history.actuals(self.clock)

    def _used_hours(self) -> DataFrame:
        return self._hours

    def _used_weather(self) -> UsedWeather:
        return self._history.weather
