"""Point-in-time input DataFrames for a run."""

import threading
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.clock import RunClock
from gridcast.concurrency import map_concurrently
from gridcast.functions.calendar import timestamp_ntz_literal, within
from gridcast.jobs.used_weather import UsedWeather
from gridcast.model.features import (
    drop_zero_target,
    select_features,
    unencodable_units,
    with_unit_code,
)
from gridcast.operators.constraints import build_output_limits
from gridcast.operators.datasets import (
    attach_actuals,
    scoring_set,
    training_set,
    unit_capacity,
)
from gridcast.operators.envelopes import recent_envelope, seasonal_envelope
from gridcast.operators.lookup import Lookup
from gridcast.operators.metering import MeterChannels
from gridcast.operators.vintages import WEATHER_KEY, latest_vintage, repartition_weather
from gridcast.reporting import Report
from gridcast.sources.catalog import Catalog
from gridcast.sources.meter_database import output_readings
from gridcast.sources.scratch import checkpoint, materialize
from gridcast.sources.tables import LOAD_DATE, Table


def load_meters(catalog: Catalog) -> MeterChannels:
    """Load the mapping from meter channels to the units whose output they measure."""
    return MeterChannels(*map(catalog.read, ("points", "point_params", "denied_units")))


def load_all_actuals(catalog: Catalog) -> DataFrame:
    """Aggregate all stored readings into hourly actuals."""
    meters = load_meters(catalog)
    return meters.hourly_actuals(output_readings(catalog, meters).read())


class RunInputs:
    """Lazy DataFrames over a catalog, excluding loads and readings after ``clock.as_of``."""

    def __init__(
        self, catalog: Catalog, clock: RunClock, meters: MeterChannels | None = None
    ):
        self.catalog = catalog
        self.clock = clock
        self._meters = meters
        self._computing = threading.RLock()

    @property
    def meters(self) -> MeterChannels:
        """The active meter channels, loaded once on first access."""
        with self._computing:
            self._meters = self._meters or load_meters(self.catalog)
        return self._meters

    @cached_property
    def readings(self) -> Table:
        return output_readings(self.catalog, self.meters)

    @cached_property
    def capacity(self) -> DataFrame:
        return unit_capacity(self.catalog.read("registry"))

    @cached_property
    def loads(self) -> DataFrame:
        """All weather rows loaded during the lookback window."""
        weather = self.catalog.table("weather")
        loads = weather.read_between(
            "loadtime", self.clock.lookback_start, self.clock.as_of
        )
        return loads.drop(LOAD_DATE)

    @cached_property
    def vintages(self) -> DataFrame:
        """The latest vintage in ``loads`` for each unit and hour."""
        return latest_vintage(repartition_weather(self.loads))

    @cached_property
    def weather_hours(self) -> DataFrame:
        """The keys of ``vintages``, computed without reading the weather value columns."""
        return self.loads.select(*WEATHER_KEY).distinct()

    @cached_property
    def past_weather_hours(self) -> DataFrame:
        return self.weather_hours.filter(within("datetime_msc", until=self.clock.as_of))

    @cached_property
    def horizon_hours(self) -> DataFrame:
        return self._used_hours().filter(within("datetime_msc", *self.clock.horizon))

    def _used_hours(self) -> DataFrame:
        """Return at least the ``weather_hours`` that have actuals or fall within the horizon."""
        return self.weather_hours

    def actuals(
        self, since: datetime | None = None, months: Collection[int] = ()
    ) -> DataFrame:
        """Return hourly actuals up to the as-of time, optionally filtered by start and month."""
        readings = self.readings.read_between("dt", since, self.clock.as_of)
        if months:
            readings = readings.filter(
                F.month(self.readings.day_of("dt")).isin(*months)
            )
        return self.meters.hourly_actuals(readings)

    @cached_property
    def training(self) -> DataFrame:
        """The training set: hours in the lookback window with both weather and metered output."""
        vintages = latest_vintage(repartition_weather(self._past_loads()))
        return self._label(vintages, self.actuals(self.clock.lookback_start))

    def _past_loads(self) -> DataFrame:
        loads = self.loads.filter(within("datetime_msc", until=self.clock.as_of))
        if (metered_units := self._metered_units()).is_broadcast:
            loads = loads.join(metered_units.rows.select("gtp"), "gtp", "left_semi")
        return loads

    def _label(self, vintages: DataFrame, actuals: DataFrame) -> DataFrame:
        return training_set(vintages, actuals, self.capacity, self.clock.as_of).drop(
            "loadtime"
        )

    def _metered_units(self) -> Lookup:
        """Return a lookup covering every ``gtp`` with actuals, to prune weather before sorting."""
        return self.meters.channels

    def training_hours(self, since: datetime) -> DataFrame:
        """Return the keys and actuals of ``training`` from ``since``, without weather values."""
        since = max(since, self.clock.lookback_start)
        hours = self._used_hours().filter(
            within("datetime_msc", since, self.clock.as_of)
        )
        return attach_actuals(hours, self.actuals(since))

    @cached_property
    def scoring(self) -> DataFrame:
        """The scoring set: next-day hours that have weather data."""
        return self.scoring_between(*self.clock.horizon)

    def scoring_between(self, first_hour: datetime, last_hour: datetime) -> DataFrame:
        """Build the scoring set for the given range of hours."""
        loads = repartition_weather(
            self.loads.filter(within("datetime_msc", first_hour, last_hour))
        )
        return scoring_set(latest_vintage(loads), self.capacity, first_hour, last_hour)

    @cached_property
    def fitting_features(self) -> DataFrame:
        return select_features(drop_zero_target(self.training))

    @cached_property
    def fitting_hours(self) -> DataFrame:
        """The keys and actuals of ``fitting_features``, without the feature columns."""
        hours = drop_zero_target(self.training_hours(self.clock.lookback_start))
        return with_unit_code(hours).drop("unit_code")

    @cached_property
    def scoring_features(self) -> DataFrame:
        return select_features(self.scoring)

    @cached_property
    def recent_envelope(self) -> DataFrame:
        return recent_envelope(self.training_hours(self.clock.recent_start))

    @cached_property
    def seasonal_envelope(self) -> DataFrame:
        return seasonal_envelope(self.actuals())

    def limits(self, months: Collection[int] = ()) -> DataFrame:
        """Build the forecast output limits. Pass ``months`` to skip other months' history."""
        seasonal = seasonal_envelope(self.actuals(months=months))
        return build_output_limits(self.recent_envelope, seasonal, self.capacity)

    @cached_property
    def horizon_limits(self) -> DataFrame:
        return self.limits(self.clock.horizon_months)

    def report_repeated_registry_units(self, report: Report) -> None:
        report.add_findings(
            "repeated_registry_units", self.capacity.filter(F.col("n_entries") > 1)
        )

    def report_unencodable_units(self, report: Report) -> None:
        report.add_findings("unencodable_units", unencodable_units(self.loads))


def _filter_actuals(
    actuals: DataFrame, since: datetime | None, months: Collection[int]
) -> DataFrame:
    actuals = actuals.filter(within("hour_start", since))
    return actuals.filter(F.month("hour_start").isin(*months)) if months else actuals


def _filter_replay_readings(readings: Table, clocks: Collection[RunClock]) -> DataFrame:
    """Return the readings in the runs' lookback windows, seasons and forecast horizons."""
    since = min(clock.lookback_start for clock in clocks)
    until = max(clock.horizon[1] for clock in clocks) + timedelta(hours=1)
    months = {month for clock in clocks for month in clock.horizon_months}
    return readings.read_season("dt", since, until, months)


class _StoredActualsInputs(RunInputs):
    """Run inputs whose actuals are cheap to re-read, so they can be used to prune the weather."""

    _weather: UsedWeather | None = None

    @cached_property
    def fitting_features(self) -> DataFrame:
        nonzero_actuals = drop_zero_target(self.actuals(self.clock.lookback_start))
        return select_features(
            self._label(self._used_weather().vintages(self.clock), nonzero_actuals)
        )

    @cached_property
    def scoring(self) -> DataFrame:
        vintages = self._used_weather().vintages(self.clock)
        return scoring_set(vintages, self.capacity, *self.clock.horizon)

    def report_unencodable_units(self, report: Report) -> None:
        units = self._used_weather().units(self.clock)
        report.add_findings("unencodable_units", unencodable_units(units))

    def _used_hours(self) -> DataFrame:
        return self._used_weather().hours(self.clock)

    def _used_weather(self) -> UsedWeather:
        with self._computing:
            if self._weather is None:
                actuals = self.actuals(self.clock.lookback_start)
                self._weather = UsedWeather(
                    self.catalog.table("weather"), [self.clock], actuals
                )
        return self._weather


class ForecastInputs(_StoredActualsInputs):
    """Inputs for a single forecast, scanning and aggregating the readings only once.

    Actuals cover the lookback window, plus the forecast months in earlier years.
    Weather keys are also materialized once, for all steps that need no weather values.
    """

    def __init__(self, catalog: Catalog, clock: RunClock):
        super().__init__(catalog, clock)
        self._rolled_up = self._roll_up()
        self._weather = self._used_weather()

    def actuals(
        self, since: datetime | None = None, months: Collection[int] = ()
    ) -> DataFrame:
        in_lookback = since is not None and since >= self.clock.lookback_start
        if not (
            in_lookback or (months and self.clock.horizon_months.issuperset(months))
        ):
            raise ValueError(
                "a forecast has only the actuals of its lookback and its season"
            )
        return _filter_actuals(self._rolled_up, since, months)

    def _roll_up(self) -> DataFrame:
        bounds = self.clock.lookback_start, self.clock.as_of
        readings = self.readings.read_season("dt", *bounds, self.clock.horizon_months)
        return materialize(self.meters.hourly_actuals(readings), "actuals")


class RolledUpInputs(_StoredActualsInputs):
    """Run inputs backed by a materialized roll-up, for jobs that read the actuals repeatedly.

    ``rolled_up`` may extend past the as-of time and be shared by several runs. Only the run's
    current hour is re-aggregated, from the readings available at the as-of time.
    """

    def __init__(
        self,
        catalog: Catalog,
        clock: RunClock,
        meters: MeterChannels,
        rolled_up: DataFrame,
    ):
        super().__init__(catalog, clock, meters)
        self.rolled_up = rolled_up
        self._unfinished: DataFrame | None = None

    @classmethod
    def build(
        cls, catalog: Catalog, clock: RunClock, run_dates: Collection[date] = ()
    ) -> "RolledUpInputs":
        """Scan the readings once and materialize their hourly roll-up.

        With ``run_dates``, it covers only the data needed to make and evaluate those forecasts.
        """
        meters = load_meters(catalog)
        readings = output_readings(catalog, meters)
        clocks = [*map(clock.on, run_dates)]
        actuals = meters.hourly_actuals(
            _filter_replay_readings(readings, clocks) if clocks else readings.read()
        )
        return cls(catalog, clock, meters, materialize(actuals, "actuals"))

    def at(self, clock: RunClock) -> "RolledUpInputs":
        """Return inputs for another run that reuse this roll-up."""
        return RolledUpInputs(self.catalog, clock, self.meters, self.rolled_up)

    def at_each(self, clocks: Sequence[RunClock]) -> list["RolledUpInputs"]:
        """Return inputs for several runs that share this roll-up and a single weather read."""
        runs = [self.at(clock) for clock in clocks]
        complete_hours = _filter_actuals(
            self.rolled_up, min(clock.lookback_start for clock in clocks), ()
        )
        partial_hours = map_concurrently(
            self.catalog.spark, RolledUpInputs._hour_so_far, runs
        )
        actuals = reduce(DataFrame.unionByName, partial_hours, complete_hours)
        weather = UsedWeather(self.catalog.table("weather"), clocks, actuals)
        for run in runs:
            run._weather = weather
        return runs

    def actuals(
        self, since: datetime | None = None, months: Collection[int] = ()
    ) -> DataFrame:
        complete_hours = self.rolled_up.filter(
            F.col("hour_start") < timestamp_ntz_literal(self._current_hour)
        )
        return _filter_actuals(
            complete_hours.unionByName(self._hour_so_far()), since, months
        )

    def _metered_units(self) -> Lookup:
        """Return the units with actuals. The roll-up may include units with inactive channels."""
        units = self.rolled_up.select("gtp").union(self._hour_so_far().select("gtp"))
        return Lookup(units.distinct())

    @property
    def _current_hour(self) -> datetime:
        return self.clock.as_of.replace(minute=0, second=0, microsecond=0)

    def _hour_so_far(self) -> DataFrame:
        """Return the partial hour's actuals, cached because even one hour may need a full scan."""
        with self._computing:
            if self._unfinished is None:
                self._unfinished = checkpoint(super().actuals(self._current_hour))
        return self._unfinished.select(*self.rolled_up.columns)
