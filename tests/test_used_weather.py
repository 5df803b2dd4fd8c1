"""Test that forecasts sharing a single weather scan remain point-in-time correct."""

from datetime import timedelta

import pytest

from gridcast import Catalog, schemas
from gridcast.concurrency import map_concurrently
from gridcast.jobs.inputs import ForecastInputs, RolledUpInputs, RunInputs
from gridcast.operators.metering import ENERGY_PARAM
from gridcast.plans.defaults import REPLAYED_RUN
from gridcast.sources.tables import FileTable
from tests.support import (
    assert_same_table,
    at,
    collect_sorted_tuples,
    make_weather_row,
    write_tables,
)

METERED = "GVIE0001"
UNMETERED = "GKZ00001"
UNUSED = "GKZV0001"

# Enough normal hours for every ensemble member to get a non-empty sample.
NORMAL_HOURS = [f"2024-03-{day} 14:00" for day in range(10, 30)]

WEATHER = [
    *(make_weather_row(METERED, hour, "2024-03-09 06:00") for hour in NORMAL_HOURS),
    make_weather_row(METERED, "2024-02-11 10:00", "2024-02-08 06:00", 1.0),
    make_weather_row(METERED, "2024-02-11 10:00", "2024-02-09 00:00", 2.0),
    make_weather_row(METERED, "2024-04-20 03:00", "2024-04-19 06:00", 3.0),
    make_weather_row(METERED, "2024-04-20 10:00", "2024-04-19 06:00", 4.0),
    make_weather_row(METERED, "2024-04-20 10:00", "2024-04-19 06:00", 4.0),
    make_weather_row(METERED, "2024-04-20 10:00", "2024-04-19 06:00", None),
    make_weather_row(METERED, "2024-04-20 10:00", "2024-04-29 12:00", 5.0),
    make_weather_row(METERED, "2024-04-20 10:00", "2024-04-29 12:00:00.000001", 6.0),
    make_weather_row(METERED, "2024-04-21 10:00", "2024-04-30 06:00", 7.0),
    make_weather_row(METERED, "2024-04-22 10:00", "2024-04-21 06:00", 8.0),
    make_weather_row(METERED, "2024-04-29 12:00", "2024-04-28 06:00", 9.0),
    make_weather_row(METERED, "2024-05-02 00:00", "2024-04-30 06:00", 10.0),
    make_weather_row(METERED, "2024-05-02 00:00", "2024-04-30 13:00", 11.0),
    make_weather_row(UNMETERED, "2024-04-20 10:00", "2024-04-19 06:00", 12.0),
    make_weather_row(UNMETERED, "2024-04-30 00:00", "2024-04-28 06:00", 13.0),
    make_weather_row(UNMETERED, "2024-04-30 00:00", "2024-04-29 06:00", 14.0),
    make_weather_row(UNMETERED, "2024-05-01 00:00", "2024-04-28 06:00", 15.0),
    make_weather_row(UNUSED, "2024-04-20 10:00", "2024-04-19 06:00", 16.0),
    make_weather_row(UNUSED, "2024-04-20 11:00", "2024-04-19 06:00", 17.0),
]
READINGS = dict.fromkeys(NORMAL_HOURS, 400.0) | {
    "2023-05-10 00:00": 900.0,
    "2023-09-10 00:00": 2000.0,
    "2024-02-11 10:00": 500.0,
    "2024-04-20 03:00": 0.0,
    "2024-04-20 10:00": 600.0,
    "2024-04-21 10:00": 700.0,
    # These readings cancel out, so only a run with a cutoff between them sees output this hour.
    "2024-04-29 12:00": 800.0,
    "2024-04-29 12:30": -800.0,
    "2024-05-02 00:00": 100.0,
    "2024-05-02 00:59:59": 200.0,
}


class ScanCountingTable(FileTable):
    """A table that counts how often it is scanned."""

    def __init__(self, spark, path, schema):
        super().__init__(spark, path, schema)
        self.scans = spark.sparkContext.accumulator(0)

    def read(self):
        scans = self.scans

        def count_scan(batches):
            scans.add(1)
            yield from batches

        return super().read().coalesce(1).mapInArrow(count_scan, self.schema)


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    tables_dir = write_tables(
        tmp_path_factory.mktemp("revised"),
        weather=WEATHER,
        points=[(1, f"Генерация {{{METERED}}}")],
        point_params=[(1, 1, ENERGY_PARAM)],
        readings=[(1, at(timestamp), value) for timestamp, value in READINGS.items()],
    )
    return Catalog(spark, tables_dir)


@pytest.fixture
def counted(spark, catalog):
    return ScanCountingTable(
        spark, f"{catalog.folder}/weather.parquet", schemas.INPUTS["weather"]
    )


def assert_same_inputs(inputs):
    expected = RunInputs(inputs.catalog, inputs.clock, inputs.meters)

    def assert_attr_matches(attr):
        assert_same_table(
            getattr(inputs, attr).toArrow(), getattr(expected, attr).toArrow()
        )

    attrs = ["fitting_features", "scoring_features", "recent_envelope", "horizon_hours"]
    map_concurrently(inputs.catalog.spark, assert_attr_matches, attrs)


def test_forecast_inputs_match_direct_read(catalog):
    assert_same_inputs(ForecastInputs(catalog, REPLAYED_RUN))


def test_runs_sharing_weather_match_direct_reads(catalog):
    run_dates = [REPLAYED_RUN.run_date - timedelta(days) for days in (1, 0, 2)]
    inputs = RolledUpInputs.build(catalog, REPLAYED_RUN, run_dates)
    assert inputs.rolled_up.filter("month(dt) = 9").isEmpty()
    run_inputs = inputs.at_each([*map(REPLAYED_RUN.on, run_dates)])
    map_concurrently(catalog.spark, assert_same_inputs, run_inputs)
