"""Test that model fitting gets all training rows and shuffles only the weather they need."""

from datetime import timedelta
from random import Random

import pytest

from gridcast import Catalog
from gridcast.jobs.inputs import ForecastInputs, RolledUpInputs, RunInputs
from gridcast.operators import lookup
from gridcast.operators.metering import ENERGY_PARAM
from gridcast.plans.defaults import REPLAYED_RUN
from tests.support import (
    N_SERIES,
    assert_same_table,
    at,
    measure_shuffle_bytes,
    write_tables,
)

N_HOURS, PRODUCING_EVERY = 1400, 7


@pytest.fixture(scope="module")
def mostly_idle(spark, tmp_path_factory):
    """Return a catalog with one unit that has nonzero output every seventh hour.

    Each hour has two weather vintages, and some timestamps are not aligned to the hour.
    """
    rng, start = Random(0), at("2024-02-20")
    times = [
        start + timedelta(hours=n, minutes=30 * (n % 5 == 0)) for n in range(N_HOURS)
    ]
    weather = [
        (
            "GVIE0001",
            time,
            time - timedelta(days),
            *(rng.random() for _ in range(N_SERIES)),
        )
        for time in times
        for days in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("idle"),
        weather=weather,
        points=[(1, "Генерация {GVIE0001}")],
        point_params=[(1, 1, ENERGY_PARAM)],
        readings=[
            (1, time, 500.0 * (n % PRODUCING_EVERY == 0))
            for n, time in enumerate(times)
        ],
    )
    return Catalog(spark, data_dir)


@pytest.fixture(scope="module")
def expected(mostly_idle):
    table = RunInputs(mostly_idle, REPLAYED_RUN).fitting_features.toArrow()
    assert len(table) == N_HOURS // PRODUCING_EVERY
    return table


@pytest.mark.parametrize("open_inputs", [ForecastInputs, RolledUpInputs.build])
def test_weather_for_zero_output_hours_is_not_shuffled(
    spark, mostly_idle, expected, open_inputs
):
    inputs = open_inputs(mostly_idle, REPLAYED_RUN)
    baseline_bytes = measure_shuffle_bytes(spark, lambda: inputs.training.toArrow())
    assert (
        measure_shuffle_bytes(spark, lambda: inputs.fitting_features.toArrow())
        < baseline_bytes / 4
    )
    assert_same_table(inputs.fitting_features.toArrow(), expected)


def test_fitting_features_are_unchanged_when_hours_exceed_broadcast_limit(
    mostly_idle, expected, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    inputs = ForecastInputs(mostly_idle, REPLAYED_RUN)
    assert_same_table(inputs.fitting_features.toArrow(), expected)
