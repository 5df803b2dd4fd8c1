"""Test that consecutive runs sharing one read of the tables match independent runs."""

import pytest

from gridcast import Catalog, RunClock
from gridcast.jobs.inputs import RunInputs
from gridcast.jobs.shared_history import SharedHistory, group_overlapping_runs
from gridcast.operators import lookup
from gridcast.operators.metering import ENERGY_PARAM
from gridcast.plans.defaults import REPLAYED_RUN
from tests.support import at, collect_sorted_tuples, write_tables

EDGE_CASE_READINGS = [
    (1, at("2023-04-10 10:00"), 900.0),
    (1, at("2024-04-29 11:00"), None),
    (1, at("2024-04-29 12:00"), 800.0),
    (1, at("2024-04-29 12:00"), 800.0),
    (2, at("2024-04-29 12:00:00.000001"), 100.0),
    (2, at("2024-04-29 12:10"), None),
    (1, at("2024-04-29 12:30"), -1700.0),
    (1, at("2024-04-30 09:30"), 300.0),
    (2, at("2024-04-30 12:00"), 400.0),
    (2, at("2024-04-30 12:30"), 500.0),
    (3, at("2024-04-29 12:00"), 600.0),
    (None, at("2024-04-29 12:00"), 700.0),
    (1, None, 200.0),
]


@pytest.mark.parametrize("channels_fit", [True, False])
def test_each_run_gets_point_in_time_actuals(
    spark, tmp_path, monkeypatch, channels_fit
):
    if not channels_fit:
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    data_dir = write_tables(
        tmp_path,
        points=[(1, "Генерация {GVIE0001}")],
        point_params=[(1, 1, ENERGY_PARAM), (2, 1, ENERGY_PARAM)],
        readings=EDGE_CASE_READINGS,
    )
    catalog = Catalog(spark, data_dir)
    clocks = [
        RunClock(at(f"2024-04-{time}")) for time in ("29 12:00", "29 12:15", "30 12:00")
    ]
    history = SharedHistory(catalog, clocks)
    for clock, expected_at_noon in zip(clocks, (1600.0, 1700.0, 0.0), strict=True):
        actuals = collect_sorted_tuples(history.actuals(clock))
        assert actuals == collect_sorted_tuples(
            RunInputs(catalog, clock).actuals().drop("n_readings")
        )
        assert actuals[2][2:] == (at("2024-04-29 12:00"), expected_at_noon)


def test_runs_are_grouped_separately_when_gap_exceeds_lookback():
    first, second, third = map(REPLAYED_RUN.days_earlier, (200, 1, 0))
    assert group_overlapping_runs([third, first, second, third]) == [
        [first],
        [second, third],
    ]
