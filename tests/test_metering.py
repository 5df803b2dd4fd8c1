import pytest

from gridcast import Catalog, RunClock, schemas
from gridcast.jobs.inputs import RolledUpInputs, RunInputs
from gridcast.operators.envelopes import seasonal_envelope
from gridcast.operators.metering import MeterChannels, flag_denied_points
from tests.support import at, create_df, collect_sorted_tuples

METER_TABLES = ("points", "point_params", "denied_units")


def test_hourly_actuals_match_hand_computed_values(spark):
    points = [
        (1, "Генерация A {GVIE0011}"),
        (2, "Генерация B {GVIE0011}  "),
        (3, "Генерация C {GVIE0001}"),
        (4, "Потребление {GVIE0011}"),
    ]
    channels = [(1, 1, 153), (2, 2, 153), (3, 3, 153), (4, 4, 153), (5, 1, 154)]
    readings = [
        (1, "10:00", 100),
        (1, "10:30", 100),
        (1, "11:30", 150),
        (1, "12:00", 50),
    ]
    readings += [(1, "13:00", -160), (1, "14:00", None), (2, "10:00", 50)]
    readings += [(ignored_channel, "10:00", 999) for ignored_channel in (3, 4, 5, 6)]
    meters = MeterChannels(
        create_df(spark, points, schemas.POINTS),
        create_df(spark, channels, schemas.POINT_PARAMS),
        create_df(spark, [("GVIE0001",)], schemas.DENIED_UNITS),
    )
    rows = [(channel, at(f"2024-01-30 {time}"), val) for channel, time, val in readings]
    actuals = meters.hourly_actuals(create_df(spark, rows, schemas.READINGS))

    totals = [
        (f"{dt:%H:%M}", total)
        for dt, total in collect_sorted_tuples(actuals, "dt", "fact")
    ]
    assert totals == [
        ("10:00", 200),
        ("11:30", 200),
        ("12:00", 0),
        ("13:00", -200),
        ("14:00", None),
    ]
    maxima = collect_sorted_tuples(seasonal_envelope(actuals), "hour", "fact")
    assert maxima == [(10, 200), (11, 200), (12, 0), (13, 0)]


def test_actuals_are_unchanged_when_channels_exceed_broadcast_limit(spark, odd_tables):
    catalog = Catalog(spark, odd_tables)
    with_broadcast, without_broadcast = (
        MeterChannels(*map(catalog.read, METER_TABLES), limit).hourly_actuals(
            catalog.read("readings")
        )
        for limit in (1000, 0)
    )
    assert collect_sorted_tuples(without_broadcast) == collect_sorted_tuples(
        with_broadcast
    )


@pytest.mark.parametrize("codes", [["GVIE0001", "00%", "🌞", "x" * 50], [""]])
def test_inline_and_joined_deny_lists_flag_same_points(spark, odd_tables, codes):
    points = Catalog(spark, odd_tables).read("points")
    denied = create_df(spark, zip(codes), schemas.DENIED_UNITS)
    expected = [
        (point_id, name, name is not None and any(code in name for code in codes))
        for point_id, name in collect_sorted_tuples(points)
    ]
    assert collect_sorted_tuples(flag_denied_points(points, denied)) == expected
    assert (
        collect_sorted_tuples(flag_denied_points(points, denied, max_inline=0))
        == expected
    )


@pytest.mark.parametrize("instant", ["2024-04-30 12:00", "2024-04-28 09:29:59.5"])
def test_shared_rollup_returns_point_in_time_actuals(spark, odd_tables, instant):
    catalog = Catalog(spark, odd_tables)
    clock = RunClock(at(instant))
    rolled_up = RolledUpInputs.build(catalog, clock)
    direct = RunInputs(catalog, clock)
    for since in (None, clock.recent_start):
        assert collect_sorted_tuples(rolled_up.actuals(since)) == collect_sorted_tuples(
            direct.actuals(since)
        )
