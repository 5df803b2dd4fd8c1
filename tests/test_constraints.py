from datetime import datetime

from gridcast.operators.constraints import (
    attach_limits,
    constrain_forecast,
    build_output_limits,
)
from gridcast.operators.series import Series
from tests.support import create_df, collect_sorted_tuples

# (unit, hour, raw prediction, recent maximum, seasonal maximum, expected published value)
# Unit A has a capacity of 1,000; B is not in the registry.
CASES = [
    ("A", 0, -20, 0, 0, 0),  # Clipped to zero; not a gap because the ceiling is zero.
    (
        "A",
        1,
        -5,
        100,
        200,
        200,
    ),  # Gap interpolated to 300, then capped at the larger maximum.
    ("A", 2, 0, 700, None, 600),  # Interpolated from the uncapped 900.
    ("A", 3, 900, 500, 800, 800),  # Capped at the ceiling.
    ("A", 4, 1500, None, 1200, 1000),  # Capped at the capacity.
    (
        "A",
        5,
        0,
        300,
        100,
        300,
    ),  # A trailing gap is forward-filled with 1,500, then capped.
    ("B", 0, 0, 400, 400, 0),  # A leading gap is not filled from unit A.
    ("B", 1, 300, None, None, 300),  # No limits apply.
    ("B", 2, 0, None, None, 0),  # Not a gap because the ceiling is null.
    ("B", 3, None, None, None, 20),  # A null prediction is always a gap.
    (
        "B",
        9,
        40,
        None,
        None,
        40,
    ),  # Interpolation distance is measured in rows, not hours.
]


def run_constraints(spark, uplift=1.0):
    raw = [(unit, datetime(2024, 5, 1, hour), value) for unit, hour, value, *_ in CASES]
    recent = [
        (unit, hour, peak) for unit, hour, _, peak, _, _ in CASES if peak is not None
    ]
    seasonal = [
        (unit, 5, hour, peak) for unit, hour, _, _, peak, _ in CASES if peak is not None
    ]
    seasonal.append(("A", 6, 3, 9999))
    limits = build_output_limits(
        create_df(spark, recent, "gtp string, hour int, fact double"),
        create_df(spark, seasonal, "gtp string, month int, hour int, fact double"),
        create_df(spark, [("A", 1000)], "gtp string, def_power double"),
    )
    predictions = create_df(spark, raw, "gtp string, dt timestamp_ntz, raw double")
    series = Series(attach_limits(predictions, limits, "dt"), ["gtp"], "dt")
    rows = collect_sorted_tuples(
        constrain_forecast(series, uplift), "gtp", "dt", "value"
    )
    return [value for _, _, value in rows]


def test_constraints_apply_in_order(spark):
    assert run_constraints(spark) == [case[-1] for case in CASES]


def test_uplift_applies_before_capping(spark):
    assert run_constraints(spark, uplift=2) == [
        0,
        200,
        700,
        800,
        1000,
        300,
        0,
        600,
        0,
        40,
        80,
    ]
