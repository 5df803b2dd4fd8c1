import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gridcast.clock import RunClock
from gridcast.functions import calendar, metrics, output, units
from tests.support import at, create_df


def evaluate(spark, column_fn, schema, *rows):
    """Apply a column function to the rows and return the results in input order."""
    df = create_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_actuals_round_half_even_to_nearest_hundred(spark):
    sums = [50, 150, 250, 250.25, -160, -20, None]
    rounded = evaluate(spark, output.round_actual, "x double", *sums)
    assert rounded == [0, 200, 200, 300, -200, 0, None]
    assert math.copysign(1, rounded[5]) == 1


def test_thresholding_and_clipping_preserve_nulls(spark):
    assert evaluate(spark, output.zero_below, "x double", -100, 49, 50, None) == [
        0,
        0,
        50,
        None,
    ]
    assert evaluate(spark, output.clip_negative, "x double", -1, 3, None) == [
        0,
        3,
        None,
    ]


def test_zeros_are_masked_only_when_ceiling_is_positive(spark):
    rows = [(0, 100), (0, 0), (0, None), (5, 100)]
    masked = evaluate(spark, output.mask_suspect_zeros, "x double, c double", *rows)
    assert masked == [None, 0, 0, 5]


def test_null_limits_are_ignored(spark):
    pairs = [(1, 2), (3, None), (None, None)]
    assert evaluate(spark, output.combine_envelopes, "a double, b double", *pairs) == [
        2,
        3,
        None,
    ]
    rows = [(9, 5, 7), (9, None, 7), (9, None, None)]
    assert evaluate(
        spark, output.cap_forecast, "x double, c double, k double", *rows
    ) == [5, 7, 9]


def test_unit_codes_are_extracted_by_position(spark):
    names = [
        "A {GVIE0011}",
        "A {GVIE0011}  ",
        "A {GVIE1500}.",
        "A {GVIE1500}\N{NO-BREAK SPACE}",
    ]
    codes = evaluate(spark, units.extract_unit_code, "name string", *names)
    assert codes == ["GVIE0011", "GVIE0011", "VIE1500}", "VIE1500}"]


def test_generation_points_match_exactly(spark):
    accepted = ["Генерация {GVIE1}", "Генерация\nСЭС {GVIE"]
    rejected = [" Генерация {GVIE1}", "генерация {GVIE1}", "Генерация GVIE1", "", None]
    matches = evaluate(
        spark, units.is_generation_point, "name string", *accepted, *rejected
    )
    assert matches == [True] * len(accepted) + [False] * len(rejected)


def test_unit_codes_encode_to_integers_or_null(spark):
    valid = {
        "GVIE0011": 10011,
        "GKZ00001": 200001,
        "GROZ0002": 30002,
        "GKZGKZ7": 227,
        "42": 42,
    }
    invalid = ["GKZV0001", "GVIE0011 ", "GVIE0011\n", "gvie0011", "-GVIE1"]
    invalid += ["GVIE123456789", "GVIE٣", ""]
    encoded = evaluate(spark, units.encode_unit, "gtp string", *valid, *invalid)
    assert encoded == [*valid.values(), *[None] * len(invalid)]


def test_hour_start_handles_dst_and_pre_epoch_timestamps(spark):
    times = [
        at("2024-03-31 02:30:01.5"),
        at("2023-10-29 02:59"),
        at("1969-12-31 23:59:59"),
    ]
    starts = evaluate(spark, calendar.hour_start, "t timestamp_ntz", *times)
    assert starts == [time.replace(minute=0, second=0, microsecond=0) for time in times]


def test_seconds_between_preserves_microseconds(spark):
    interval = (at("2024-03-31 01:00"), at("2024-03-31 04:00:00.000001"))
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, calendar.seconds_between, schema, interval) == [10800.000001]


def test_regression_metrics(spark):
    df = create_df(spark, [(1, 1), (2, 2), (3, 4)], "label double, guess double")
    label = F.col("label")
    error = F.col("guess") - label
    scores = df.agg(
        metrics.rmse(error), metrics.mae(error), metrics.r_squared(error, label)
    )
    assert tuple(scores.first()) == pytest.approx((3**-0.5, 1 / 3, 0.5))
    assert df.agg(metrics.r_squared(error, F.lit(0.1))).first()[0] is None


def test_clock_derives_all_windows_from_run_timestamp():
    clock = RunClock(at("2024-04-30 12:00"))
    assert (clock.lookback_start, clock.recent_start) == (
        at("2024-02-10"),
        at("2024-04-01"),
    )
    assert clock.horizon == (at("2024-05-01"), at("2024-05-02"))
    assert clock.fetched_hours == (at("2024-05-01"), at("2024-05-03 23:00"))
    assert clock.days_earlier(61) == clock.on(date(2024, 2, 29))
    with pytest.raises(ValueError, match="zone-less"):
        RunClock(datetime(2024, 4, 30, tzinfo=UTC))
